"""Small test corpora. All texts, insults and benchmark items are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadtime.session import run_concurrently
from tests.support import LARGE_CLUSTER_CONF, create_df

SYLLABLES = {
    "north": (
        "sk",
        "ald",
        "vin",
        "ter",
        "fj",
        "ord",
        "hå",
        "ul",
        "gr",
        "en",
        "sto",
        "rm",
    ),
    "south": ("la", "mi", "so", "ri", "ña", "pe", "co", "du", "ia", "zo", "ve", "ba"),
    "east": ("ка", "ро", "ми", "ст", "ну", "ле", "во", "да", "жи", "пе", "зу", "ты"),
}
JOIN_STRATEGIES = ("broadcast", "shuffled")
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "size",
    "Score",
    "version",
    "numbers",
    "computed",
    "label",
    "words",
    "uses",
    "shard",
    "a.b",
)


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if index in positions else original
        for index, original in enumerate(text.split(" "))
    )


def make_edge_case_texts(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, plus a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\n",
        "x",
        "😀\0é İK ß y",
        "ab " * 5000,
        generate_text("long", 20_000),
        generate_text("twice", 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text("nameless", 30))]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``lang`` and ``source``, plus ``CONFLICTING_COLUMN_NAMES``.

    Omitted trailing values are padded with nulls.
    """
    padded = [(*row, None, None)[:4] for row in rows]
    docs = create_df(
        spark, "doc_id long, text string, lang string, source string", padded
    ).coalesce(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def run_with_each_plan(
    spark: SparkSession, rows: Sequence[Sequence], job: Callable[[DataFrame], object]
) -> dict:
    """Run ``job`` concurrently with broadcast joins, large-cluster settings and empty input. Return results by case."""

    def run_case(case: str) -> object:
        session = spark.newSession()
        for name, value in {
            "spark.sql.shuffle.partitions": "2",
            **(LARGE_CLUSTER_CONF if case == "shuffled" else {}),
        }.items():
            session.conf.set(name, value)
        result = job(documents(session, [] if case == "empty" else rows))
        return result.collect() if isinstance(result, DataFrame) else result

    cases = (*JOIN_STRATEGIES, "empty")
    return dict(zip(cases, run_concurrently(spark, run_case, cases)))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def brute_force_similarity_groups(
    sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    non_empty_sets = [(key, members) for key, members in sets.items() if members]
    edges = (
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(non_empty_sets, 2)
        if 100 * (intersection_size := len(a & b))
        >= threshold_percent * (len(a) + len(b) - intersection_size)
    )
    return find_connected_components(sets, edges)
