"""Near-duplicate document detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is reduced to a small set of MinHash tokens. Each tree node samples token positions at random and routes
its documents to child nodes keyed by their tokens at those positions. Similar documents tend to land in the same node,
while dissimilar ones are quickly separated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, count

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    when,
    xxhash64,
)

from leadtime.llm.components import with_component_id
from leadtime.llm.hashing import GOLDEN_GAMMA, xxhash_batch, splitmix64_mix
from leadtime.llm.linking import (
    JaccardRule,
    shared_buckets,
    find_similarity_components,
    small_bucket_pairs,
)
from leadtime.llm.tables import store, materialize_result, exclude_documents
from leadtime.llm.text import (
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    extract_matches,
    with_computed_columns,
    word_ngram_hashes,
)

NUM_MINHASH_TOKENS = 64
BRANCHING_FACTOR = 2
_SHINGLE_BATCH_SIZE = 2048


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.85,
    shingle_words: int = 5,
    recall: float = 0.9999,
    depth: int = 3,
    small_node: int = 32,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Words are delimited by ASCII whitespace, and ASCII letters are lowercased. Enough trees are built to find a pair at
    the threshold with probability ``recall``; more similar pairs have higher recall, and identical sets always match.
    Nodes with up to ``small_node`` documents are compared pairwise, and nodes still larger at ``depth`` use an exact
    prefix filter. Every match is verified on the full shingle sets, regardless of text length.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether the row has that id) for each row; other columns are ignored. A text with fewer than ``shingle_words``
    words is a single shingle. Null and blank texts have no shingles and never match. Rows with a null ``doc_id`` also
    never match, and are kept with a null component. Rows that share a ``doc_id`` get the same component.
    """
    rule = JaccardRule(
        shingles=lambda text: word_ngram_hashes(
            extract_matches(ascii_lower(text), NON_WHITESPACE_PATTERN), shingle_words
        ),
        most_shingles=lambda text: regexp_count(text, lit(NON_WHITESPACE_PATTERN)),
        threshold=threshold,
    )
    return materialize_result(
        docs.sparkSession,
        lambda: _group_duplicates(docs, rule, shingle_words, recall, depth, small_node),
    ).rows


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate ``docs``, keeping one document from each group found by ``find_near_duplicates``."""
    return exclude_documents(
        docs, find_near_duplicates(docs, **kwargs).filter("NOT kept")
    )


def choose_search_params(
    threshold: float, recall: float, depth: int
) -> tuple[int, int]:
    """Return the number of trees and the minimum number of matching tokens that achieve ``recall`` at the threshold.

    The token filter gets 1% of the false negative budget, and the rest covers pairs that are separated in every tree.
    """
    if not 0 < recall < 1 or depth < 1:
        raise ValueError("recall must lie between 0 and 1, and depth be at least 1")
    pmf = [
        math.comb(NUM_MINHASH_TOKENS, k)
        * threshold**k
        * (1 - threshold) ** (NUM_MINHASH_TOKENS - k)
        for k in range(NUM_MINHASH_TOKENS + 1)
    ]
    min_matches = next(
        k for k, cdf in enumerate(accumulate(pmf)) if cdf > (1 - recall) / 100
    )
    if not min_matches:
        raise ValueError(
            f"{NUM_MINHASH_TOKENS} tokens cannot reach a recall of {recall} at a threshold of {threshold}"
        )
    match_rate, miss_prob = (
        np.arange(min_matches, NUM_MINHASH_TOKENS + 1) / NUM_MINHASH_TOKENS,
        0.0,
    )
    for _ in range(depth):
        miss_prob = (1 - match_rate * (1 - miss_prob)) ** BRANCHING_FACTOR
    return (
        next(
            num_trees
            for num_trees in count(1)
            if np.dot(pmf[min_matches:], miss_prob**num_trees) <= 0.99 * (1 - recall)
        ),
        min_matches,
    )


def _group_duplicates(
    docs: DataFrame,
    rule: JaccardRule,
    shingle_words: int,
    recall: float,
    depth: int,
    small_node: int,
) -> DataFrame:
    """Assign documents to components. Identical shingle sets are deduplicated to their smallest id before the join."""
    num_trees, min_matches = choose_search_params(rule.threshold, recall, depth)
    schema = "size long, digest binary, tokens array<int>"
    sketched = with_computed_columns(
        docs.select("doc_id", "text"),
        col("text"),
        schema,
        lambda texts: _compute_sketches(texts, shingle_words),
    )
    sketches = store(sketched.drop("text"))

    valid_sketches = sketches.rows.filter("size > 0 AND doc_id IS NOT NULL")
    distinct_sets = valid_sketches.groupBy("digest", "size", "tokens").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")
    )
    distinct_sets = store(distinct_sets.coalesce(sketches.tasks))
    leaves = _assign_leaf_buckets(
        distinct_sets.rows.select("id", "size", "tokens"), num_trees, depth, small_node
    )
    numerator, denominator = rule.ratio

    def is_candidate_pair(left: Column, right: Column) -> Column:
        passes_size_filter = (
            least(left["size"], right["size"]) * denominator
            >= greatest(left["size"], right["size"]) * numerator
        )
        return passes_size_filter & (
            size(array_intersect(left["tokens"], right["tokens"])) >= min_matches
        )

    texts = docs.select(col("doc_id").alias("id"), "text").filter(
        col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    components = find_similarity_components(
        small_bucket_pairs(leaves, is_candidate_pair),
        leaves.filter("crowded"),
        texts,
        rule,
    )

    canonical_ids = store(
        distinct_sets.rows.filter("copies > 1").select("digest", "id")
    )
    df = canonical_ids.joined_to(
        sketches.rows.drop("tokens"), "digest", "left", skewed=True
    )
    df = df.withColumn("id", when(col("doc_id").isNotNull(), coalesce("id", "doc_id")))
    return with_component_id(df, components).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def _assign_leaf_buckets(
    sketches: DataFrame, num_trees: int, depth: int, small_node: int
) -> DataFrame:
    """Return the members of every leaf node, building all trees together one level at a time."""

    def hash_child_bucket(branch: int) -> Column:
        position = pmod(xxhash64("bucket", lit(branch)), lit(NUM_MINHASH_TOKENS)).cast(
            "int"
        )
        return xxhash64("bucket", lit(branch), col("tokens")[position])

    nodes = sketches.withColumn("bucket", explode(sequence(lit(1), lit(num_trees))))
    leaves = []
    for _ in range(depth):
        children = nodes.select(
            *sketches.columns,
            explode(array(*map(hash_child_bucket, range(BRANCHING_FACTOR)))).alias(
                "bucket"
            ),
        )
        level = shared_buckets(children, small_node)
        leaves.append(level.rows.filter("NOT crowded"))
        nodes = level.rows.filter("crowded")
        if not level.seen["crowded"]:
            break
    return reduce(DataFrame.unionByName, leaves, nodes)


def _compute_sketches(texts: Sequence[bytes], shingle_words: int) -> dict[str, list]:
    """Compute each text's distinct shingle count, shingle set digest and MinHash tokens."""
    multipliers = splitmix64_mix(np.arange(1, NUM_MINHASH_TOKENS + 1, dtype=np.uint64))[
        :, None
    ] | np.uint64(1)
    sizes, digests, tokens = [], [], []
    for text in texts:
        word_hashes = xxhash_batch(text.lower().split())
        width = min(shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * GOLDEN_GAMMA + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(splitmix64_mix(shingles))
        shingles = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        minhashes = np.full(NUM_MINHASH_TOKENS, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minhashes,
                (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=minhashes,
            )
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        tokens.append(minhashes.astype(np.int32))
    return {"size": sizes, "digest": digests, "tokens": tokens}
