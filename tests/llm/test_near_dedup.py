import pytest

from leadtime.llm.near_dedup import find_near_duplicates, choose_search_params
from tests.llm.corpus import (
    JOIN_STRATEGIES,
    replace_words,
    make_edge_case_texts,
    run_with_each_plan,
    generate_text,
    brute_force_similarity_groups,
)
from tests.support import assert_rows_equal

ORIGINAL = generate_text(1, 200)
POPULAR = generate_text(2, 140)
BOILERPLATE = generate_text(3, 150)
EDGE = generate_text(4, 104).split()
ROWS = [
    (5, ORIGINAL),
    (3, "\n " + ORIGINAL.replace(" ", "\t ").replace("sk", "SK")),
    *(
        (5 + steps, replace_words(ORIGINAL, *range(10, 10 + 20 * steps, 10)))
        for steps in range(1, 5)
    ),
    # Threshold boundary: doc 21 shares exactly 85 of doc 20's 100 shingles, and doc 22 shares 84.
    (20, " ".join(EDGE)),
    (21, " ".join(EDGE[:89])),
    (22, " ".join(EDGE[16:])),
    (30, "Two words"),
    (31, "two  WORDS"),
    (32, "École"),
    (33, "école"),
    *(
        (
            100 + n,
            replace_words(
                POPULAR, n, *range(n + 9, n + 9 * (n % 4) + 1, 9), word=f"v{n}"
            ),
        )
        for n in range(100)
    ),
    *(
        (300 + n, f"{BOILERPLATE} {generate_text(('own', n), 5 + n // 2)}")
        for n in range(70)
    ),
    *((400 + n, generate_text("copied", 40)) for n in range(80)),
    *make_edge_case_texts(500),
    (600, ""),
]


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


@pytest.fixture(scope="module")
def results(spark):
    return run_with_each_plan(
        spark, ROWS, lambda docs: find_near_duplicates(docs, small_node=8)
    )


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_duplicate_groups_match_brute_force(results, plan):
    groups = brute_force_similarity_groups(
        {doc_id: shingles(text) for doc_id, text in ROWS if doc_id is not None}, 85
    )
    expected = [
        (doc_id, len(shingles(text)), groups.get(doc_id), groups.get(doc_id) == doc_id)
        for doc_id, text in ROWS
    ]
    assert_rows_equal(results[plan], expected)


def test_threshold_is_inclusive_and_empty_texts_never_match(results):
    component_by_id = {row.doc_id: row.component_id for row in results["broadcast"]}
    assert [component_by_id[doc_id] for doc_id in (9, 21, 22, 31, 33, 600, None)] == [
        3,
        20,
        22,
        30,
        33,
        600,
        None,
    ]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        choose_search_params(0.85, 0.9, 3)[0]
        < choose_search_params(0.85, 0.9999, 3)[0]
        < choose_search_params(0.6, 0.9999, 3)[0]
    )
    with pytest.raises(ValueError, match="cannot reach"):
        choose_search_params(0.05, 0.9999, 3)
