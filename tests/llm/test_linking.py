import re

import pytest
from pyspark.sql.functions import expr, length, split, transform, xxhash64

from leadtime.llm import linking
from leadtime.llm.tables import store
from tests.support import assert_rows_equal, create_df, get_physical_plan

WORD_JACCARD = linking.JaccardRule(
    lambda text: transform(split(text, " "), lambda word: xxhash64(word)), length, 0.5
)


@pytest.fixture(scope="module")
def placed(spark):
    """Return partition assignments for skewed data: bucket 0 holds half the IDs and 50 other buckets share the rest."""
    skewed_df = spark.range(2000).withColumn(
        "bucket", expr("if(id % 2 = 0, 0, id % 100)")
    )
    return store(linking._assign_partitions(skewed_df)).rows.join(skewed_df, "id")


def test_skewed_bucket_is_split_across_balanced_partitions(placed):
    sizes = [row["count"] for row in placed.groupBy("part").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 800


def test_small_buckets_are_split_only_at_partition_boundaries(placed):
    assert (
        placed.select("bucket", "part").distinct().count()
        < 51 + placed.select("part").distinct().count()
    )


def test_frequency_join_is_copartitioned_without_broadcast(spark, as_if_large):
    texts_df = create_df(
        spark,
        "part int, id long, text string",
        [(0, 1, "a b"), (0, 2, "a b c"), (3, 3, "a d")],
    )
    _, frequencies = linking._count_tokens(texts_df, WORD_JACCARD)
    joined_df = linking._join_frequencies(
        linking._explode_tokens(texts_df, WORD_JACCARD), frequencies
    )
    assert (
        re.findall(r"Exchange (\w+)", get_physical_plan(joined_df))
        == ["shufflepartitionidpassthrough"] * 2
    )
    assert_rows_equal(
        joined_df.select("id", "frequency"), [(1, 3), (1, 2), (2, 3), (2, 2), (3, 3)]
    )


def test_scopes_are_connected_components_of_shared_buckets(spark):
    members = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (5, 13), (6, 13)]
    members_df = create_df(spark, "id long, bucket long", members)
    assert_rows_equal(
        linking.assign_scopes(members_df).select("id", "scope"),
        zip(range(1, 7), [10] * 4 + [13] * 2),
    )


def test_top_candidates_pair_copies_with_original_in_same_scope(spark):
    # Synthetic texts: each scope has one original and several copies with one extra word.
    words = " ".join(f"w{n}" for n in range(20))
    rows = [
        (0, n, n // 10 * 7919, words + (f" own{n}" if n % 10 else ""))
        for n in range(30)
    ]
    prefixes = linking._build_prefixes(
        create_df(spark, "part int, id long, scope long, text string", rows),
        WORD_JACCARD,
    )
    pairs = linking._top_candidate_pairs(prefixes, WORD_JACCARD)
    assert_rows_equal(pairs, [(n // 10 * 10, n) for n in range(30) if n % 10])


def test_long_common_prefix_does_not_produce_duplicate_pairs(spark):
    words = " ".join(f"w{n}" for n in range(40))
    texts_df = create_df(
        spark,
        "part int, id long, text string",
        [(0, n, f"{words} own{n}") for n in range(3)],
    )
    empty_components = store(create_df(spark, "id long, component long", []))
    pairs = linking._cross_component_pairs(
        linking._build_prefixes(texts_df, WORD_JACCARD), empty_components, WORD_JACCARD
    ).collect()
    assert sorted(sorted(pair[:2]) for pair in pairs) == [[0, 1], [0, 2], [1, 2]]
