import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from leadtime.llm.mixing import mix_sources
from leadtime.llm.queries import standard_mix
from leadtime.llm.splitting_tree import allocate_shard_quotas, sample_hypergeometric
from tests.llm.corpus import JOIN_STRATEGIES, documents, run_with_each_plan
from tests.support import assert_rows_equal, create_df

# Source weights are 3, 1, 2, 3, 1 in code point order, nulls last. With a budget of 150% of 28,000 words, B and c hit their caps.
SOURCE_SIZES = {"B": 1000, "a": 20_000, "c": 2000, "é": 0, None: 5000}
TARGET_SIZES = {"B": 2000, "a": 26_000, "c": 4000, "é": 0, None: 10_000}
ROWS = [
    *((n, "w " * 10, None, "B") for n in range(100)),
    *((1000 + n, "w\t\n" * (5 + 10 * (n % 4)), None, "a") for n in range(1000)),
    (3000, "w w " * 2000, None, "c"),
    (3001, None, None, "c"),
    (3002, " ", None, "é"),
    *((4000 + n, "w " * 50) for n in range(99)),
    (None, "w " * 50),
]


@pytest.fixture(scope="module")
def results(spark):
    def run_mix(docs):
        mix = standard_mix(docs)
        return mix.usage().collect(), mix.apply(docs).collect()

    return run_with_each_plan(spark, ROWS + ROWS[:5], run_mix)


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_sampled_size_per_source_is_within_half_a_document_of_target(results, plan):
    usage = results[plan][0]
    source_by_id = {row[0]: (*row, None, None)[3] for row in ROWS}
    assert Counter(row.doc_id for row in usage) == Counter(source_by_id.keys())
    sampled_sizes = Counter()
    for row in usage:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[source],
            pytest.approx(TARGET_SIZES[source]),
        )
        assert row.taken == row.copies * row["size"] and row.copies <= 2
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 35 / 2
        for source, target in TARGET_SIZES.items()
    )


def test_mix_is_independent_of_join_strategy(results):
    assert_rows_equal(results["broadcast"][1], results["shuffled"][1])


def test_shards_contain_each_sample_once_with_sources_interleaved(results):
    usage, mixed_rows = results["broadcast"]
    expected_samples = [
        (row.doc_id, epoch) for row in usage for epoch in range(row.copies)
    ]
    assert_rows_equal([(row.doc_id, row.epoch) for row in mixed_rows], expected_samples)
    for shard in (0, 1):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            len({row.source for row in shard_rows[:60]}) >= 3
            and abs(len(shard_rows) - len(mixed_rows) / 2) < 40
        )
    assert {(row["row"], row.uses, row["size"]) for row in mixed_rows} == {
        ("extra",) * 3
    }


def test_empty_input_returns_empty_mix(results):
    assert results["empty"] == ([], [])


def test_excludes_sources_without_weight(spark):
    docs = documents(spark, [(n, "w", None, "abc"[n % 3]) for n in range(60)])
    usage = mix_sources(docs, {"a": 2, "b": 1, "unknown": 5}, volume=0.25).usage()
    assert_rows_equal(
        usage.groupBy(col("doc_id") % 3).sum("taken"), [(0, 10), (1, 5), (2, 0)]
    )


def test_quota_allocation_assigns_each_block_once_and_balances_shards(spark):
    quotas = {7: 700, 8: 1, 9: 0, -3: 299}
    ranges = allocate_shard_quotas(
        create_df(spark, "source_key long, quota long", quotas.items()),
        1000,
        70,
        seed=1,
    ).collect()
    assignments = [
        (row.source_key, row["first"] + n, row.shard)
        for row in ranges
        for n in range(row.quota)
    ]
    assert sorted(block[:2] for block in assignments) == sorted(
        (key, n) for key in quotas for n in range(quotas[key])
    )
    assert (
        sorted(Counter(shard for *_, shard in assignments).values())
        == [14] * 50 + [15] * 20
    )


def test_samples_follow_hypergeometric_distribution(spark):
    successes, failures, draws = (lit(number).cast("long") for number in (7, 5, 6))
    counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(successes, failures, draws, col("id")))
        .count()
        .collect()
    )
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 6 - k) / math.comb(12, 6) for k in range(1, 7)
    }
    assert {k: count / 20_000 for k, count in counts.items()} == pytest.approx(
        expected_pmf, abs=0.012
    )
