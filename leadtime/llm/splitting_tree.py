"""Allocation of exact block quotas to shards, equivalent to a uniform shuffle but without enumerating the blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from leadtime.functions.columns import alias_columns
from leadtime.llm.text import let

_LEVELS_PER_TASK = 6


def allocate_shard_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split ``(source_key, quota)`` rows, which sum to ``total_blocks``, into ``(shard, source_key, first, quota)``.

    The root of a binary tree holds all quotas and all shards. Each node halves its shard range and assigns the left
    half a multivariate hypergeometric sample of its blocks. Every source's blocks are therefore used exactly once, in
    disjoint ranges starting at ``first``, and shard totals differ by at most one. A node is one row with an entry per
    source.
    """
    entry = struct(
        "source_key",
        lit(0).cast("long").alias("first"),
        col("quota").cast("long").alias("quota"),
    )
    nodes = quotas.agg(sort_array(collect_list(entry)).alias("ranges"))
    nodes = nodes.select(
        lit(0).cast("long").alias("low"),
        lit(num_shards).cast("long").alias("high"),
        "ranges",
    )
    children = _split_node(total_blocks, num_shards, seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(children))
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "low"
            )
    return nodes.select(col("low").alias("shard"), inline("ranges")).filter("quota > 0")


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, deterministically for a given ``seed``.

    Uses the Gumbel-max trick, which needs only the ratios of consecutive probabilities. Tail outcomes whose total
    probability is below 1e-30, by Hoeffding's bound, are skipped.
    """
    mean = draws.cast("double") * successes / greatest(successes + failures, lit(1))
    margin = 6 * sqrt(least(draws, successes))
    min_outcome = greatest(draws - failures, floor(mean - margin), lit(0))
    max_outcome = least(draws, successes, ceil(mean + margin))

    def update_best(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        candidate = struct(
            (acc["weight"] - log(-log(uniform))).alias("key"), outcome.alias("outcome")
        )
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        return struct(
            *alias_columns(
                weight=acc["weight"] + log(ratio), best=greatest(acc["best"], candidate)
            )
        )

    null_candidate = lit(None).cast("struct<key: double, outcome: long>")
    initial = struct(lit(0.0).alias("weight"), null_candidate.alias("best"))
    return aggregate(
        sequence(min_outcome, max_outcome),
        initial,
        update_best,
        lambda acc: acc["best"]["outcome"],
    )


def _split_node(total_blocks: int, num_shards: int, seed: int) -> Column:
    """Return the children of a ``(low, high, ranges)`` node. A single-shard node returns only itself."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high + 1, 1)

    def block_offset(shard: Column) -> Column:
        return shard * (total_blocks // num_shards) + least(
            shard, lit(total_blocks % num_shards)
        )

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("pool"), draws.alias("draws"), counts.alias("taken")
        )

    def sample_source(acc: Column, entry: Column) -> Column:
        remaining = acc["pool"] - entry["quota"]
        draw_seed = xxhash64(lit(seed), low, high, entry["source_key"])
        sampled = sample_hypergeometric(
            entry["quota"], remaining, acc["draws"], draw_seed
        )
        return let(
            sampled,
            lambda count: make_state(
                remaining, acc["draws"] - count, array_append(acc["taken"], count)
            ),
        )

    def slice_range(entry: Column, offset: Column, quota: Column) -> Column:
        first = entry["first"] + offset
        return struct(
            entry["source_key"].alias("source_key"),
            first.alias("first"),
            quota.alias("quota"),
        )

    def make_node(start: Column, end: Column, ranges: Column) -> Column:
        non_empty = F.filter(ranges, lambda entry: entry["quota"] > 0)
        return struct(start.alias("low"), end.alias("high"), non_empty.alias("ranges"))

    def make_children(acc: Column) -> Column:
        left = zip_with(
            "ranges",
            acc["taken"],
            lambda entry, count: slice_range(entry, lit(0), count),
        )
        right = zip_with(
            "ranges",
            acc["taken"],
            lambda entry, count: slice_range(entry, count, entry["quota"] - count),
        )
        children = array(make_node(low, middle, left), make_node(middle, high, right))
        return F.filter(children, lambda child: child["low"] < child["high"])

    population = block_offset(high) - block_offset(low)
    draws = block_offset(middle) - block_offset(low)
    return aggregate(
        "ranges",
        make_state(population, draws, array().cast("array<long>")),
        sample_source,
        make_children,
    )
