"""Mixing sources to target weights, into shuffled shards. Built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from leadtime.llm.splitting_tree import allocate_shard_quotas
from leadtime.llm.tables import store, unique_column_name
from leadtime.llm.text import NON_WHITESPACE_PATTERN, row_key, text_or_empty
from leadtime.operators.running import with_running_aggregates


@dataclass(frozen=True)
class MixPlan:
    """What a mix takes, and where it puts it.

    ``documents`` has ``row``, ``doc_id``, ``size``, ``source_size`` and ``target`` for each distinct document.
    ``draws`` has ``row``, ``size``, ``epoch``, ``shard`` and ``position`` (all from 0) for each use of one.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """For each distinct document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``."""
        taken = self.draws.groupBy("row").agg(
            F.sum("size").alias("taken"), count("*").alias("copies")
        )
        usage = self.documents.join(taken, "row", "left").fillna(0, ["taken", "copies"])
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: a row of ``docs`` for each draw, each shard in one partition and in order.

        ``epoch``, ``shard`` and ``position`` are added or replaced.
        """
        row = unique_column_name(docs, "row")
        uses = unique_column_name(docs, "uses")
        placed = self.draws.groupBy("row").agg(
            collect_list(struct("epoch", "shard", "position")).alias("uses")
        )
        drawn = (
            store(placed)
            .renamed(row=row, uses=uses)
            .joined_to(docs.withColumn(row, _document_key()), row)
        )
        drawn = drawn.withColumn(uses, explode(uses))
        drawn = drawn.withColumns(
            {name: col(uses)[name] for name in ("epoch", "shard", "position")}
        )
        # Sorting each shard also brings the rows of a repeated document together, of which one stays.
        previous = lag("position").over(Window.partitionBy("shard").orderBy("position"))
        return (
            drawn.withColumn(row, previous)
            .filter(~col("position").eqNullSafe(col(row)))
            .drop(row, uses)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    volume: float = 1.0,
    max_epochs: int = 2,
    block_documents: int = 8,
    shard_blocks: int = 128,
    seed: int = 0,
) -> MixPlan:
    """Plan a corpus of ``volume`` times the words of ``docs``, in which each ``source`` has its weight's share.

    ``weights`` maps sources to weights, or is a table of ``source`` and ``weight``; a source without one is left
    out. No target exceeds ``max_epochs`` times its source's words, and what is cut off goes to the others by weight.
    A source is read in a seeded random order, from the start again if need be, up to the document that brings it
    nearest to its target. That stream is cut into blocks of ``block_documents``, a splitting tree deals them to shards
    of about ``shard_blocks``, and each shard is shuffled on its own. The same seed and rows give the same mix.

    Words are runs without ASCII white space; a null or empty text has none, and a long one is taken whole or not at
    all. Null is a source, and an id, like any other. Rows equal in ``doc_id``, ``text`` and ``source`` are one
    document. Other columns play no part, and an empty table gives an empty mix.
    """
    if volume < 0 or min(max_epochs, block_documents, shard_blocks) < 1:
        raise ValueError(
            "volume must not be negative, and epochs, blocks and shards need a size of at least 1"
        )
    size = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast("long")
    sizes = docs.select(
        _document_key().alias("row"),
        "doc_id",
        _source_key().alias("source_key"),
        size.alias("size"),
    )
    sizes = store(sizes.distinct())
    sources = sizes.rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = store(
        _compute_source_targets(
            sources, _build_weight_table(docs, weights), volume, max_epochs
        )
    )

    ordered = sizes.rows.withColumns(
        {"lot": xxhash64(lit(seed), "row"), "rank": lit(1)}
    )
    ordered = with_running_aggregates(
        ordered, ["source_key"], ["lot", "row"], sums=["size", "rank"]
    )
    documents = targets.joined_to(ordered, "source_key", skewed=True)
    # A pass takes a document if the target lies beyond its middle.
    passes = ceil(
        try_divide(
            col("target") - col("size_before") - col("size") / 2, col("source_size")
        )
    )
    documents = store(
        documents.withColumn("copies", greatest(passes, lit(0))).coalesce(sizes.tasks)
    ).rows

    quotas = documents.groupBy("source_key").agg(
        ceil(F.sum("copies") / block_documents).alias("quota")
    )
    quotas = store(quotas.coalesce(targets.tasks), blocks=zeroifnull(F.sum("quota")))
    shards = max(1, -(-quotas.seen["blocks"] // shard_blocks))
    ranges = allocate_shard_quotas(quotas.rows, quotas.seen["blocks"], shards, seed)
    blocks = store(
        ranges.selectExpr(
            "source_key",
            "shard",
            "explode(sequence(first, first + quota - 1)) AS block",
        )
    )

    draws = documents.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )
    draws = draws.withColumn(
        "block", expr(f"(epoch * rank_total + rank_before) DIV {block_documents}")
    )
    shuffled = Window.partitionBy("shard").orderBy(
        xxhash64("lot", "epoch"), "row", "epoch"
    )
    draws = blocks.joined_to(draws, ["source_key", "block"]).withColumn(
        "position", row_number().over(shuffled) - 1
    )
    return MixPlan(
        documents.select("row", "doc_id", "size", "source_size", "target"),
        draws.select("row", "size", "epoch", "shard", "position"),
    )


def _source_key() -> Column:
    """A fixed-width name for a source that is never null, so that the null source joins like any other."""
    return xxhash64(col("source").cast("string"), col("source").isNull())


def _document_key() -> Column:
    return struct("doc_id", xxhash64(row_key(), _source_key()).alias("content"))


def _build_weight_table(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        pairs = [
            struct(lit(source).cast("string"), lit(float(weight)))
            for source, weight in weights.items()
        ]
        listed = array(*pairs).cast("array<struct<source: string, weight: double>>")
        weights = docs.sparkSession.range(1, numPartitions=1).select(inline(listed))
    positive = weights.filter("weight > 0").groupBy(_source_key().alias("source_key"))
    return positive.agg(F.max("weight").cast("double").alias("weight"))


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """``(source_key, source_size, target)``, by filling all sources to one level of words per weight.

    Sources reach their cap in the order of cap per weight. Capping any first few and sharing the rest never overshoots
    the true level, and one such choice meets it, so the level is the greatest of them. The windows see one row for
    each source.
    """
    rows = sources.join(weights, "source_key", "left")
    rows = rows.withColumn(
        "cap", when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    )
    by_cap = Window.orderBy(col("cap") / col("weight"), "source_key")
    everything = by_cap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped = zeroifnull(
        F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    )
    sharing = F.sum("weight").over(
        Window.orderBy((col("cap") / col("weight")).desc(), desc("source_key"))
    )
    rows = rows.withColumn(
        "level", (F.sum("source_size").over(everything) * volume - capped) / sharing
    )
    target = least(
        col("cap").cast("double"), F.max("level").over(everything) * col("weight")
    )
    return rows.select("source_key", "source_size", target.alias("target"))
