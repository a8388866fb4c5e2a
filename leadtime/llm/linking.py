"""Verify buckets of candidate texts and group the similar ones into connected components.

Small buckets generate all of their pairs. A large (``crowded``) bucket may hold a third of the corpus, so its members
are instead paired by an exact prefix filter on their rarest shingles, which has no false negatives and skips texts
that only share boilerplate. Candidates are verified in two passes: first just enough pairs to span each group of
near-duplicates, then all remaining pairs whose endpoints are still in different components. A group of n
near-duplicates therefore costs about n comparisons.

Short shingles recur by chance throughout a corpus, so ``assign_scopes`` restricts the filter to texts that are
connected through shared buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    zeroifnull,
)

from leadtime.llm.components import connected_components, with_component_id
from leadtime.llm.tables import MaterializedTable, store
from leadtime.operators.frames import with_columns_evaluated_once

_POSTING_COLUMNS = ("size", "id", "reach")
_PROFILE_COLUMNS = ("size", "own", "parity")
_PARITY_LONGS = 8
_TOKEN_BITS = 48


@dataclass(frozen=True)
class JaccardRule:
    """Match two texts when their sets of ``shingles`` have a Jaccard similarity of at least ``threshold``.

    ``shingles`` may return duplicates. ``most_shingles`` is an upper bound on the size of a text's shingle set that is
    much cheaper to compute than the set itself.
    """

    shingles: Callable[[Column], Column]
    most_shingles: Callable[[Column], Column]
    threshold: float

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, which avoids rounding errors for pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def linked(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Return the ``pairs`` whose texts in ``left_col`` and ``right_col`` match, dropping both text columns.

        The union size gives an upper bound on the intersection size, so the intersection is only computed for likely
        matches.
        """
        numerator, denominator = self.ratio
        shingled = with_columns_evaluated_once(
            pairs, {name: self.shingles(col(name)) for name in (left_col, right_col)}
        )
        shingled = with_columns_evaluated_once(
            shingled, {"in_either": size(array_union(left_col, right_col)).cast("long")}
        )
        scaled_min_overlap = col("in_either") * numerator
        max_overlap = size(left_col) - col("in_either") + size(right_col)
        overlap = size(array_intersect(left_col, right_col)).cast("long")
        return shingled.filter(
            (max_overlap * denominator >= scaled_min_overlap)
            & (overlap * denominator >= scaled_min_overlap)
        ).drop(left_col, right_col, "in_either")


def shared_buckets(members: DataFrame, small_bucket: int) -> MaterializedTable:
    """Return the ``members`` of non-singleton buckets, flagged ``crowded`` if the bucket exceeds ``small_bucket``."""
    counts = members.groupBy("bucket").count().filter("count > 1")
    buckets = store(
        counts.select("bucket", (col("count") > small_bucket).alias("crowded"))
    )
    return store(
        buckets.joined_to(members, "bucket", skewed=True), crowded=count_if("crowded")
    )


def small_bucket_pairs(
    members: DataFrame,
    pair_filter: Callable[[Column, Column], Column] = lambda left, right: lit(True),
) -> DataFrame:
    """Return the distinct ``id`` pairs ``left < right`` within small buckets whose rows pass ``pair_filter``."""
    member = struct(
        "id",
        *(name for name in members.columns if name not in ("id", "bucket", "crowded")),
    )
    buckets = (
        members.filter("NOT crowded")
        .groupBy("bucket")
        .agg(collect_list(member).alias("members"))
    )

    def build_pairs(left: Column) -> Column:
        matches = F.filter(
            "members",
            lambda right: (left["id"] < right["id"]) & pair_filter(left, right),
        )
        return transform(
            matches,
            lambda right: struct(left["id"].alias("left"), right["id"].alias("right")),
        )

    return buckets.select(inline(flatten(transform("members", build_pairs)))).distinct()


def assign_scopes(large_buckets: DataFrame) -> DataFrame:
    """Return ``(id, bucket, scope)`` for each id. Ids transitively connected by shared buckets get the same scope."""
    buckets_by_id = store(
        large_buckets.groupBy("id").agg(
            F.min("bucket").alias("bucket"), collect_list("bucket").alias("buckets")
        )
    )
    edges = (
        buckets_by_id.rows.selectExpr("bucket AS left", "explode(buckets) AS right")
        .distinct()
        .coalesce(buckets_by_id.tasks)
    )
    return with_component_id(
        buckets_by_id.rows.drop("buckets"),
        connected_components(edges),
        "bucket",
        "scope",
    )


def find_similarity_components(
    pairs: DataFrame, large_buckets: DataFrame, texts: DataFrame, rule: JaccardRule
) -> MaterializedTable:
    """Return the connected components of the candidate pairs that match ``rule``.

    The candidates are ``pairs`` plus all pairs of ids in ``large_buckets`` (``id``, ``bucket``), restricted to pairs
    within the same scope if it has a ``scope`` column. ``texts`` provides the ``text`` for every ``id`` and may contain
    duplicate rows. The result has the same format as ``connected_components``.
    """
    candidates = store(pairs)
    paired_ids = candidates.rows.select(explode(array("left", "right")).alias("id"))
    candidate_ids = paired_ids.unionByName(
        _assign_partitions(large_buckets), allowMissingColumns=True
    )
    candidate_ids = store(
        candidate_ids.groupBy("id").agg(
            F.max("part").alias("part"), F.max("scope").alias("scope")
        )
    )
    candidate_texts = candidate_ids.joined_to(
        texts.select("id", "text"), "id", skewed=True
    )
    candidate_texts = store(candidate_texts.distinct(), crowded=count("part"))
    prefixes = (
        _build_prefixes(candidate_texts.rows.filter("part IS NOT NULL"), rule)
        if candidate_texts.seen["crowded"]
        else None
    )
    if prefixes:
        candidates = store(_filter_cross_scope_pairs(candidates.rows, candidate_ids))

    spanning_pairs = candidates.rows.groupBy("right").agg(F.min("left").alias("left"))
    if prefixes:
        spanning_pairs = spanning_pairs.unionByName(
            _top_candidate_pairs(prefixes, rule)
        )
    checked_pairs = store(spanning_pairs.distinct().coalesce(candidate_texts.tasks))
    initial_components = connected_components(
        _verify_pairs(checked_pairs, candidate_texts, rule)
    )

    cross_pairs = with_component_id(
        with_component_id(candidates.rows, initial_components, "left", "one"),
        initial_components,
        "right",
        "other",
    )
    cross_pairs = cross_pairs.filter("one != other")
    if prefixes:
        cross_pairs = cross_pairs.unionByName(
            _cross_component_pairs(prefixes, initial_components, rule)
        )
    remaining_pairs = store(
        _exclude_checked_pairs(cross_pairs.distinct(), checked_pairs).coalesce(
            candidate_texts.tasks
        )
    )
    if not remaining_pairs.count:
        return initial_components
    merges = connected_components(
        _verify_pairs(remaining_pairs, candidate_texts, rule).selectExpr(
            "one AS left", "other AS right"
        )
    )
    if not merges.count:
        return initial_components
    relabelled = with_component_id(
        initial_components.rows, merges, "component", "merged"
    ).selectExpr("id", "merged AS component")
    return store(relabelled.unionByName(merges.rows))


def _assign_partitions(large_buckets: DataFrame) -> DataFrame:
    """Return ``(id, scope, part)``, spreading ids evenly over partitions and co-locating them by scope and bucket.

    Co-located texts share most of their shingles, so partial aggregation by shingle shrinks the data before the
    shuffle. Range partitioning, unlike hashing on the bucket, lets a large bucket span many partitions.
    """
    partition_keys = large_buckets.groupBy("id").agg(
        F.min(_scope(large_buckets)).alias("scope"), F.min("bucket").alias("bucket")
    )
    partitioned = partition_keys.repartitionByRange(
        _num_shuffle_partitions(large_buckets), "scope", "bucket", "id"
    )
    return partitioned.select("id", "scope", spark_partition_id().alias("part"))


def _scope(df: DataFrame) -> Column:
    return col("scope") if "scope" in df.columns else lit(0).cast("long")


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_part(df: DataFrame) -> DataFrame:
    return df.repartitionById(_num_shuffle_partitions(df), "part")


def _filter_cross_scope_pairs(
    pairs: DataFrame, assignments: MaterializedTable
) -> DataFrame:
    """Keep the ``pairs`` whose endpoints do not share a ``scope``. The prefix filter covers same-scope pairs."""
    for side in ("left", "right"):
        pairs = assignments.renamed(
            id=side, part=f"{side}_part", scope=f"{side}_scope"
        ).joined_to(pairs, side)
    return pairs.filter("(left_scope = right_scope) IS NOT TRUE").select(
        "left", "right"
    )


def _exclude_checked_pairs(
    pairs: DataFrame, checked_pairs: MaterializedTable
) -> DataFrame:
    """Return the ``pairs`` that are not in ``checked_pairs``, ignoring endpoint order."""
    join_keys = {"low": least("left", "right"), "high": greatest("left", "right")}
    checked_keys = replace(
        checked_pairs, rows=checked_pairs.rows.withColumns(join_keys).select(*join_keys)
    )
    return checked_keys.joined_to(
        pairs.withColumns(join_keys), list(join_keys), "anti"
    ).drop(*join_keys)


def _verify_pairs(
    pairs: MaterializedTable, candidate_texts: MaterializedTable, rule: JaccardRule
) -> DataFrame:
    """Return the pairs whose full texts match ``rule``. Pairs are small but costly to verify, so rebalance first."""
    parallelism = pairs.rows.sparkSession.sparkContext.defaultParallelism
    df = pairs.rows.repartition(
        max(candidate_texts.tasks, parallelism), "left", "right"
    )
    df = _lookup_endpoint_texts("right", pairs, candidate_texts).joined_to(df, "right")
    # Many pairs share a left endpoint, so re-measure the left texts: if they are few, the right texts move only once.
    df = candidate_texts.summarised(
        _lookup_endpoint_texts("left", pairs, candidate_texts).rows
    ).joined_to(df, "left", skewed=True)
    return rule.linked(df, "left_text", "right_text").select(*pairs.rows.columns)


def _lookup_endpoint_texts(
    side: str, pairs: MaterializedTable, candidate_texts: MaterializedTable
) -> MaterializedTable:
    """Return ``(<side>, <side>_text)`` for the ``candidate_texts`` that appear on the given ``side`` of a pair."""
    texts = candidate_texts.rows.select(
        col("id").alias(side), col("text").alias(f"{side}_text")
    )
    endpoint_ids = pairs.summarised(pairs.rows.select(side).distinct())
    return replace(candidate_texts, rows=endpoint_ids.joined_to(texts, side, "semi"))


def _count_tokens(
    texts: DataFrame, rule: JaccardRule
) -> tuple[MaterializedTable, MaterializedTable]:
    """Count shingles in one pass: ``(id, own)`` for those unique to a text, ``(token, frequency)`` for the rest."""
    tokens = (
        _explode_tokens(texts, rule)
        .groupBy("token")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
    )
    keyed = tokens.selectExpr(
        "if(holders = 1, id, NULL) AS id",
        "if(holders > 1, token, NULL) AS token",
        "holders",
    )
    counts = store(keyed.groupBy("id", "token").agg(F.sum("holders").alias("count")))
    unique_counts = counts.rows.filter("token IS NULL").selectExpr("id", "count AS own")
    frequencies = counts.rows.filter("id IS NULL").selectExpr(
        "token", "count AS frequency"
    )
    return counts.summarised(unique_counts), counts.summarised(frequencies)


def _shared_tokens(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the ``_explode_tokens`` rows for tokens that occur in multiple texts, with their ``frequency``.

    Texts with too many unique shingles to match any other text are excluded.
    """
    numerator, denominator = rule.ratio
    unique_counts, frequencies = _count_tokens(texts, rule)
    scaled_max_unique = rule.most_shingles(col("text")).cast("long") * (
        denominator - numerator
    )
    eligible_texts = unique_counts.joined_to(texts, "id", "left").filter(
        zeroifnull("own") * denominator <= scaled_max_unique
    )
    return _join_frequencies(_explode_tokens(eligible_texts, rule), frequencies)


def _join_frequencies(tokens: DataFrame, frequencies: MaterializedTable) -> DataFrame:
    """Join ``frequencies`` to ``tokens`` without shuffling the tokens, which are many times larger than their texts.

    If ``frequencies`` is too large to broadcast, each partition looks up each of its distinct tokens once, which also
    avoids hot keys.
    """
    if frequencies.fits_broadcast:
        return frequencies.joined_to(tokens, "token")
    frequencies_by_part = store(
        tokens.select("part", "token").distinct().join(frequencies.rows, "token")
    )
    return tokens.join(
        _repartition_by_part(frequencies_by_part.rows), ["token", "part"]
    )


def _build_prefixes(texts: DataFrame, rule: JaccardRule) -> MaterializedTable:
    """Return each text's profile and ``prefix``: the shingles that could be the rarest one shared with a match."""
    numerator, denominator = rule.ratio
    bit_exprs = (
        f"if((token >> 6) & {_PARITY_LONGS - 1} = {i}, 1L << int(token & 63), 0L)"
        for i in range(_PARITY_LONGS)
    )
    # Including the partition column in the grouping key avoids a shuffle.
    token_sets = (
        _shared_tokens(texts, rule)
        .groupBy("id", "part", "size")
        .agg(
            sort_array(collect_list(_token_sort_key())).alias("rarest_first"),
            (col("size") - count("*")).alias("own"),
            (col("size") - count("*") + F.sum(1 / col("frequency"))).alias("rarity"),
            array(*(bit_xor(expr(bit_expr)) for bit_expr in bit_exprs)).alias("parity"),
        )
    )
    prefix_length = expr(
        f"int(size * {denominator - numerator} DIV {denominator} - own + 1)"
    )
    prefix = F.slice("rarest_first", 1, prefix_length).alias("prefix")
    return store(
        token_sets.filter(prefix_length > 0).select(
            "id", "rarity", *_PROFILE_COLUMNS, prefix
        )
    )


def _build_postings(prefixes: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return one posting per prefix ``token``, with the ``previous`` token and without the wide ``parity`` column.

    If a token is the rarest one that two texts share, their overlap is limited to the shingles from that position on,
    which bounds the other text's size by ``reach``. Any two similar texts therefore have postings for a common token
    that satisfy ``_passes_positional_filter``.
    """
    numerator, denominator = rule.ratio
    postings = prefixes.select("*", posexplode("prefix").alias("position", "token"))
    postings = postings.selectExpr(
        "*", "own + position AS rarer", "get(prefix, position - 1) AS previous"
    )
    postings = postings.withColumn(
        "reach",
        expr(f"(size - rarer) * {numerator + denominator} DIV {numerator} - size"),
    )
    postings = postings.filter(col("reach") * denominator >= col("size") * numerator)
    # Force a sort-merge join: Spark estimates only one posting per text and would otherwise broadcast them.
    return postings.drop("prefix", "position", "own", "parity").hint("merge")


def _select_profiles(prefixes: MaterializedTable) -> MaterializedTable:
    return prefixes.summarised(prefixes.rows.select("id", *_PROFILE_COLUMNS))


def _token_sort_key() -> Column:
    """Return a key for ``token`` that sorts by log ``frequency``. Key collisions only add extra candidates."""
    rank = floor(log2("frequency") * 2 ** (63 - _TOKEN_BITS) / 64)
    return shiftleft(rank, _TOKEN_BITS) + col("token").bitwiseAND(2**_TOKEN_BITS - 1)


def _passes_positional_filter(other_col: str) -> Column:
    """Check that a posting and the one in the struct ``other_col`` each have a size within the other's ``reach``."""
    return expr(f"size <= {other_col}.reach AND {other_col}.size <= reach")


def _passes_profile_filter(other_col: str, rule: JaccardRule) -> Column:
    """Check that a profile and the one in the struct ``other_col`` could belong to similar texts.

    Each unique (``own``) shingle and each differing bit of the ``parity`` bitmaps implies a shingle that only one of
    the texts contains, which gives a lower bound on their symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    numerator, denominator = rule.ratio
    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ {other_col}.parity[{i}])"
        for i in range(_PARITY_LONGS)
    )
    min_difference = f"own + {other_col}.own + {hamming_distance}"
    return expr(
        f"({min_difference}) * {denominator + numerator} <= (size + {other_col}.size) * {denominator - numerator}"
    )


def _top_candidate_pairs(prefixes: MaterializedTable, rule: JaccardRule) -> DataFrame:
    """Pair each posting with the two most likely matches for its token.

    The text with the lowest ``rarity`` is the original in a group of near-duplicates. The text with the fewest
    shingles ``rarer`` than this token has the least extra content among those that share a passage.
    """
    postings = _build_postings(prefixes.rows, rule)
    profiles = _select_profiles(prefixes)
    best_postings = array(
        *(
            min_by(struct(*_POSTING_COLUMNS), struct(order_col, "size", "id"))
            for order_col in ("rarity", "rarer")
        )
    )
    best_by_token = postings.groupBy("token").agg(best_postings.alias("best"))
    best_by_token = store(
        best_by_token.withColumn("best", explode(array_distinct("best")))
    )
    joined = (
        best_by_token.joined_to(postings, "token", skewed=True)
        .filter("id != best.id")
        .filter(_passes_positional_filter("best"))
    )
    pairs = store(joined.selectExpr("best.id AS left", "id").distinct()).rows
    left_profiles = replace(
        profiles,
        rows=profiles.rows.select(
            col("id").alias("left"), struct(*_PROFILE_COLUMNS).alias("best")
        ),
    )
    pairs = profiles.joined_to(
        left_profiles.joined_to(pairs, "left", skewed=True), "id"
    )
    return pairs.filter(_passes_profile_filter("best", rule)).selectExpr(
        "left", "id AS right"
    )


def _cross_component_pairs(
    prefixes: MaterializedTable, components: MaterializedTable, rule: JaccardRule
) -> DataFrame:
    """Return all pairs that pass the prefix filter and span two different components, ``one`` and ``other``.

    Postings in a token's largest component are only joined to postings outside it, never to each other. Postings
    with the same ``previous`` token are also skipped, because that token already covers the pair.
    """
    postings = _build_postings(with_component_id(prefixes.rows, components), rule)
    component_stats = postings.groupBy("token", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        count("*").alias("components"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    token_stats = store(token_stats.filter("components > 1"))
    candidates = token_stats.joined_to(postings, "token", skewed=True).filter(
        "size <= most_reach AND least_size <= reach"
    )
    candidates = store(
        candidates.select("token", "id", "reach", "previous", "component", "largest")
    ).rows
    candidates = _select_profiles(prefixes).joined_to(candidates, "id")
    posting_struct = struct(
        "id", "reach", "previous", "component", *_PROFILE_COLUMNS
    ).alias("outsider")
    minority_postings = store(
        candidates.filter("component != largest").select("token", posting_struct)
    )
    pairs = minority_postings.joined_to(candidates, "token", skewed=True).filter(
        "(previous = outsider.previous) IS NOT TRUE"
    )
    pairs = pairs.filter("component = largest OR component < outsider.component")
    pairs = pairs.filter(
        _passes_positional_filter("outsider") & _passes_profile_filter("outsider", rule)
    )
    return pairs.selectExpr(
        "outsider.id AS left",
        "id AS right",
        "outsider.component AS one",
        "component AS other",
    )


def _explode_tokens(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return ``(part, id, size, token)`` for each of a text's ``size`` distinct shingles, partitioned by ``part``.

    Tokens are salted with the scope, so the same shingle maps to a different token in each scope.
    """
    shingles = array_distinct(rule.shingles(col("text")))
    token_sets = _repartition_by_part(texts).select(
        "part", "id", _scope(texts).alias("scope"), shingles.alias("tokens")
    )
    tokens = token_sets.selectExpr(
        "part",
        "id",
        "scope",
        "bigint(size(tokens)) AS size",
        "explode_outer(tokens) AS token",
    )
    return tokens.selectExpr("part", "id", "size", "token ^ scope AS token")
