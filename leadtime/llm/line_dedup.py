"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions."""

from __future__ import annotations

import random
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from leadtime.llm.components import with_component_id
from leadtime.llm.linking import (
    JaccardRule,
    shared_buckets,
    find_similarity_components,
    small_bucket_pairs,
    assign_scopes,
)
from leadtime.llm.tables import (
    MaterializedTable,
    store,
    materialize_result,
    unique_column_name,
)
from leadtime.llm.text import let
from leadtime.operators.frames import with_columns_evaluated_once
from leadtime.session import session_settings

_SHINGLES_PER_ROW = 48
_ORDERS_PER_TURN = 24
# Integer multiplications defined with ANSI mode off wrap around and skip the expensive overflow check.
_WRAPPING_INTEGERS = {"spark.sql.ansi.enabled": "false"}
_CHAR_BYTES = 4
_KEYS_AT_ONCE = 1 << 24
_LARGEST_SCREENED_BUCKET = 4096
# The low bits of a band key hold two bits from each of the band's first rows. Across all bands, these bits form the
# line's sketch.
_SKETCHED_ROWS = 6
_SKETCH_BITS = 2 * _SKETCHED_ROWS
_SKETCH_MISSES = 1e-9


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    bands: int = 24,
    band_rows: int = 6,
    small_bucket: int = 8,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id`` and line number.

    Texts are split on line feeds. Lines are trimmed, lowercased and compared by their character shingles: all
    substrings of ``shingle_size`` characters, or the whole line if it is shorter. MinHash LSH generates candidate
    pairs, exact Jaccard similarity verifies them, and the connected components of the verified pairs form the groups.
    The default bands give 99.9% recall at a similarity of 0.8, higher recall above it, and always match identical
    lines. More rows per band produce fewer false positives, but require more bands.

    Returns every row of ``docs`` with duplicate lines removed from ``text``, and adds or replaces ``lines_removed``.
    Blank lines are always kept, null text stays null, and long texts are never truncated. Rows with a null ``doc_id``
    are excluded from matching and returned unchanged. Duplicate rows count as one document and get the same result;
    different texts with the same ``doc_id`` are ordered by their hash.
    """
    lines = _explode_non_blank_lines(docs)
    rule = JaccardRule(
        lambda line: _shingles(line, shingle_size),
        lambda line: length(lower(line)),
        threshold,
    )

    def find_removals() -> DataFrame:
        candidates = materialize_result(
            docs.sparkSession,
            lambda: _find_candidate_lines(
                lines, threshold, shingle_size, bands, band_rows
            ),
        )
        members = shared_buckets(
            candidates.rows.filter("bucket IS NOT NULL"), small_bucket
        )
        occurrences = _find_candidate_occurrences(lines, candidates.rows)
        large_buckets = members.rows.filter("crowded")
        large_buckets = (
            assign_scopes(large_buckets) if members.seen["crowded"] else large_buckets
        )
        components = find_similarity_components(
            small_bucket_pairs(members.rows),
            large_buckets,
            occurrences.filter("text IS NOT NULL"),
            rule,
        )
        return _find_duplicate_line_numbers(occurrences.drop("text"), components)

    return _remove_lines(docs, materialize_result(docs.sparkSession, find_removals))


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, version, number, text, id)`` for each non-blank line. ``id`` is a 64-bit hash of the line."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    # The explode forces Spark to hash each text once rather than once per line.
    hashed = valid_docs.select(
        "doc_id", explode(array(xxhash64("text"))).alias("version"), "text"
    )
    lines = hashed.select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("number", "text")
    )
    return lines.filter((F.ascii("text") > 32) | col("text").rlike(r"\S")).withColumn(
        "id", xxhash64("text")
    )


def _encode_utf32(line: Column) -> Column:
    """Trim, lowercase and encode a line as UTF-32 for constant-time slicing. String slicing scans from the start."""
    # Trimming scans the whole line even when there is nothing to trim, so skip it where possible.
    is_trimmed = (F.ascii(line) > 32) & (
        substring(line.cast("binary"), -1, 1) > lit(b" ")
    )
    return encode(
        lower(when(is_trimmed, line).otherwise(btrim(line, lit(" \t\r\f\v")))), "UTF-32"
    )


def _last_shingle_offset(line: Column, shingle_size: int) -> Column:
    return greatest(length(line) - (shingle_size * _CHAR_BYTES - 1), lit(1))


def _shingles(line: Column, shingle_size: int) -> Column:
    def hash_shingles(data: Column) -> Column:
        offsets = sequence(
            lit(1), _last_shingle_offset(data, shingle_size), lit(_CHAR_BYTES)
        )
        return transform(
            offsets,
            lambda offset: xxhash64(
                substring(data, offset, shingle_size * _CHAR_BYTES)
            ),
        )

    return let(_encode_utf32(line), hash_shingles)


def _shingle_hash_rows(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``(id, repeated, shingles)`` with each distinct line's 31-bit shingle hashes, padded with the last one."""
    data = col("data")
    last_offset = col("last")
    shingle_bytes = shingle_size * _CHAR_BYTES
    rows = lines.groupBy("id").agg(
        first("text").alias("text"), (count("*") > 1).alias("repeated")
    )
    rows = rows.withColumn("data", coalesce(_encode_utf32(col("text")), lit(b"")))
    data_and_offset = inline(
        array(struct(data, _last_shingle_offset(data, shingle_size).alias("last")))
    )
    row_offsets = sequence(lit(1), last_offset, lit(_SHINGLES_PER_ROW * _CHAR_BYTES))
    rows = rows.select("id", "repeated", data_and_offset).withColumn(
        "start", explode(row_offsets)
    )
    slice_exprs = (
        f"substring(data, least(start + {i * _CHAR_BYTES}, last), {shingle_bytes})"
        for i in range(_SHINGLES_PER_ROW)
    )
    shingles = array(
        *(expr(f"int(xxhash64({slice_expr}) >>> 33)") for slice_expr in slice_exprs)
    )
    return with_columns_evaluated_once(rows, {"shingles": shingles}).select(
        "id", "repeated", "shingles"
    )


def _compute_minhash_signatures(
    lines: DataFrame, shingle_size: int, bands: int, band_rows: int
) -> DataFrame:
    """Return ``(id, repeated, key_0, ...)`` for each distinct line, with one key per band of its MinHash signature.

    Signatures are larger than most lines, so the lines are shuffled and each signature stays within its task.
    Shingles are exploded and re-aggregated in a single codegen loop, which is many times faster than array lambdas.
    The per-row group lookup costs about as much as hashing the row's shingles for one band, so bands are processed in
    batches, indexed by ``turn``. Each permutation multiplies by its own odd factor modulo 2^32, which keeps the
    permutations independent even with very few shingles. Each shingle's sign bit is set so that its products sort like
    unsigned integers.
    """
    bands_per_batch = min(bands, max(1, _ORDERS_PER_TURN // band_rows))
    # Spark evaluates these expressions once per batch, whereas plain columns would be passed to each permutation again.
    shingle_exprs = [
        f"(coalesce(shingles[{i}], 0) | {-(2**31)})" for i in range(_SHINGLES_PER_ROW)
    ]
    rng = random.Random(0)
    factor_cols = [f"factor_{i}" for i in range(bands_per_batch * band_rows)]
    factor_values = (
        ", ".join(f"int({rng.getrandbits(32) | 1}L)" for _ in factor_cols)
        for _ in range(0, bands, bands_per_batch)
    )
    batch_structs = ", ".join(
        f"struct({batch}, {values})" for batch, values in enumerate(factor_values)
    )
    permuted_hashes = (
        ", ".join(f"{shingle} * {factor}" for shingle in shingle_exprs)
        for factor in factor_cols
    )
    minhash_exprs = [f"min(least({hashes})) + {2**31}L" for hashes in permuted_hashes]
    bucket_cols = (
        _lsh_band_key(
            f"turn * {bands_per_batch} + {i}",
            minhash_exprs[i * band_rows : (i + 1) * band_rows],
        ).alias(f"bucket_{i}")
        for i in range(bands_per_batch)
    )
    with session_settings(lines.sparkSession, _WRAPPING_INTEGERS):
        rows = _shingle_hash_rows(lines, shingle_size)
        rows = rows.select(
            "*", inline(expr(f"array({batch_structs})")).alias("turn", *factor_cols)
        )
        rows = rows.groupBy("id", "turn").agg(
            F.max("repeated").alias("repeated"), *bucket_cols
        )
    key_exprs = (
        f"bit_or(if(turn = {band // bands_per_batch}, bucket_{band % bands_per_batch}, 0L)) AS key_{band}"
        for band in range(bands)
    )
    return rows.groupBy("id").agg(
        F.max("repeated").alias("repeated"), *map(expr, key_exprs)
    )


def _lsh_band_key(band_expr: str, minhash_exprs: list[str]) -> Column:
    """Hash a band's index and MinHash values into a key, with the band's part of the sketch in the low bits."""
    key = f"xxhash64({band_expr}, {', '.join(minhash_exprs)})"
    for row in range(_SKETCHED_ROWS):
        key = f"shiftleft({key}, 2)" + (
            f" | (xxhash64({minhash_exprs[row]}) & 3)"
            if row < len(minhash_exprs)
            else ""
        )
    return expr(key)


def _find_candidate_lines(
    lines: DataFrame, threshold: float, shingle_size: int, bands: int, band_rows: int
) -> DataFrame:
    """Return ``(id, bucket)`` for near-duplicate candidates, plus a null-bucket row for each exactly repeated line.

    Together the band keys are larger than the text, so they are materialized once and grouped a few bands at a time.
    """
    key_cols = [f"key_{band}" for band in range(bands)]
    signatures = store(
        _compute_minhash_signatures(lines, shingle_size, bands, band_rows)
    )
    candidate_dfs = [
        signatures.rows.filter("repeated").select(
            "id", lit(None).cast("long").alias("bucket")
        )
    ]
    max_distance = _max_sketch_distance(
        bands * min(band_rows, _SKETCHED_ROWS), threshold
    )
    sketch_cols = _pack_sketch(key_cols)
    batch_size = max(1, _KEYS_AT_ONCE // max(signatures.count, 1))
    for key_batch in (
        key_cols[start : start + batch_size] for start in range(0, bands, batch_size)
    ):
        members = with_columns_evaluated_once(signatures.rows, sketch_cols)
        members = members.select(
            "id", *sketch_cols, explode(array(*key_batch)).alias("bucket")
        )
        candidate_dfs.append(
            materialize_result(
                lines.sparkSession,
                partial(_filter_by_sketch_distance, members, max_distance),
            ).rows
        )
    return reduce(DataFrame.unionByName, candidate_dfs)


def _pack_sketch(keys: list[str]) -> dict[str, Column]:
    """Pack the low bits of the band ``keys`` into as few 64-bit columns as possible."""
    low_bits = [f"({key} & {2**_SKETCH_BITS - 1})" for key in keys]
    keys_per_col = 64 // _SKETCH_BITS
    shifted = [
        f"shiftleft({bits}, {i % keys_per_col * _SKETCH_BITS})"
        for i, bits in enumerate(low_bits)
    ]
    return {
        f"sketch_{i}": expr(" | ".join(shifted[i : i + keys_per_col]))
        for i in range(0, len(keys), keys_per_col)
    }


def _max_sketch_distance(rows: int, threshold: float) -> int:
    """Return the Hamming distance over ``rows`` that similar lines exceed with probability <= ``_SKETCH_MISSES``."""
    mismatch_prob = (1 - threshold) * 3 / 4
    pmf = [1.0]
    for _ in range(rows):
        pmf = [
            p_same * (1 - mismatch_prob) + p_prev * mismatch_prob
            for p_same, p_prev in zip([*pmf, 0], [0, *pmf])
        ]
    return next(
        distance
        for distance, cdf in enumerate(accumulate(pmf))
        if cdf >= 1 - _SKETCH_MISSES
    )


def _filter_by_sketch_distance(members: DataFrame, allowed: int) -> DataFrame:
    """Return ``(id, bucket)`` for ``members`` whose sketch is within distance ``allowed`` of another in the bucket.

    Random bucket collisions between unrelated lines grow quadratically with corpus size, so they are filtered out here
    before any text is fetched. Buckets too large for pairwise sketch comparison are passed through unfiltered.
    """
    sketch_cols = members.drop("id", "bucket").columns
    bucketed = shared_buckets(members, _LARGEST_SCREENED_BUCKET).rows
    small_buckets = bucketed.filter("NOT crowded").drop("crowded")
    xor_exprs = (f"(one.{name} ^ other.{name})" for name in sketch_cols)
    distance_expr = " + ".join(
        f"bit_count(({bits} | {bits} >>> 1) & {2**64 // 3}L)" for bits in xor_exprs
    )
    join_condition = expr(
        f"one.bucket = other.bucket AND one.id != other.id AND {distance_expr} <= {allowed}"
    )
    matched = small_buckets.alias("one").join(
        small_buckets.hint("merge").alias("other"), join_condition, "semi"
    )
    return matched.select("id", "bucket").unionByName(
        bucketed.filter("crowded").select("id", "bucket")
    )


def _find_candidate_occurrences(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every occurrence of the ``candidates``, the only removable lines. Text is null unless it has a bucket."""
    candidate_ids = store(
        candidates.groupBy("id").agg((count("bucket") > 0).alias("member"))
    )
    occurrences = candidate_ids.joined_to(lines, "id", skewed=True)
    return store(
        occurrences.withColumn("text", when(col("member"), col("text"))).drop("member")
    ).rows


def _find_duplicate_line_numbers(
    places: DataFrame, components: MaterializedTable
) -> DataFrame:
    """Return ``(doc_id, version, numbers)``, listing each document's lines that are not first in their component."""
    location = struct("doc_id", "version", "number")
    occurrences = store(with_component_id(places, components).drop("id"))
    first_occurrences = occurrences.rows.groupBy("component").agg(
        F.min(location).alias("first"), count("*").alias("count")
    )
    first_occurrences = occurrences.summarised(
        first_occurrences.filter("count > 1").drop("count")
    )
    duplicates = first_occurrences.joined_to(
        occurrences.rows, "component", skewed=True
    ).filter(location != col("first"))
    line_numbers = duplicates.groupBy("doc_id", "version").agg(
        collect_set("number").alias("numbers")
    )
    return line_numbers.coalesce(occurrences.tasks)


def _remove_lines(docs: DataFrame, removals: MaterializedTable) -> DataFrame:
    version_col = unique_column_name(docs, "version")
    numbers_col = unique_column_name(docs, "numbers")
    keyed = docs.withColumn(version_col, xxhash64("text"))
    joined = removals.renamed(version=version_col, numbers=numbers_col).joined_to(
        keyed, ["doc_id", version_col], "left"
    )

    def concat_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), numbers_col)
        return concat_ws("\n", transform(kept_indices, lambda index: lines[index]))

    text = when(isnull(numbers_col), col("text")).otherwise(
        let(split("text", "\n"), concat_remaining_lines)
    )
    output_cols = {"text": text, "lines_removed": zeroifnull(array_size(numbers_col))}
    return joined.withColumns(output_cols).drop(version_col, numbers_col)
