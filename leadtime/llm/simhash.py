"""SimHash fingerprints of sliding windows, and a Hamming-radius join against target fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from leadtime.llm.tables import BROADCAST_BYTES, store
from leadtime.operators.frames import union_all

_BLOCKS, _BLOCK_BITS = 4, 16


def compute_window_fingerprints(windows: DataFrame, max_width: int) -> DataFrame:
    """Replace ``features`` with the ``fingerprint`` of its ``width`` hashes starting at ``position``.

    Each fingerprint bit is the majority vote of that bit across the window's hashes. Widths must be odd and at most
    ``max_width``. All 64 bits are counted in parallel, by a network of bitwise full adders over longs.
    """
    passthrough_cols = [name for name in windows.columns if name != "features"]
    # With 2^k - 1 inputs the majority is the top bit of the count. Narrower windows are padded with cancelling votes.
    num_planes = max_width.bit_length()
    offsets = range(2**num_planes - 1)
    votes = [
        f"coalesce(if(width > {i}, features[position + {i}], NULL), {-(i % 2)}L)"
        for i in offsets
    ]
    terms_by_weight, aliases = [votes, *([] for _ in range(num_planes - 1))], (
        f"bits_{i}" for i in count()
    )
    while not terms_by_weight[-1]:
        sums = _carry_save_add(terms_by_weight)
        terms_by_weight = [[next(aliases) for _ in terms] for terms in sums]
        aliased_exprs = (
            f"{term} AS {name}"
            for pair in zip(sums, terms_by_weight)
            for term, name in zip(*pair)
        )
        windows = windows.selectExpr(*passthrough_cols, *aliased_exprs)
    return windows.select(
        *passthrough_cols, col(terms_by_weight[-1][0]).alias("fingerprint")
    )


def join_within_hamming_radius(
    windows: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """Join ``windows`` to each fingerprint in ``targets`` that has the same ``width`` and is within ``radius`` bits.

    The matched fingerprint is added as ``wanted``, and the result may contain duplicate pairs. This uses multi-index
    hashing (Norouzi, Punjani and Fleet, 2012): fingerprints are split into four blocks, one of which must differ in at
    most ``radius // 4`` bits. The index holds all such variants of each block, so no match is missed. There are too
    many windows to shuffle, so an index too large for one broadcast is split into chunks. Each chunk is searched in a
    separate job, which holds only that chunk.
    """
    flip_masks = [
        mask for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= radius // _BLOCKS
    ]
    keys = (
        targets.select("width", "fingerprint")
        .distinct()
        .withColumn("key", explode(_block_keys()))
    )
    variants = keys.withColumn("flip", explode(lit(flip_masks)))
    index = store(variants.selectExpr("key ^ flip AS key", "fingerprint AS wanted"))

    probes = windows.withColumn("key", explode(_block_keys()))
    num_chunks = 1 + index.size // BROADCAST_BYTES
    chunk_id = pmod(xxhash64("wanted"), lit(num_chunks))

    def find_matches(chunk: int) -> DataFrame:
        candidates = probes.join(broadcast(index.rows.filter(chunk_id == chunk)), "key")
        return candidates.filter(
            expr("bit_count(fingerprint ^ wanted)") <= radius
        ).drop("key")

    return (
        find_matches(0)
        if num_chunks == 1
        else union_all(store(find_matches(chunk)).rows for chunk in range(num_chunks))
    )


def _carry_save_add(terms_by_weight: Sequence[Sequence[str]]) -> list[list[str]]:
    """Apply one adder layer, reducing every three terms of a weight to a sum and a carry at the next weight."""
    sums = [[] for _ in terms_by_weight]
    for weight, terms in enumerate(terms_by_weight):
        for a, b, c in zip(terms[::3], terms[1::3], terms[2::3]):
            sums[weight].append(f"{a} ^ {b} ^ {c}")
            sums[weight + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
        sums[weight] += terms[len(terms) - len(terms) % 3 :]
    return sums


def _block_keys() -> Column:
    """Return a join key for each block of ``fingerprint``, packing the width, the block index and the block's bits."""
    return array(
        *(
            shiftleft(col("width").cast("long") * _BLOCKS + block, _BLOCK_BITS)
            + shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
                2**_BLOCK_BITS - 1
            )
            for block in range(_BLOCKS)
        )
    )
