"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1994; Mehlhorn et al., 1997).

A text is split into short phrases, each phrase is hashed, and the hash sequence is parsed again until one hash remains.
Phrase boundaries come from deterministic coin tossing, which depends on only a few neighbours. The interior of a
passage is therefore parsed into the same phrases regardless of its position or the text that contains it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    lit,
    sequence,
    size,
    substring,
    unbase64,
    when,
)

from leadtime.functions.columns import ColumnOrName, column, quoted
from leadtime.llm.hashing import GOLDEN_GAMMA, splitmix64_mix
from leadtime.llm.text import let, with_computed_columns

NUM_MINHASH_BINS = 96
MIN_PHRASE_BYTES = 10
# Four rounds of deterministic coin tossing reduce 64-bit hashes to six colours.
_COIN_TOSS_ROUNDS = 4
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ParseLevel:
    """One parse tree level for a batch of texts: each phrase's hash (``names``), length in bytes, and text index."""

    names: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def __getitem__(self, index: np.ndarray) -> ParseLevel:
        return ParseLevel(self.names[index], self.lengths[index], self.texts[index])

    def openers(self) -> np.ndarray:
        """Return a boolean mask marking the first phrase of each text."""
        return _differs_from_previous(self.texts)

    def roots(self) -> np.ndarray:
        """Return a boolean mask marking phrases that span an entire text."""
        is_text_start = self.openers()
        return is_text_start & np.roll(is_text_start, -1)


def with_fingerprint(
    docs: DataFrame, text: ColumnOrName = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add or replace the column ``name`` with a 256-character Base64 fingerprint of the full text.

    The fingerprint is a one-permutation MinHash over the hashes of the full text and of every phrase of at least
    ``MIN_PHRASE_BYTES`` bytes. It depends only on the text, so identical texts have identical fingerprints. Null text
    is treated as empty. Use ``fingerprint_similarity`` to compare two fingerprints.
    """
    return with_computed_columns(
        docs,
        column(text),
        f"{quoted(name)} string",
        lambda texts: {name: fingerprint_texts(texts)},
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase sets. Identical fingerprints score 1."""

    def estimate_jaccard(pair: Column) -> Column:
        def count_bins(predicate) -> Column:
            offsets = sequence(lit(1), lit(2 * NUM_MINHASH_BINS), lit(2))
            return size(
                F.filter(
                    offsets,
                    lambda pos: predicate(
                        substring(pair[0], pos, 2), substring(pair[1], pos, 2)
                    ),
                )
            )

        num_both_empty = count_bins(
            lambda a, b: (a == lit(bytes(2))) & (b == lit(bytes(2)))
        )
        return 1 - count_bins(lambda a, b: a != b) / greatest(
            NUM_MINHASH_BINS - num_both_empty, lit(1)
        )

    signatures = array(unbase64(column(left)), unbase64(column(right)))
    return when(
        column(left).isNotNull() & column(right).isNotNull(),
        let(signatures, estimate_jaccard),
    )


def fingerprint_texts(texts: Sequence[bytes]) -> list[str]:
    min_hashes = np.full(len(texts) * NUM_MINHASH_BINS, _EMPTY_BIN, np.uint64)
    for level in parse_levels(texts):
        eligible = level[(level.lengths >= MIN_PHRASE_BYTES) | level.roots()]
        bins = ((eligible.names >> np.uint64(16)) % np.uint64(NUM_MINHASH_BINS)).astype(
            np.int64
        )
        np.minimum.at(
            min_hashes,
            eligible.texts * np.int64(NUM_MINHASH_BINS) + bins,
            eligible.names,
        )
    signatures = np.where(
        min_hashes == _EMPTY_BIN, 0, np.maximum(min_hashes.astype(np.uint16), 1)
    ).astype(">u2")
    return [
        base64.b64encode(row.tobytes()).decode()
        for row in signatures.reshape(-1, NUM_MINHASH_BINS)
    ]


def parse_levels(texts: Sequence[bytes]) -> Iterator[ParseLevel]:
    """Yield parse tree levels bottom-up. Once a text is reduced to one phrase, it is omitted from later levels."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    level = ParseLevel(
        splitmix64_mix(np.arange(1, 257, dtype=np.uint64))[data],
        np.ones(len(data), np.int32),
        text_indices,
    )
    while len(level.names):
        level = _merge_blocks(_merge_runs(level))
        yield level
        if (is_root := level.roots()).any():
            level = level[~is_root]


def _merge_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of identical phrases into one phrase, so that adjacent hashes always differ."""
    starts = np.flatnonzero(_differs_from_previous(level.names) | level.openers())
    run_lengths = np.diff(starts, append=len(level.names))
    merged = level[starts]
    run_indices = np.flatnonzero(run_lengths > 1)
    merged.names[run_indices] = splitmix64_mix(
        merged.names[run_indices] + run_lengths[run_indices].astype(np.uint64)
    )
    merged.lengths[run_indices] *= run_lengths[run_indices]
    return merged


def _merge_blocks(level: ParseLevel) -> ParseLevel:
    """Merge phrases into hashed blocks that start at the colouring's local maxima, which are two to ten phrases apart."""
    is_text_start = level.openers()
    colours = level.names
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _deterministic_coin_toss(colours, text_starts)
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= (
        (colours[1:-1] > colours[:-2])
        & (colours[1:-1] > colours[2:])
        & ~is_text_start[:-2]
        & ~is_text_start[2:]
    )
    starts = np.flatnonzero(is_boundary)

    # Weight each phrase hash by its position in the block, so that the block hash is order-sensitive.
    positions = np.arange(len(is_boundary)) - np.repeat(
        starts, np.diff(starts, append=len(is_boundary))
    )
    weights = np.cumprod(np.full(positions.max() + 1, GOLDEN_GAMMA))
    block_hashes = splitmix64_mix(
        np.add.reduceat(level.names * weights[positions], starts)
    )
    return ParseLevel(
        block_hashes,
        np.add.reduceat(level.lengths, starts, dtype=np.int32),
        level.texts[starts],
    )


def _deterministic_coin_toss(
    colours: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Recolour each phrase using the index and value of the lowest bit that differs from the previous phrase's colour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs
