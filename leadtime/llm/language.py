"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each model uses prediction by partial matching (PPM, method C with exclusion; Moffat, 1990). A byte is encoded in the
longest context in which it was observed, after an escape from each longer context. The models are static, so a text's
code length is independent of the other texts being scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    expr,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from leadtime.functions.columns import column
from leadtime.llm.tables import MaterializedTable, store, unique_column_name
from leadtime.llm.text import chunk_texts, text_or_empty, with_computed_columns
from leadtime.operators.running import with_running_aggregates

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = b"\xff"
# Partition key: the last context byte. All non-empty contexts of an n-gram end in it, so branches are independent.
_BRANCH_EXPR = "(gram >> 8) & 255"


@dataclass(frozen=True)
class _ContextLevel:
    """One level of a context tree. Each n-gram is a context followed by one byte, packed into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language, with levels ordered from the empty context to the longest."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        root: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> ContextTree:
        """Build all levels from highest-order n-gram counts, or a subset of branches given ``root`` unigram counts.

        An escape excludes the bytes observed in its context. Their probability mass in the next shorter context is
        known in advance, so the exclusion adjustment is precomputed into the escape cost.
        """
        levels = []
        lower_ngrams = np.zeros(1, np.int64)
        lower_probs = np.full(1, 1 / 256)
        for depth in range(order + 1):
            source_ngrams, source_counts = (
                root if root and not depth else (ngrams, counts)
            )
            level_ngrams, ngram_idx = np.unique(
                _ngram_suffix(source_ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, source_counts)
            contexts, context_idx, num_distinct = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, level_counts) + num_distinct
            excluded_mass = np.bincount(
                context_idx,
                lower_probs[
                    np.searchsorted(lower_ngrams, _ngram_suffix(level_ngrams, depth))
                ],
            )
            probs = level_counts / totals[context_idx]
            levels.append(
                _ContextLevel(
                    level_ngrams,
                    -np.log2(probs),
                    contexts,
                    np.log2(totals / num_distinct * (1 - excluded_mass)),
                )
            )
            lower_ngrams, lower_probs = level_ngrams, probs
        return cls(tuple(levels))

    def with_pruned_level(self, ngrams: np.ndarray, probs: np.ndarray) -> ContextTree:
        """Append a pruned level from the sorted, retained ``ngrams`` and their unpruned probabilities ``probs``.

        The escape receives each context's remaining probability mass and excludes only the retained n-grams.
        """
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        excluded_mass = np.bincount(context_idx, np.exp2(-self.bits(ngrams)))
        escape_bits = np.log2(
            (1 - excluded_mass) / (1 - np.bincount(context_idx, probs))
        )
        return ContextTree(
            (
                *self.levels,
                _ContextLevel(ngrams, -np.log2(probs), contexts, escape_bits),
            )
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _ngram_suffix(ngrams[pending], depth + 1)
            indices, found = _search_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices[found]]
            pending = pending[~found]
            indices, found = _search_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += level.escape_bits[indices[found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(
        self, texts: Sequence[bytes], branches: range = range(256)
    ) -> np.ndarray:
        """Return a text-by-language matrix of code lengths, counting only bytes preceded by a byte in ``branches``."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ngram_idx, ngrams = pd.factorize(_extract_ngrams(texts, self.order), sort=True)
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        bits = np.zeros((len(texts), len(self.trees)))
        in_branches = np.isin((ngrams >> 8) & 255, branches)
        ngram_bits = np.zeros(len(ngrams))
        for lang_idx, tree in enumerate(self.trees.values()):
            ngram_bits[in_branches] = tree.bits(ngrams[in_branches])
            bits[lengths > 0, lang_idx] = np.add.reduceat(ngram_bits[ngram_idx], starts)
        return bits

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, its posterior probability ``score``, and its code length ``bits``.

        Predictions depend only on the full ``text``, so identical texts get identical results. Ties go to the language
        that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty.
        """
        languages = np.array([*self.trees, UNDETERMINED], object)

        def predict_batch(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
            bits = self.code_lengths(texts)
            min_bits = bits.min(axis=1)
            has_text = np.fromiter(map(bool, texts), bool, len(texts))
            score = has_text / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            return {
                "lang_pred": languages[np.where(has_text, bits.argmin(axis=1), -1)],
                "score": score,
                "bits": min_bits,
            }

        if not self.trees:
            return docs.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0), "bits": lit(0.0)}
            )
        return with_computed_columns(
            docs,
            _text_if_has_letters(),
            "lang_pred string, score double, bits double",
            predict_batch,
        )


@dataclass(frozen=True)
class StoredLanguageModel:
    """A ``LanguageModel`` that keeps its ``counts`` on shared storage and loads one partition of branches at a time.

    Code length is additive over bytes, so summing over the partitions in ``parts`` gives the full model's result.
    """

    order: int
    counts: DataFrame
    roots: dict[str, tuple[np.ndarray, np.ndarray]]
    parts: tuple[range, ...]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict as ``LanguageModel.predict`` does, with one pass over the texts per model partition."""
        join_key = unique_column_name(docs, "digest")
        digest = unhex(sha2(text_or_empty(), 256))
        texts = docs.select(digest.alias("digest"), "text")
        partial_dfs = [
            store(self._shares(texts, branches)).rows.withColumn(
                "part", lit(branches.start)
            )
            for branches in self.parts
        ]
        ordered_bits = sort_array(collect_list(struct("part", "bits")))["bits"]
        zeros = array_repeat(lit(0.0), len(self.roots))
        total_bits = aggregate(
            ordered_bits,
            zeros,
            lambda acc, partial_bits: zip_with(acc, partial_bits, lambda a, b: a + b),
        )
        totals = (
            reduce(DataFrame.unionByName, partial_dfs)
            .groupBy("digest")
            .agg(total_bits.alias("all"))
        )
        min_bits = col("bits")
        normalizer = aggregate(
            "all", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
        )
        prediction = struct(
            element_at(
                lit(list(self.roots)), array_position("all", min_bits).cast("int")
            ).alias("lang_pred"),
            (1 / normalizer).alias("score"),
            min_bits,
        )
        prediction_col = unique_column_name(docs, "best")
        totals = totals.withColumn("bits", array_min("all"))
        predictions = store(
            totals.select(
                col("digest").alias(join_key), prediction.alias(prediction_col)
            )
        )
        joined = predictions.joined_to(
            docs.withColumn(join_key, digest), join_key, "left", skewed=True
        )
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits": 0.0}
        output_cols = {
            name: coalesce(col(prediction_col)[name], lit(default))
            for name, default in defaults.items()
        }
        return (
            joined.select(*map(column, docs.columns), prediction_col)
            .withColumns(output_cols)
            .drop(prediction_col)
        )

    def _shares(self, texts: DataFrame, branches: range) -> DataFrame:
        """Return ``(digest, bits)``: the partial code lengths over ``branches`` for each distinct text with a letter."""
        counts = _collect_counts_by_language(
            self.counts.where(
                f"({_BRANCH_EXPR}) BETWEEN {branches.start} AND {branches.stop - 1}"
            )
        )
        trees = {
            lang: ContextTree.from_counts(
                *counts.get(lang, root), self.order if lang in counts else 0, root
            )
            for lang, root in self.roots.items()
        }
        model = LanguageModel(self.order, trees)

        def score_chunk(chunk: Sequence[bytes]) -> dict[str, list]:
            return {"bits": list(model.code_lengths(chunk, branches))}

        texts_with_letters = texts.where(_text_if_has_letters().isNotNull())
        partial_df = with_computed_columns(
            texts_with_letters, col("text"), "bits array<double>", score_chunk
        )
        return partial_df.select("digest", "bits").distinct()


def fit_language_model(
    labelled: DataFrame,
    order: int = 3,
    max_grams: int | None = None,
    grams_at_once: int = 2_000_000,
) -> LanguageModel | StoredLanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time, and null or empty texts are ignored. By default, no n-grams are pruned. A
    model with more than ``grams_at_once`` n-grams is loaded one partition at a time, which affects results only through
    rounding. A partition exceeds that limit only when a single branch (last context byte) does.

    Set ``max_grams`` to cap the number of highest-order n-grams, trading accuracy for model size. Each language then
    keeps the same number of its most frequent n-grams and encodes the rest through escapes. Retained n-grams and all
    lower-order n-grams, which are never pruned, have the same code lengths as in the unpruned model.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                chunk_counts = [
                    pd.Series(_extract_ngrams(chunk, order)).value_counts(sort=False)
                    for chunk in chunk_texts(texts.tolist())
                ]
                counts = pd.concat(chunk_counts).groupby(level=0).sum()
                yield pd.DataFrame(
                    {"lang": lang, "gram": counts.index, "seen": counts.to_numpy()}
                )

    texts = labelled.where(col("lang").isNotNull()).select(
        "lang", text_or_empty().cast("binary").alias("text")
    )
    counts = texts.mapInPandas(
        count_ngrams, "lang string, gram long, seen long"
    ).groupBy("lang", "gram")
    counts = store(
        counts.agg(F.sum("seen").alias("seen")), languages=size(collect_set("lang"))
    )
    if max_grams is not None and counts.count > max_grams:
        return _build_pruned_model(counts, order, max_grams)
    if counts.count > grams_at_once:
        return _build_stored_model(counts.rows, order, grams_at_once)
    return LanguageModel(order, _build_unpruned_trees(counts.rows, order))


def _build_stored_model(
    counts: DataFrame, order: int, grams_at_once: int
) -> StoredLanguageModel:
    starts, partition_size = [0], 0
    for branch, num_ngrams in sorted(
        counts.groupBy(expr(_BRANCH_EXPR)).count().collect()
    ):
        if partition_size and partition_size + num_ngrams > grams_at_once:
            starts.append(branch)
            partition_size = 0
        partition_size += num_ngrams
    unigram_counts = counts.groupBy(
        "lang", col("gram").bitwiseAND(255).alias("gram")
    ).agg(F.sum("seen").alias("seen"))
    return StoredLanguageModel(
        order,
        counts,
        _collect_counts_by_language(unigram_counts),
        tuple(map(range, starts, [*starts[1:], 256])),
    )


def _build_pruned_model(
    counts: MaterializedTable, order: int, max_grams: int
) -> LanguageModel:
    lower_order_groups = counts.rows.groupBy(
        "lang", col("gram").bitwiseAND(256**order - 1).alias("gram")
    )
    trees = _build_unpruned_trees(
        lower_order_groups.agg(F.sum("seen").alias("seen")), order - 1
    )
    top_ngrams = _top_ngrams(counts.rows, max_grams // counts.seen["languages"])
    for lang, rows in (
        top_ngrams.toArrow().to_pandas().sort_values("gram").groupby("lang")
    ):
        trees[lang] = trees[lang].with_pruned_level(
            rows["gram"].to_numpy(), rows["chance"].to_numpy()
        )
    return LanguageModel(order, trees)


def _build_unpruned_trees(counts: DataFrame, order: int) -> dict[str, ContextTree]:
    return {
        lang: ContextTree.from_counts(*lang_counts, order)
        for lang, lang_counts in _collect_counts_by_language(counts).items()
    }


def _collect_counts_by_language(
    counts: DataFrame,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    lang_groups = counts.toArrow().to_pandas().groupby("lang")
    return {
        lang: (rows["gram"].to_numpy(), rows["seen"].to_numpy())
        for lang, rows in lang_groups
    }


def _text_if_has_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), col("text"))


def _top_ngrams(counts: DataFrame, top_k: int) -> DataFrame:
    """Return ``(lang, gram, chance)`` for the ``top_k`` n-grams per language, with probabilities from unpruned counts."""
    counts = counts.withColumn("context", shiftright("gram", 8))
    totals = counts.groupBy("lang", "context").agg(
        (F.sum("seen") + count("*")).alias("total")
    )
    ranked = counts.withColumns({"rarity": -col("seen"), "rank": lit(1)})
    top_ngrams = with_running_aggregates(
        ranked, ["lang"], ["rarity", "gram"], sums=["rank"]
    ).where(col("rank_before") < top_k)
    return top_ngrams.join(totals, ["lang", "context"]).selectExpr(
        "lang", "gram", "seen / total AS chance"
    )


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return one n-gram per input byte, packing the byte and the preceding ``order`` bytes into an integer."""
    padding = _START_BYTE * order
    data = np.frombuffer(padding + padding.join(texts), np.uint8)
    ngrams = np.zeros(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    ends = np.cumsum([len(text) + order for text in texts[:-1]], dtype=np.int64)
    return np.delete(ngrams, (ends[:, None] - np.arange(1, order + 1)).ravel())


def _ngram_suffix(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
