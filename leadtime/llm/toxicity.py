"""Toxicity scoring with a convolutional network and a decision threshold calibrated per language.

Languages are inferred from the text by clustering letter frequencies, so scores do not depend on metadata.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, octet_length, struct, xxhash64

from leadtime.functions.columns import alias_columns
from leadtime.llm.convnet import ConvNet, sigmoid, train, hash_words_to_buckets
from leadtime.llm.labels import to_binary_labels
from leadtime.llm.tables import store
from leadtime.llm.text import row_key, text_or_empty, with_computed_columns

_NUM_FOLDS = 3
# The number of minority-class examples at which a language's threshold and the global threshold have equal weight.
_THRESHOLD_PRIOR_STRENGTH = 50
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a letter-frequency centroid (``languages``) and a logit threshold per language."""

    net: ConvNet | None
    languages: np.ndarray
    thresholds: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model as a compressed NumPy archive."""
        archive, weights = io.BytesIO(), vars(self.net) if self.net else {}
        np.savez_compressed(
            archive, languages=self.languages, thresholds=self.thresholds, **weights
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> ToxicityModel:
        arrays = dict(np.load(io.BytesIO(archive)))
        languages = arrays.pop("languages")
        thresholds = arrays.pop("thresholds")
        return cls(ConvNet(**arrays) if arrays else None, languages, thresholds)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        logits = np.array(
            [
                self.net.logit(hash_words_to_buckets(text)) if self.net else 0.0
                for text in texts
            ]
        )
        return sigmoid(
            logits
            - self.thresholds[
                (_letter_profiles(texts) @ self.languages.T).argmax(axis=1)
            ]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= 0.5`` and 0 otherwise.

        The score depends only on the full ``text``, so identical texts score the same. Null text is treated as empty.
        """
        scored = with_computed_columns(
            docs,
            lower("text"),
            "score double",
            lambda texts: {"score": self.scores(texts)},
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of ``docs`` that are predicted toxic, leaving the rest unchanged."""
        return (
            self.predict(docs.select(struct("*").alias("row"), "text"))
            .filter("predicted = 0")
            .select("row.*")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 24 << 20,
    languages: int = 8,
    steps: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents that have a binary label in ``labels`` (``doc_id``, ``toxic``).

    Training uses a seeded sample of distinct full texts, capped at ``max_examples`` and ``max_bytes``, with half of
    each cap per class. A text with conflicting labels is treated as toxic. If only one class is present, the model
    always predicts that class; with no examples it always predicts non-toxic.
    """
    sample = _sample_examples(
        docs, to_binary_labels(labels, "toxic"), max_examples // 2, max_bytes // 2, seed
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted(
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        texts = [text for _, text, _ in examples]
        targets = np.array([label for _, _, label in examples], np.int64)
        yield pa.record_batch(
            {
                "model": [
                    fit_on_examples(texts, targets, languages, steps, seed).to_bytes()
                ]
            }
        )

    # Train on the bounded sample in a single task, so that only the weights are collected to the driver.
    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    if not model_rows:
        return fit_on_examples([], np.zeros(0, np.int64), languages, steps, seed)
    return ToxicityModel.from_bytes(model_rows[0].model)


def fit_on_examples(
    texts: Sequence[bytes], labels: np.ndarray, languages: int, steps: int, seed: int
) -> ToxicityModel:
    """Train on all examples, and calibrate the thresholds on out-of-fold logits."""
    if len(set(labels)) < 2:
        return ToxicityModel(
            None, np.zeros((1, 256)), np.array([-10.0 if labels.any() else 10.0])
        )
    buckets = [hash_words_to_buckets(text) for text in texts]
    net = train(buckets, labels, steps, seed)
    profiles = _letter_profiles(texts)
    centroids = _spherical_kmeans(profiles, languages)
    if np.bincount(labels).min() < _NUM_FOLDS:
        return ToxicityModel(net, centroids, np.zeros(len(centroids)))

    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    logits = np.zeros(len(texts))
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        fold_net = train(
            [buckets[i] for i in train_indices], labels[train_indices], steps, seed
        )
        logits[folds == fold] = [
            fold_net.logit(buckets[i]) for i in np.flatnonzero(folds == fold)
        ]

    global_threshold = _find_best_threshold(logits, labels)
    language_ids = (profiles @ centroids.T).argmax(axis=1)
    thresholds = np.full(len(centroids), global_threshold)
    for language in range(len(centroids)):
        mask = language_ids == language
        if support := np.bincount(labels[mask], minlength=2).min():
            weight = support / (support + _THRESHOLD_PRIOR_STRENGTH)
            thresholds[language] += weight * (
                _find_best_threshold(logits[mask], labels[mask]) - global_threshold
            )
    return ToxicityModel(net, centroids, thresholds)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts and ``max_bytes`` bytes per class, as ``(lot, text, label)``.

    ``lot`` is a seeded hash of the text, used as the random sort key.
    """
    text = text_or_empty()
    candidates = docs.select(
        "doc_id",
        *alias_columns(
            row=row_key(), lot=xxhash64(lit(seed), text), size=octet_length(text)
        ),
    )
    candidates = (
        candidates.filter(col("size") <= max_bytes)
        .join(labels, "doc_id")
        .groupBy("lot", "size")
    )
    candidates = store(
        candidates.agg(F.min("row").alias("row"), F.max("label").alias("label"))
    ).rows
    non_toxic, toxic = (
        candidates.filter(col("label") == label).orderBy("lot").limit(max_examples)
        for label in (0, 1)
    )
    sampled = non_toxic.union(toxic).coalesce(1)
    sampled = sampled.withColumn(
        "filled", F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    )
    selected = store(
        sampled.filter(col("filled") <= max_bytes).select("row", "lot", "label")
    )
    examples = selected.joined_to(docs.select(row_key().alias("row"), "text"), "row")
    return examples.select(
        "lot", lower(text).cast("binary").alias("text"), "label"
    ).distinct()


def _letter_profiles(texts: Sequence[bytes]) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its letter bytes."""
    counts = (
        np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )
        * _IS_LETTER
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _spherical_kmeans(profiles: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return spherical k-means centroids, initialised from the first profiles, which are already in random order."""
    centroids = profiles[:num_clusters]
    for _ in range(10):
        assignments = (profiles @ centroids.T).argmax(axis=1)
        sums = np.array(
            [
                profiles[assignments == cluster].sum(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
    return centroids


def _find_best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold that minimises the Brier score, which lies midway between well-separated classes."""
    candidates = np.linspace(logits.min(), logits.max(), 201)
    return float(
        min(
            candidates,
            key=lambda threshold: np.square(sigmoid(logits - threshold) - labels).sum(),
        )
    )
