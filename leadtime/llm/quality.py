"""Document quality scoring from text features and per-site priors.

A logistic regression on text features gives each document a logit. Sites form a hierarchy of beta priors: a path's rate
of good documents is shrunk towards its host's, and a host's towards the corpus's, with the shrinkage estimated from the
between-site variance. Each document uses the leave-one-out prior of its path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
    xxhash64,
    zeroifnull,
)

from leadtime.functions.columns import ColumnOrName, column
from leadtime.llm.convnet import sigmoid
from leadtime.llm.labels import to_binary_labels
from leadtime.llm.tables import MaterializedTable, store
from leadtime.llm.text import with_computed_columns

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"",
    "!?",
    "#$%&*+<=>@\\^_`{|}~[]/",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)


def parse_site(url: ColumnOrName) -> dict[str, Column]:
    """Parse a URL into the ``host`` and ``path`` (first directory) arguments of ``score_quality``, null if invalid."""
    host = regexp_replace(lower(try_parse_url(column(url), lit("HOST"))), r"^www\.", "")
    return {
        "host": host,
        "path": regexp_extract(
            try_parse_url(column(url), lit("PATH")), r"^/([^/]*)/", 1
        ),
    }


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score every document, training on the binary labels in ``labels`` (``doc_id``, ``quality``).

    The classifier is fitted on a deterministic sample of at most ``max_examples`` labelled documents. Site rates
    include all documents, using the label where there is one and the predicted probability otherwise.

    Returns, for each row: ``doc_id``, ``text_score`` (from the full text only), ``host_prior``, ``path_prior``,
    ``score`` (text and priors combined) and ``keep`` (``score >= 0.5``). Null text is treated as empty, a null host or
    path is its own site, null ids are unlabelled, duplicate rows each count, and other columns are ignored. Without
    labels every score is 0.5.
    """
    features = docs.select(
        "doc_id",
        "text",
        _site_key(host).alias("host"),
        _site_key(host, path).alias("path"),
    )
    features = with_computed_columns(
        features,
        col("text"),
        "shape array<float>",
        lambda texts: {"shape": list(extract_text_features(texts))},
    )
    features = store(
        features.drop("text").join(
            to_binary_labels(labels, "quality"), "doc_id", "left"
        )
    )

    sample = (
        features.rows.filter("label IS NOT NULL")
        .orderBy(xxhash64("doc_id"), "shape")
        .limit(max_examples)
    )
    text_logit, base_rate = _fit_classifier(sample.select("shape", "label"))
    scored = features.rows.select(
        "doc_id", "host", "path", "label", text_logit.alias("logit")
    )
    scored = scored.withColumn("good", coalesce("label", _sigmoid(col("logit"))))

    good = col("good")
    path_stats = scored.groupBy("host", "path").agg(
        count("*").alias("path_docs"),
        F.sum(good).alias("path_good"),
        F.sum(good * good).alias("path_squares"),
    )
    path_stats = store(
        path_stats.coalesce(features.tasks), good=zeroifnull(F.sum("path_good"))
    )
    host_aggs = [
        F.sum(f"path_{name}").alias(f"host_{name}")
        for name in ("docs", "good", "squares")
    ]
    host_stats = store(
        path_stats.rows.groupBy("host").agg(*host_aggs).coalesce(path_stats.tasks)
    )
    site_stats = store(
        host_stats.joined_to(path_stats.rows, "host", skewed=True).drop("host")
    )

    corpus_rate = (path_stats.seen["good"] + 1) / (features.count + 2)
    host_strength = _estimate_prior_strength(host_stats, "host", lit(corpus_rate))
    other_path_totals = (
        col("host_good") - col("path_good"),
        col("host_docs") - col("path_docs"),
    )
    other_path_rate = _smoothed_rate(
        *other_path_totals, lit(corpus_rate), host_strength
    )
    path_strength = _estimate_prior_strength(site_stats, "path", other_path_rate)

    host_prior = _smoothed_rate(
        col("host_good") - good, col("host_docs") - 1, lit(corpus_rate), host_strength
    )
    path_prior = _smoothed_rate(
        col("path_good") - good, col("path_docs") - 1, other_path_rate, path_strength
    )
    score = F.round(
        _sigmoid(col("logit") - _logit(lit(base_rate)) + _logit(path_prior)), 9
    )
    return site_stats.joined_to(scored, "path", skewed=True).select(
        "doc_id",
        _sigmoid(col("logit")).alias("text_score"),
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        score.alias("score"),
        (score >= 0.5).alias("keep"),
    )


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a feature vector per text: character class ratios, repetition ratios, word count and mean word length."""
    features = []
    for text in texts:
        words, lines = text.split(), text.splitlines()
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        ratios = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            / max(len(text), 1)
        )
        repetition = [
            1 - len(set(items)) / len(items) if items else 0
            for items in (words, trigrams, lines)
        ]
        lengths = [
            np.log1p(len(words)),
            1 / np.sqrt(1 + len(words)),
            np.log1p(len(text) / max(len(words), 1)),
        ]
        features.append([*ratios, *np.sqrt(ratios), *repetition, *lengths])
    return np.array(features, np.float32)


def _fit_classifier(sample: DataFrame) -> tuple[Column, float]:
    """Fit a ridge logistic regression by Newton's method. Return the logit of ``shape`` and the sample's base rate."""
    table = sample.toArrow()
    labels = table["label"].to_numpy().astype(float)
    if not len(labels):
        return lit(0.0), 0.5
    features = (
        table["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
        .astype(float)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(weights))
        step = np.linalg.solve(hessian, inputs.T @ (labels - probs) - weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    coefs = weights[:-1] / std
    terms = (
        col("shape")[i].cast("double") * float(coef) for i, coef in enumerate(coefs)
    )
    return sum(terms, lit(float(weights[-1] - coefs @ mean))), float(
        (labels.sum() + 1) / (len(labels) + 2)
    )


def _estimate_prior_strength(
    site_stats: MaterializedTable, level: str, parent_rate: Column
) -> float:
    """Estimate the strength of the parent's prior, as a pseudo-count of documents, by the method of moments.

    The mean product of the residuals of two documents from one site estimates the variance of the true site rates,
    which under a beta prior of strength k is p (1 - p) / (k + 1). Sites are weighted by size, not by pair count.
    """
    n_docs, n_good, sum_squares = (
        col(f"{level}_{name}") for name in ("docs", "good", "squares")
    )
    cross_products = (n_good - n_docs * parent_rate) ** 2 - (
        sum_squares - 2 * n_good * parent_rate + n_docs * parent_rate**2
    )
    multi_doc_sites = site_stats.rows.filter(n_docs > 1)
    between_var, total_var = multi_doc_sites.agg(
        F.sum(cross_products / (n_docs - 1)),
        F.sum(n_docs * parent_rate * (1 - parent_rate)),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    return (
        min(max(total_var / between_var - 1, min_strength), max_strength)
        if between_var and between_var > 0
        else max_strength
    )


def _site_key(*parts: ColumnOrName) -> Column:
    return xxhash64(
        *(value for part in parts for value in (column(part), column(part).isNull()))
    )


def _smoothed_rate(
    n_good: Column, n_docs: Column, parent_rate: Column, strength: float
) -> Column:
    return (n_good + parent_rate * strength) / (n_docs + strength)


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * tanh(logit / 2)


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))
