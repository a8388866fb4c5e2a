"""Queries that run the corpus operators with their production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from leadtime.llm.decontamination import detect_contamination
from leadtime.llm.labels import in_fold
from leadtime.llm.language import fit_language_model
from leadtime.llm.licenses import scan_licenses
from leadtime.llm.line_dedup import dedup_lines
from leadtime.llm.mixing import MixPlan, mix_sources
from leadtime.llm.near_dedup import find_near_duplicates
from leadtime.llm.quality import score_quality
from leadtime.llm.token_counts import count_tokens
from leadtime.llm.toxicity import fit_toxicity_model
from leadtime.sources.files import join_path
from leadtime.sources.scratch import new_scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus in at most two epochs.

    Sources are sorted in code point order, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(SOURCE_WEIGHTS))[weight_index])
    )
    return mix_sources(docs, weights, volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    return standard_mix(read_corpus_table(spark, data_dir)).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a similarity threshold of 0.85 over five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), threshold=0.85, shingle_words=5
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. Without a ``cache_path`` the cache starts
    empty.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_path,
        cache_path or new_scratch_path(spark, "tokens"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(1, of=3))
    predictions = fit_language_model(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "bits")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, and identify the item."""
    return detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the ``held_out`` fifth from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of the ``held_out`` fifth from training.

    These documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    held_out = in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(
        read_corpus_table(spark, data_dir), labels, host="source", path="lang"
    )
    return scores.withColumn("held_out", held_out)
