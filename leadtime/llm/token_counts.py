"""Token counts, cached by content hash to avoid re-encoding texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex
from pyspark.sql.types import StructType

from leadtime.llm.tables import store
from leadtime.llm.text import row_key, text_or_empty, with_computed_columns
from leadtime.llm.tokenizer import Tokenizer
from leadtime.sources.stored import partition_path, read_or_empty


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Count the tokens in each full text, without special tokens, truncation or padding.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the submitting machine.
    ``cache_path`` is a shared table of counts keyed by tokenizer version and SHA-256 of the text. Only distinct cache
    misses are encoded, and their counts are appended; duplicate entries from concurrent runs are harmless. Null text is
    treated as empty. No other normalisation is applied, as it could change a count.

    Returns, for each row, ``doc_id``, ``n_bytes`` (in UTF-8), ``n_tokens`` and ``cached`` (whether the count was cached
    before this run). Null ids and duplicate rows are counted like any other row, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    path = partition_path(cache_path, tokenizer=tokenizer.version)
    cache = read_or_empty(
        spark, path, StructType.fromDDL("digest binary, n_tokens long")
    )

    n_bytes = octet_length(text_or_empty()).cast("long")
    digests = store(
        docs.select(
            "doc_id",
            row_key().alias("row"),
            _text_digest().alias("digest"),
            n_bytes.alias("n_bytes"),
        )
    )
    distinct_digests = digests.rows.groupBy("digest").agg(F.min("row").alias("row"))
    cache_lookup = store(distinct_digests.join(cache, "digest", "left").distinct()).rows

    misses = store(cache_lookup.filter("n_tokens IS NULL").select("row"))
    counts = cache_lookup.filter("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", lit(True).alias("cached")
    )
    if misses.count:
        texts = misses.joined_to(
            docs.select(row_key().alias("row"), "text"), "row", "semi"
        )
        encoded = with_computed_columns(
            texts,
            col("text"),
            "n_tokens long",
            lambda chunk: {"n_tokens": tokenizer.count(chunk)},
        )
        new_counts = store(
            encoded.select(_text_digest().alias("digest"), "n_tokens").distinct()
        ).rows
        new_counts.write.mode("append").parquet(path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    counts = counts.groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"), F.max("cached").alias("cached")
    )
    doc_counts = store(counts.coalesce(digests.tasks)).joined_to(
        digests.rows, "digest", skewed=True
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))
