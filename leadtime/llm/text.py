"""Column expressions for text, and a pandas UDF wrapper for NumPy code that processes texts in batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadtime.llm.tables import unique_column_name

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 17


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def row_key() -> Column:
    """Return a non-null 64-bit document key that distinguishes different texts with the same ``doc_id``."""
    return xxhash64("doc_id", "text")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def distinct_word_shingles(words: Column, width: int) -> Column:
    """Return the distinct values of ``word_ngram_hashes``."""
    return array_distinct(word_ngram_hashes(words, width))


def word_ngram_hashes(words: Column, width: int) -> Column:
    """Return the 64-bit hashes of all n-grams of ``width`` words. A shorter input yields a single hash."""

    def hash_ngrams(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - width, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(width))
            ),
        )

    return let(words, hash_ngrams)


def chunk_texts(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    """Yield chunks of whole texts totalling about ``CHUNK_BYTES``, to keep the arrays built from them small."""
    start = chunk_bytes = 0
    for end, text in enumerate(texts, 1):
        chunk_bytes += len(text) + 1
        if chunk_bytes >= CHUNK_BYTES or end == len(texts):
            yield texts[start:end]
            start, chunk_bytes = end, 0


def with_computed_columns(
    docs: DataFrame,
    text: Column,
    schema: str,
    compute: Callable[[Sequence[bytes]], Mapping[str, Sequence]],
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns of the same name.

    ``compute`` receives a chunk of UTF-8 encoded texts, with nulls as empty, and returns one value per text and column.
    """

    @pandas_udf(schema)
    def compute_udf(texts: pd.Series) -> pd.DataFrame:
        return pd.concat(
            [pd.DataFrame(compute(chunk)) for chunk in chunk_texts(texts.tolist())],
            ignore_index=True,
        )

    result_col = unique_column_name(docs, "computed")
    # Marked non-deterministic only so that a downstream filter on the result does not evaluate the UDF a second time.
    docs = docs.withColumn(
        result_col,
        compute_udf.asNondeterministic()(coalesce(text, lit("")).cast("binary")),
    )
    return docs.withColumns(
        {name: col(result_col)[name] for name in StructType.fromDDL(schema).names}
    ).drop(result_col)
