"""Binary training labels and holdout fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


def to_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` from the 0 and 1 values in ``label_col``. Conflicting labels resolve to 1."""
    label = col(label_col).cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
