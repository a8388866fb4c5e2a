"""Partitioning for iterative model training."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from leadtime.functions.numbers import is_floating

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000


def repartition_for_fitting(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows evenly and sort them by a hash of ``keys``, regardless of file layout.

    This makes seeded algorithms reproducible. Training runs many short jobs, so partitions are kept large enough to
    amortize task overhead. Floating-point keys are hashed at single precision to mask summation-order differences.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(num_cores, ceil(row_count / MIN_ROWS_PER_TASK)),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )
    key_hash = xxhash64(
        *(
            col(name).cast("float") if is_floating(df.schema[name]) else name
            for name in keys
        )
    )
    return df.repartition(num_partitions, key_hash).sortWithinPartitions(
        key_hash, *keys
    )
