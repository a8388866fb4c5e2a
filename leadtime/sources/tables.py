"""Batch and streaming readers for the marketplace input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from leadtime.sources.csv_files import CSV_READ_OPTIONS, read_csv_header, read_csv
from leadtime.sources.files import join_path, exists, is_folder
from leadtime.sources.schemas import (
    EXPORT_SCHEMAS,
    INPUT_SCHEMAS,
    MULTI_LINE_TABLES,
    GEOLOCATION_ROW_COLUMN,
)
from leadtime.sources.scratch import materialize, materialize_if_large

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class DataFolder:
    """A folder of tables stored as ``<name>.parquet`` or ``<name>.csv``, each a single file or a folder of files.

    ``files`` overrides the file name per table. ``multi_line_tables`` lists the tables whose CSV values may contain
    newlines; the files of all other tables are splittable.
    """

    spark: SparkSession
    folder: str
    files: Mapping[str, str] = field(default_factory=dict)
    multi_line_tables: Collection[str] = MULTI_LINE_TABLES

    def has(self, name: str) -> bool:
        return any(exists(self.spark, path) for path in self._candidates(name))

    def path(self, name: str) -> str:
        for path in self._candidates(name):
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"table {name} is not at {' or '.join(self._candidates(name))}"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        If a geolocation CSV has no row number column, one is generated in file name and line order.
        """
        path = self.path(name)
        schema = INPUT_SCHEMAS[name]
        if not _is_csv(path):
            return self.spark.read.schema(schema).parquet(path)
        multi_line = name in self.multi_line_tables
        if schema.names[
            0
        ] == GEOLOCATION_ROW_COLUMN and GEOLOCATION_ROW_COLUMN not in read_csv_header(
            self.spark, path
        ):
            return _add_row_number(
                read_csv(self.spark, path, schema[1:], multi_line),
                GEOLOCATION_ROW_COLUMN,
            )
        return read_csv(self.spark, path, schema, multi_line)

    def is_csv(self, name: str) -> bool:
        return _is_csv(self.path(name))

    def columns(self, name: str, *columns: str) -> DataFrame:
        """Select columns for repeated scans. Large CSV input is materialized so that it is parsed only once."""
        df = self.table(name).select(*columns)
        return materialize_if_large(df) if self.is_csv(name) else df

    def listing(self, name: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of a table's files without reading their contents."""
        return (
            self.spark.read.format("binaryFile")
            .load(self.path(name))
            .select("path", "length", "modificationTime")
        )

    def version(self, name: str) -> int:
        """Return a hash of the table's file metadata, for change detection."""
        return self.listing(name).agg(zeroifnull(bit_xor(xxhash64("*")))).first()[0]

    def export_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in EXPORT_SCHEMAS}

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream that picks up new files. Each file must contain all declared columns."""
        path = self.path(name)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if _is_csv(path):
            reader = reader.format("csv").options(
                **CSV_READ_OPTIONS, multiLine=name in self.multi_line_tables
            )
        else:
            reader = reader.format("parquet")
        if is_folder(self.spark, path):
            return reader.load(path)
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        folder, _, file_name = path.rpartition("/")
        return reader.load(join_path(folder, "{" + file_name + "}"))

    def _candidates(self, name: str) -> list[str]:
        file_names = (
            [self.files[name]]
            if name in self.files
            else [f"{name}.parquet", f"{name}.csv"]
        )
        return [join_path(self.folder, file_name) for file_name in file_names]


def _add_row_number(df: DataFrame, column_name: str) -> DataFrame:
    """Add a zero-based row number, ordered by file path, block offset and position within the block.

    Spark reads blocks in any order but assigns consecutive IDs within each one, so the unpartitioned window only
    needs one row per block.
    """
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = materialize(
        df.select(
            "*", block.alias("block"), monotonically_increasing_id().alias("read_as")
        )
    )
    block_stats_df = indexed_df.groupBy("block").agg(
        count("*").alias("rows"), F.min("read_as").alias("first")
    )
    preceding_row_count = F.sum("rows").over(Window.orderBy("block")) - col("rows")
    offsets_df = block_stats_df.select(
        "block", (preceding_row_count - col("first")).alias("shift")
    )
    return indexed_df.join(offsets_df, "block").select(
        (col("read_as") + col("shift")).alias(column_name), *df.columns
    )


def _is_csv(path: str) -> bool:
    return path.endswith((".csv", ".csv.gz", ".csv.bz2"))
