"""Bulk import and export of CSV tables whose names and schemas are not known in advance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadtime.functions.columns import quoted
from leadtime.session import run_concurrently
from leadtime.sources.csv_files import read_csv, write_csv
from leadtime.sources.files import join_path, list_names


def export_csv_folder(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    name_template: str = "{}.csv",
) -> None:
    """Write each table to ``folder`` as CSV, formatting ``name_template`` with the table name."""
    run_concurrently(
        spark,
        lambda name: write_csv(
            tables[name], join_path(folder, name_template.format(name))
        ),
        tables,
    )


def load_csv_folder(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> dict[str, DataFrame]:
    """Load each ``*.csv`` entry, inferring its schema from all rows, and register it as a temporary view.

    ``multi_line`` is on by default because unknown tables may contain embedded newlines. If none do, disable it so
    that large files are splittable.
    """
    file_names = [name for name in list_names(spark, folder) if name.endswith(".csv")]
    if not file_names:
        raise FileNotFoundError(f"{folder} holds no CSV tables")
    dfs = run_concurrently(
        spark,
        lambda name: read_csv(spark, join_path(folder, name), multi_line=multi_line),
        file_names,
    )
    tables = dict(zip(derive_table_names(file_names), dfs))
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted(name))
    return tables


def derive_table_names(file_names: Sequence[str]) -> list[str]:
    """Derive table names from file names by stripping common prefixes and suffixes.

    Names are split into tokens on underscores. A token is common if more than 75% of the files share it, so an
    occasional lookup file that is named differently does not prevent stripping the others.
    """
    tokenized = [name.removesuffix(".csv").split("_") for name in file_names]
    for affix_index, remainder in ((0, slice(1, None)), (-1, slice(-1))):
        while len(tokenized) > 1:
            affixes = [tokens[affix_index] for tokens in tokenized]
            common_affix = max(affixes, key=affixes.count)
            stripped = [
                tokens[remainder] if tokens[affix_index] == common_affix else tokens
                for tokens in tokenized
            ]
            still_distinct = all(stripped) and len(
                {tuple(tokens) for tokens in stripped}
            ) == len(tokenized)
            if (
                affixes.count(common_affix) <= 0.75 * len(tokenized)
                or not still_distinct
            ):
                break
            tokenized = stripped
    return ["_".join(tokens) for tokens in tokenized]
