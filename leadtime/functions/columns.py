"""Helpers for quoting, referencing and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a column or name to a Column. Names are quoted, so dots are not parsed as nested field access."""
    return col(quoted(value)) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, preserving order."""
    return [expr.alias(name) for name, expr in columns.items()]
