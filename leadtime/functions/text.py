"""Text normalization for matching manually entered names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim
from pyspark.sql.types import StringType

from leadtime.functions.columns import ColumnOrName


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name, strip its accents, and trim and collapse whitespace.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct names, not raw rows.
    """

    @pandas_udf(StringType())
    def normalize_udf(names: pd.Series) -> pd.Series:
        def lowercase_and_strip_accents(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text.lower())
            return "".join(
                char
                for char in decomposed
                if not unicodedata.category(char).startswith("M")
            )

        return names.map(lowercase_and_strip_accents, na_action="ignore")

    return trim(regexp_replace(normalize_udf(name), r"\s+", " "))
