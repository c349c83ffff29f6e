"""One short value that stands for a whole row, to compare wide rows by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the row's values: equal for two rows exactly when ``distinct`` would merge them.

    NULLs equal each other, and text counts with its length, so that no two
    different rows read the same.
    """
    def part(name: str) -> Column:
        value = F.col(name)
        if isinstance(df.schema[name].dataType, DoubleType):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        return F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))
