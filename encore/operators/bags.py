"""Tables compared as bags: whole rows with their repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD, DUE = "_held", "_due"


def balance(held: DataFrame, due: DataFrame) -> DataFrame:
    """Every different row of either table, with how often it is ``_held`` and how often ``_due``.

    Repeats are counted before the shuffle, so a row that makes up much of a
    table costs one record a task.  NULLs equal each other.
    """
    columns = due.columns
    both = (held.select(*columns, F.lit(1).alias(HELD), F.lit(0).alias(DUE))
            .unionByName(due.select(*columns, F.lit(0).alias(HELD), F.lit(1).alias(DUE))))
    return both.groupBy(*columns).agg(F.sum(HELD).alias(HELD), F.sum(DUE).alias(DUE))


def repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Every row of a balance as often as ``times`` says, without the counts."""
    copies = F.explode(F.sequence(F.lit(1), times)).alias("_copy")
    return rows.where(times > 0).select("*", copies).drop(HELD, DUE, "_copy")


def missing_rows(balanced: DataFrame) -> DataFrame:
    """The rows that are due more often than held, once for each time that one lacks."""
    return repeated(balanced, F.col(DUE) - F.col(HELD))
