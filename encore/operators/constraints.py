"""Declared constraints: required columns and keys.

Parquet tables store NULLs in NOT NULL columns and reject PRIMARY KEY, so the
warehouse checks required columns itself, inside the write projection, and
reports key duplicates as an audit instead of refusing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, required: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """``df`` whose required columns raise an error on NULL when evaluated.

    Every required column carries its own check, so the write that evaluates
    all columns fails as a whole and no file is committed.
    """
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in required:
            msg = f"NULL in required column {table}.{name}"
            c = F.coalesce(c, F.raise_error(F.lit(msg)).cast(df.schema[name].dataType))
        out.append(c.alias(name))
    return df.select(*out)


def null_flag(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` plus ``_missing``: the first required column that is NULL, or NULL."""
    missing = F.lit(None).cast("string")
    for name in reversed(list(required)):
        missing = F.when(F.col(name).isNull(), F.lit(name)).otherwise(missing)
    return df.withColumn("_missing", missing)


def null_counts(df: DataFrame, table: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows), in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values found in more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("row_count"))
            .where(F.col("row_count") > 1))
