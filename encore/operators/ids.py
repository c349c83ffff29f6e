"""Surrogate ids for appended rows.

``monotonically_increasing_id`` gives every row a unique non-negative number
from its partition index and position, with no shuffle and no single-task
numbering.  Adding the next free id of the target table keeps ids unique across
appends and makes every id of a later append larger than all earlier ones.
Ids are not dense; the warehouse promises uniqueness and order of appends only.

:func:`numbered` gives small dense numbers, for work that names long texts by an
``int``.  The numbers stay in tables: no list of them is held by the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

#: ``monotonically_increasing_id`` holds a row's place in its partition in so many bits, below the partition's number.
_PLACE_BITS = 33


def next_free_id(existing: DataFrame | None, column: str) -> int:
    """One more than the largest id stored, or 0 for an empty or absent table."""
    if existing is None:
        return 0
    top = existing.agg(F.max(column)).first()[0]
    return 0 if top is None else int(top) + 1


def with_surrogate_id(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Prefix ``df`` with a unique id column counting from at least ``start``."""
    return df.select((F.lit(start).cast("bigint") + F.monotonically_increasing_id()).alias(column), "*")


def numbered(df: DataFrame, order: list[Column | str], column: str) -> DataFrame:
    """``df`` with an int ``column`` that counts its rows from 0 in the given ``order``.

    The rows are sorted by many tasks and stored, so that later reads see the
    same numbers; a row's number is its place after all rows of earlier tasks.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", _PLACE_BITS).alias("_task")
    sizes = placed.groupBy(task).agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")  # one row a task
    joined = placed.withColumn("_task", task).join(F.broadcast(sizes.select("_task", earlier.alias("_earlier"))), "_task")
    place = F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    return joined.select(*df.columns, (F.col("_earlier") + place).cast("int").alias(column))
