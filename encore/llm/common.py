"""Helpers shared by the operators on documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

#: The white space that separates words: blank and the control characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"

#: Largest table that is sent whole to every executor.
MAX_BROADCAST_BYTES = 64 << 20

#: A key is common if more than one in so many rows have it, so there are fewer common keys than this.
COMMON_SHARE = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every array element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ``BLANKS``.  NULL has none."""
    blank = F.coalesce(text, F.lit(""))
    for char in BLANKS[1:]:  # splitting at one character is several times as fast as at a pattern
        blank = F.replace(blank, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(blank, " "), "")


def lower_ascii(text: Column) -> Column:
    """A text with A-Z, and no other letter, in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder, for several later reads."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, row_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` for a join: broadcast when its counted rows fit ``max_bytes``, else as it is.

    Pass a settled table, since its rows are counted first.
    """
    return F.broadcast(df) if df.count() * row_bytes <= max_bytes else df


def join_counted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keys``, which has each ``key`` once, with the number ``n`` of rows that have it.

    All rows of a common key would meet in one task of a shuffle.  Common keys
    are few, whatever the data, so these are sent to the rows; the others are
    joined by shuffle.  Both tables are read twice: pass settled ones.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_SHARE > total
    common = F.broadcast(keys.where(is_common).drop("n"))
    others = rows.join(common.select(key), key, "left_anti").join(keys.where(~is_common).drop("n"), key)
    return rows.join(common, key).unionByName(others)


def least_count(counts: DataFrame, most: int) -> int:
    """The least ``n``, a power of two, that no more than ``most`` rows of ``counts`` reach."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("b")).count().collect())
    return 1 << next(b for b in range(64) if sum(rows for c, rows in sizes.items() if c >= b) <= most)
