"""Ordered per-key sequences without putting a whole key in one task.

Questions such as "the previous row of this user" or "sessions split by a
30-minute gap" need each key's rows in order.  A window partitioned by the
key alone sends all rows of a key to one task, and one listener may own a
third of the log.  Here each key's sequence is cut into *segments* (for
example an hour of ``ts``, or a block of ``session_item``) that must be
monotone in the order:

1. rows are windowed by ``(key, segment)``, so a hot key spreads over many
   tasks;
2. each segment is summarised by one row (its first or last row, or a count);
3. a window over those summaries, partitioned by key only, carries values
   across segment boundaries.  It holds one row per segment, so it stays small
   even for the hottest key;
4. the carried values are joined back on ``(key, segment)``.

``segment`` is either an expression or the name of a segment column already
present.  With ``keep_segment=True`` the segment column stays in the output
under the name ``SEGMENT``; passing that name to the next operator reuses the
existing ``(key, segment)`` partitioning, so chained passes add no shuffle of
the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
SEGMENT = "_seg"


def time_segment(ts: str = "ts", width_ms: int = HOUR_MS) -> Column:
    """Segment of an epoch-millisecond column: ``ts div width`` (monotone in ``ts``)."""
    return F.floor(F.col(ts) / F.lit(width_ms)).cast("bigint")


def block_segment(position: str, width: int = 1024) -> Column:
    """Segment of a 0-based position column: ``position div width``."""
    return F.floor(F.col(position) / F.lit(width)).cast("bigint")


def _names(cols):
    return [cols] if isinstance(cols, str) else list(cols)


def _segmented(df: DataFrame, segment: Column | str) -> DataFrame:
    if isinstance(segment, str):
        return df if segment == SEGMENT else df.withColumn(SEGMENT, F.col(segment))
    return df.withColumn(SEGMENT, segment)


def _output(df: DataFrame, keep_segment: bool) -> list[str]:
    cols = [c for c in df.columns if c != SEGMENT]
    return cols + [SEGMENT] if keep_segment else cols


def with_neighbor(df: DataFrame, key, order, segment: Column | str, cols, prefix: str = "prev_",
                  direction: str = "previous", keep_segment: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the previous (or next) row.

    Rows are ordered by ``order`` within ``key``; ``segment`` must not decrease
    along that order.  The first (last) row of each key gets NULLs.
    """
    key, order, cols = _names(key), _names(order), _names(cols)
    seg = _segmented(df, segment)
    previous = direction == "previous"
    shift = F.lag if previous else F.lead
    w = Window.partitionBy(*key, SEGMENT).orderBy(*order)
    # The first (last) row of a segment has no row before (after) it.
    edge = shift(F.lit(1)).over(w).isNull()
    inner = seg.select("*", *[shift(c).over(w).alias(f"_near_{c}") for c in cols], edge.alias("_edge"))
    # The row of each segment that borders the neighbouring segment.
    pick = F.max_by if previous else F.min_by
    border = seg.groupBy(*key, SEGMENT).agg(pick(F.struct(*cols), F.struct(*order)).alias("_border"))
    ws = Window.partitionBy(*key).orderBy(SEGMENT)
    carried = border.select(*key, SEGMENT, shift("_border").over(ws).alias("_carried"))
    joined = inner.join(carried, [*key, SEGMENT], "left")
    return joined.select(
        *_output(df, keep_segment),
        *[F.when(F.col("_edge"), F.col(f"_carried.{c}")).otherwise(F.col(f"_near_{c}")).alias(prefix + c)
          for c in cols])


def running_count(df: DataFrame, key, order, segment: Column | str, flag: Column, out: str,
                  keep_segment: bool = False) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true up to and including this row."""
    return running_sum(df, key, order, segment, F.when(flag, 1).otherwise(0), out, keep_segment)


def running_sum(df: DataFrame, key, order, segment: Column | str, value: Column, out: str,
                keep_segment: bool = False) -> DataFrame:
    """Add ``out``: sum of the whole-number ``value`` up to and including this row."""
    key, order = _names(key), _names(order)
    seg = _segmented(df, segment).withColumn("_flag", value)
    w = (Window.partitionBy(*key, SEGMENT).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = seg.withColumn("_within", F.sum("_flag").over(w))
    return _add_offsets(df, inner, seg, key, out, keep_segment)


def count_before(df: DataFrame, key, order_value: str, segment: Column | str, flag: Column, out: str,
                 keep_segment: bool = False) -> DataFrame:
    """Add ``out``: rows of the same key with ``flag`` and a strictly smaller ``order_value``."""
    key = _names(key)
    seg = _segmented(df, segment).withColumn("_flag", F.when(flag, 1).otherwise(0))
    w = (Window.partitionBy(*key, SEGMENT).orderBy(order_value)
         .rangeBetween(Window.unboundedPreceding, -1))
    inner = seg.withColumn("_within", F.coalesce(F.sum("_flag").over(w), F.lit(0)))
    return _add_offsets(df, inner, seg, key, out, keep_segment)


def _add_offsets(df: DataFrame, inner: DataFrame, seg: DataFrame, key: list[str], out: str,
                 keep_segment: bool) -> DataFrame:
    """Add to each row's in-segment sum the sums of all earlier segments of its key."""
    totals = seg.groupBy(*key, SEGMENT).agg(F.sum("_flag").alias("_total"))
    ws = Window.partitionBy(*key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, SEGMENT, F.coalesce(F.sum("_total").over(ws), F.lit(0)).alias("_before"))
    joined = inner.join(offsets, [*key, SEGMENT], "left")
    return joined.select(*_output(df, keep_segment),
                         (F.col("_before") + F.col("_within")).cast("bigint").alias(out))
