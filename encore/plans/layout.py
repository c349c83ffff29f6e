"""Stored layouts and incremental maintenance of the star tables.

* ids that stay unique over appends;
* a fact export partitioned by year and month, where rewriting a month
  replaces only that month's folder;
* the star written with its layout, and the fact-to-time join that layout
  makes shuffle-free;
* merges that keep one row per user or song as batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import event_time, start_time
from encore.operators import star
from encore.operators.constraints import require_not_null
from encore.operators.ids import with_surrogate_id
from encore.plans.etl import BUILDS, populate
from encore.schemas import STAR_TABLES, TABLES
from encore.sinks.warehouse import Warehouse
from encore.sources.tables import activity_log, song_catalog

SECOND_BATCH_TS = 1795132800000  # 2026-11-20 00:00:00 UTC in epoch milliseconds
SEQUENCE = ["ts", "session_id", "session_item"]


def assign_songplay_ids(spark: SparkSession, data_dir: str, split_ts: int = SECOND_BATCH_TS,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Append the fact in two batches split at ``split_ts``; ids stay unique and grow."""
    wh = warehouse or Warehouse.fresh(spark, "ids")
    rows = star.songplay_rows(activity_log(spark, data_dir), song_catalog(spark, data_dir))
    boundary = event_time(F.lit(split_ts))
    wh.append("songplays", rows.where(F.col("start_time") < boundary))
    wh.append("songplays", rows.where(F.col("start_time") >= boundary))
    return wh.table("songplays").select("songplay_id", "start_time", "user_id", "song_id",
                                        "artist_id", "session_id")


def export_partitioned(rows: DataFrame, folder: str) -> None:
    """Write rows under ``year=/month=`` folders of ``start_time``.

    Dynamic partition overwrite replaces exactly the months present in
    ``rows``; other months' folders are left untouched.  Rows are range
    partitioned by ``start_time`` first: each task writes a contiguous time
    range, so a month is split over as many tasks as its size needs and files
    come out sorted by time.
    """
    t = F.col("start_time")
    (rows.repartitionByRange("start_time").withColumn("year", F.year(t)).withColumn("month", F.month(t))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(folder))


def export_songplays_partitioned(spark: SparkSession, data_dir: str,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Export the fact by year and month of start_time and count rows per folder."""
    wh = warehouse or Warehouse.fresh(spark, "export")
    folder = f"{wh.location}/exports/songplays"
    s = star.songplay_rows(activity_log(spark, data_dir), song_catalog(spark, data_dir))
    rows = with_surrogate_id(s, "songplay_id")
    export_partitioned(require_not_null(rows, TABLES["songplays"].required, "songplays"), folder)
    back = spark.read.parquet(folder)
    return back.groupBy("year", "month").agg(F.count("*").alias("rows"))


def write_star_layout(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the five star tables with their layout and report their sizes."""
    wh = warehouse or Warehouse.fresh(spark, "layout")
    populate(wh, activity_log(spark, data_dir), song_catalog(spark, data_dir))
    return wh.row_counts(STAR_TABLES)


def songplays_with_calendar(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Every play with its calendar parts, joining fact and time without a shuffle.

    Both tables are bucketed alike by ``start_time``, so the join reads
    matching buckets side by side.
    """
    wh = warehouse or Warehouse.fresh(spark, "calendar")
    ev, so = activity_log(spark, data_dir), song_catalog(spark, data_dir)
    if not wh.exists("songplays"):
        wh.append("songplays", BUILDS["songplays"](ev, so))
    if not wh.exists("time"):
        wh.append("time", BUILDS["time"](ev, so))
    return calendar_join(wh)


def calendar_join(wh: Warehouse) -> DataFrame:
    f, t = wh.table("songplays"), wh.table("time")
    return f.join(t, "start_time").select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "hour", "day", "week", "month", "year", "weekday")


# -- merges ----------------------------------------------------------------------
USER_LATEST = ["user_id", "first_name", "last_name", "gender", "level", "last_seen",
               "ts", "session_id", "session_item"]


def latest_per_user(events: DataFrame) -> DataFrame:
    """One row per user from a batch: the attributes of the latest event."""
    rows = events.where(F.col("user_id").isNotNull())
    pick = F.max_by(F.struct("first_name", "last_name", "gender", "level", *SEQUENCE),
                    F.struct(*SEQUENCE))
    out = rows.groupBy("user_id").agg(pick.alias("_l"))
    return out.select("user_id", "_l.first_name", "_l.last_name", "_l.gender", "_l.level",
                      event_time("_l.ts").alias("last_seen"), "_l.ts", "_l.session_id",
                      "_l.session_item")


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, per key, the row that is latest by ``order`` among stored and new rows.

    Taking a maximum is idempotent and order-free, so merging a batch twice
    or merging batches in any order gives the same table.
    """
    both = batch if current is None else current.unionByName(batch)
    cols = [c for c in both.columns if c != key]
    out = both.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return out.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_users(wh: Warehouse, events: DataFrame, table: str = "users_current") -> None:
    current = wh.table(table) if wh.exists(table) else None
    wh.replace(table, merge_latest(current, latest_per_user(events), "user_id", SEQUENCE))


def upsert_users_dimension(spark: SparkSession, data_dir: str, split_ts: int = SECOND_BATCH_TS,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Merge two log batches into a one-row-per-user table, latest event winning."""
    wh = warehouse or Warehouse.fresh(spark, "users")
    ev = activity_log(spark, data_dir)
    upsert_users(wh, ev.where(F.col("ts") < split_ts))
    upsert_users(wh, ev.where(F.col("ts") >= split_ts))
    return wh.table("users_current").select("user_id", "first_name", "last_name", "gender",
                                            "level", "last_seen")


def upsert_songs(wh: Warehouse, catalog: DataFrame, table: str = "songs_current") -> None:
    """Insert catalogue songs whose song_id the table lacks; known songs stay as they are."""
    rows = catalog.where(F.col("song_id").isNotNull())
    # One candidate per new song_id (the smallest row, so a rerun picks the same one).
    one = rows.groupBy("song_id").agg(F.min(F.struct("title", "artist_id", "year", "duration")).alias("_s"))
    one = one.select("song_id", "_s.title", "_s.artist_id", "_s.year", "_s.duration")
    if wh.exists(table):
        one = one.join(wh.table(table).select("song_id"), "song_id", "left_anti")
    wh.append(table, one)


def upsert_songs_dimension(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the catalogue into a one-row-per-song table, inserting unseen songs only."""
    wh = warehouse or Warehouse.fresh(spark, "songs")
    upsert_songs(wh, song_catalog(spark, data_dir))
    return wh.table("songs_current")


def extend_star(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Add a batch of log rows to songplays, users and time without rebuilding them.

    Plays already stored are not added again (a batch is a range of event
    seconds, so a rerun finds all its rows present), users merge by latest
    event, and only unseen seconds enter time.  Stored rows are compared only
    within the batch's own time range, which Parquet statistics on the
    time-sorted files narrow to a few row groups.
    """
    new_plays = star.clean_songplay_rows(events, catalog)
    seconds = star.time_rows(events)
    lo, hi = events.agg(F.min("ts"), F.max("ts")).first()
    if lo is None:
        return
    in_range = F.col("start_time").between(start_time(F.lit(lo)), start_time(F.lit(hi)))
    if wh.exists("songplays"):
        stored = wh.table("songplays").where(in_range).select(*new_plays.columns)
        new_plays = _anti_on_all(new_plays, stored)
    wh.append("songplays", new_plays)
    upsert_users(wh, events)
    if wh.exists("time"):
        seconds = seconds.join(wh.table("time").where(in_range).select("start_time"), "start_time", "left_anti")
    wh.append("time", seconds)


def _anti_on_all(rows: DataFrame, stored: DataFrame) -> DataFrame:
    cond = None
    for c in rows.columns:
        term = rows[c].eqNullSafe(stored[c])
        cond = term if cond is None else cond & term
    return rows.join(stored, cond, "left_anti")


def incremental_star_update(spark: SparkSession, data_dir: str, split_ts: int = SECOND_BATCH_TS,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Build the star from a first batch, extend it with a second, report sizes."""
    wh = warehouse or Warehouse.fresh(spark, "incremental")
    ev, cat = activity_log(spark, data_dir), song_catalog(spark, data_dir)
    for batch in (ev.where(F.col("ts") < split_ts), ev.where(F.col("ts") >= split_ts)):
        extend_star(wh, batch, cat)
    counts = wh.row_counts(("songplays", "time"))
    users = wh.table("users_current").agg(F.count("*").alias("row_count")).select(
        F.lit("users").alias("table_name"), "row_count")
    return counts.unionByName(users)


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above --
EXPORT_SONGPLAYS_PARTITIONED_SQL = """
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, COUNT(*) AS rows
FROM (SELECT make_timestamp((e.ts - e.ts % 1000) * 1000) AS t
      FROM activity_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name)
GROUP BY 1, 2
"""

UPSERT_USERS_DIMENSION_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, session_id DESC, session_item DESC) AS rn
           FROM activity_log WHERE user_id IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level, make_timestamp(ts * 1000) AS last_seen FROM r WHERE rn = 1
"""

INCREMENTAL_STAR_UPDATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
c AS (SELECT DISTINCT * FROM song_catalog)
SELECT 'songplays' AS table_name, (SELECT COUNT(*) FROM p JOIN c ON p.song = c.title AND p.artist = c.artist_name) AS row_count
UNION ALL SELECT 'users', (SELECT COUNT(DISTINCT user_id) FROM activity_log)
UNION ALL SELECT 'time', (SELECT COUNT(DISTINCT ts - ts % 1000) FROM activity_log)
"""
