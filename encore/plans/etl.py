"""The warehouse job: load raw JSON into staging, build the star, report counts.

The steps are separate writes that commit one at a time, as the job has
always run: a failing step raises, tables written before it keep their rows
and later steps do not run.  Variants cover a full refresh that can be rerun
safely and a run that sets bad input aside instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.convert import checked_number
from encore.functions.timeparts import event_date
from encore.operators import star
from encore.operators.constraints import null_flag
from encore.plans.activity import platform
from encore.schemas import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TABLES
from encore.sinks.warehouse import Warehouse
from encore.sources import json_load
from encore.sources.tables import activity_log, log_json_paths, log_lines, song_catalog, song_files

BUILDS = {
    "songplays": lambda ev, so: star.songplay_rows(ev, so),
    "users": lambda ev, so: star.user_rows(ev),
    "songs": lambda ev, so: star.song_rows(so),
    "artists": lambda ev, so: star.artist_rows(so),
    "time": lambda ev, so: star.time_rows(ev),
}


# -- building blocks ---------------------------------------------------------
def load_events(wh: Warehouse, lines: DataFrame, paths: DataFrame) -> None:
    """Append raw log lines to staging_events by path list; any bad line fails the load."""
    parsed = json_load.parse_log_lines(lines, json_load.load_paths(paths), drop_blank=True)
    wh.append("staging_events", json_load.require_loadable(parsed, STAGING_EVENTS, "log"))


def load_songs(wh: Warehouse, files: DataFrame) -> None:
    """Append raw song documents to staging_songs by key name; any bad document fails the load."""
    parsed = json_load.parse_song_documents(files)
    wh.append("staging_songs", json_load.require_loadable(parsed, STAGING_SONGS, "song"))


def populate(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append the five star tables in order; each commits alone."""
    for name in STAR_TABLES:
        wh.append(name, BUILDS[name](events, songs))


def _fresh(spark: SparkSession, warehouse: Warehouse | None, prefix: str) -> Warehouse:
    if warehouse is not None:
        return warehouse
    wh = Warehouse.fresh(spark, prefix)
    wh.reset()
    return wh


# -- jobs --------------------------------------------------------------------
def load_staging_events(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every raw log line into staging_events; the whole load fails on a bad line."""
    wh = _fresh(spark, warehouse, "load_events")
    load_events(wh, log_lines(spark, data_dir), log_json_paths(spark, data_dir))
    return wh.table("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every raw song document into staging_songs; the whole load fails on a bad one."""
    wh = _fresh(spark, warehouse, "load_songs")
    load_songs(wh, song_files(spark, data_dir))
    return wh.table("staging_songs")


def populate_star(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the five star tables from the staged extract and report their sizes."""
    wh = _fresh(spark, warehouse, "populate")
    populate(wh, activity_log(spark, data_dir), song_catalog(spark, data_dir))
    return wh.row_counts(STAR_TABLES)


def run_etl(wh: Warehouse, log: DataFrame, paths: DataFrame, songs: DataFrame) -> DataFrame:
    """The whole job: raw JSON to staging, staging to star, then seven row counts.

    ``log`` and ``songs`` are raw deliveries as :mod:`encore.sources` reads them.
    Nothing is reset first.  The first failing step raises; what was loaded
    before it stays.
    """
    load_events(wh, log, paths)
    load_songs(wh, songs)
    populate(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return wh.row_counts(ALL_TABLES)


def rerun_etl_without_reset(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Run staging load and star build twice on the same input, nothing reset."""
    wh = _fresh(spark, warehouse, "rerun")
    for _ in range(2):
        wh.append("staging_events", activity_log(spark, data_dir))
        wh.append("staging_songs", song_catalog(spark, data_dir))
        populate(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return wh.row_counts(ALL_TABLES)


def refresh(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Replace staging and all star tables; each swap is atomic for readers."""
    wh.replace("staging_events", events)
    wh.replace("staging_songs", songs)
    ev, so = wh.table("staging_events"), wh.table("staging_songs")
    for name in STAR_TABLES:
        wh.replace(name, BUILDS[name](ev, so))


def full_refresh_etl(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild staging and star from scratch; rerunning leaves the same tables."""
    wh = warehouse or Warehouse.fresh(spark, "refresh")
    refresh(wh, activity_log(spark, data_dir), song_catalog(spark, data_dir))
    return wh.row_counts(ALL_TABLES)


# -- quarantine --------------------------------------------------------------
def _quarantine_rows(bad: DataFrame, source: str, text_col: str) -> DataFrame:
    line_no = F.col("line_no") if "line_no" in bad.columns else F.lit(None).cast("int")
    return bad.select(F.lit(source).alias("source"), "path", line_no.alias("line_no"),
                      F.col(text_col).alias("line"), "reason")


def quarantine_log(wh: Warehouse, lines: DataFrame, paths: DataFrame) -> None:
    """Append loadable lines to staging_events and bad lines to quarantine."""
    parsed = json_load.parse_log_lines(lines, json_load.load_paths(paths), drop_blank=True)
    # Parsed once into a scratch table split by status, then read side by side.
    with wh.scratch(parsed, partition_by=json_load.STATUS) as rows:
        wh.append("staging_events", json_load.good_rows(rows, STAGING_EVENTS))
        wh.append("quarantine", _quarantine_rows(json_load.bad_rows(rows), "log", "line"))


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Load the good log lines, set the bad ones aside, and return the bad ones."""
    wh = _fresh(spark, warehouse, "quarantine")
    quarantine_log(wh, log_lines(spark, data_dir), log_json_paths(spark, data_dir))
    return wh.table("quarantine").where(F.col("source") == "log").select("path", "line_no", "line", "reason")


def run_etl_with_quarantine(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Raw JSON to star tables with bad input and rejected star rows set aside."""
    wh = _fresh(spark, warehouse, "etlq")
    quarantine_log(wh, log_lines(spark, data_dir), log_json_paths(spark, data_dir))
    docs = json_load.parse_song_documents(song_files(spark, data_dir))
    with wh.scratch(docs, partition_by=json_load.STATUS) as rows:
        wh.append("staging_songs", json_load.good_rows(rows, STAGING_SONGS))
        wh.append("quarantine", _quarantine_rows(json_load.bad_rows(rows), "song", "body"))
    ev, so = wh.table("staging_events"), wh.table("staging_songs")
    for name in STAR_TABLES:
        spec = TABLES[name]
        checked = [c for c in spec.required if c != "songplay_id"]
        # Each build runs once; its rows are then split into stored and rejected.
        with wh.scratch(null_flag(BUILDS[name](ev, so), checked)) as rows:
            wh.append(name, rows.where(F.col("_missing").isNull()).drop("_missing"))
            rejected = rows.where(F.col("_missing").isNotNull())
            wh.append("quarantine", rejected.select(
                F.lit(name).alias("source"), F.lit(None).cast("string").alias("path"),
                F.lit(None).cast("int").alias("line_no"),
                F.to_json(F.struct(*[c for c in rows.columns if c != "_missing"])).alias("line"),
                F.concat(F.lit("null_"), F.col("_missing")).alias("reason")))
    return wh.row_counts(ALL_TABLES + ("quarantine",))


# -- raw file reports ----------------------------------------------------------
def scan_log_prefix(spark: SparkSession, data_dir: str, prefix: str = "log_data/") -> DataFrame:
    """Raw log files under ``prefix`` at any depth, with line and blank-line counts."""
    lines = log_lines(spark, data_dir).where(F.col("path").startswith(prefix))
    blank = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "") == ""
    return lines.groupBy("path").agg(F.count("*").alias("lines"),
                                     F.count_if(F.coalesce(blank, F.lit(True))).alias("blank_lines"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (delivery day, event day), flagging events delivered after their day."""
    lines = log_lines(spark, data_dir)
    doc, is_object = json_load.one_json_object(F.col("line"))
    staged = lines.select("path", doc.alias("_doc"), is_object.alias("_obj"))
    ts, ok = checked_number(F.try_variant_get(F.col("_doc"), "$.ts", "string"), STAGING_EVENTS["ts"].dataType)
    usable = staged.select("path", ts.alias("ts"), (F.col("_obj") & ok).alias("_ok")).where(
        F.col("_ok") & F.col("ts").isNotNull())
    delivery = F.to_date(F.regexp_extract(F.col("path"), r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    out = usable.groupBy(delivery.alias("delivery_date"), event_date("ts").alias("event_date")).agg(
        F.count("*").alias("lines"))
    return out.withColumn("late", F.col("event_date") < F.col("delivery_date"))


def late_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and client platform: plays, how many came in a later day's delivery, and how late at most.

    Tells how long live jobs must wait for late rows.  Lines that hold no dated
    play, and files without a date in their name, are left out.
    """
    doc, is_object = json_load.one_json_object(F.col("line"))
    delivery = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    staged = log_lines(spark, data_dir).select(delivery.alias("delivery"), doc.alias("_doc"), is_object.alias("_obj"))
    text = lambda key: F.try_variant_get(F.col("_doc"), f"$.{key}", "string")
    ts, ok = checked_number(text("ts"), STAGING_EVENTS["ts"].dataType)
    plays = (staged.where(F.col("_obj") & F.col("delivery").isNotNull() & (text("page") == "NextSong"))
             .select("delivery", ts.alias("ts"), ok.alias("_ok"), text("userAgent").alias("user_agent"))
             .where(F.col("_ok") & F.col("ts").isNotNull()))
    days = F.date_diff("delivery", "event_date")
    out = (plays.select("delivery", event_date("ts").alias("event_date"), platform().alias("platform"))
           .groupBy("event_date", "platform").agg(
               F.count("*").alias("plays"), F.count_if(days > 0).alias("late_plays"),
               F.greatest(F.max(days), F.lit(0)).alias("max_days_late")))
    return out.select("event_date", "platform", "plays", "late_plays",
                      (F.col("late_plays") / F.col("plays")).alias("late_share"), "max_days_late")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys seen in raw log lines and song files, flagged when the loads ignore them."""
    paths = json_load.load_paths(log_json_paths(spark, data_dir))
    log_keys = sorted({k for k in map(json_load.top_level_key, paths) if k is not None})
    song_keys = [f.name for f in STAGING_SONGS.fields]

    def keys(df: DataFrame, text: str, source: str, expected: list[str]) -> DataFrame:
        doc, is_object = json_load.one_json_object(F.col(text))
        ks = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
        exploded = df.select(F.explode(F.when(is_object, ks).otherwise(F.array(F.lit(None).cast("string"))))
                             .alias("key"))
        counts = exploded.groupBy("key").agg(F.count("*").alias("documents"))
        exp = F.when(F.col("key").isNotNull(), F.col("key").isin(*expected))
        return counts.select(F.lit(source).alias("source"), "key", "documents", exp.alias("expected"))

    return keys(log_lines(spark, data_dir), "line", "log", log_keys).unionByName(
        keys(song_files(spark, data_dir), "body", "song", song_keys))


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above --
_STAR_COUNTS = """
WITH sp AS (SELECT 1 FROM activity_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name)
SELECT 'songplays' AS table_name, {k_fact} * (SELECT COUNT(*) FROM sp) AS row_count
UNION ALL SELECT 'users', {k} * (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level
                                                       FROM activity_log WHERE user_id IS NOT NULL))
UNION ALL SELECT 'songs', {k} * (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
                                                       FROM song_catalog WHERE song_id IS NOT NULL))
UNION ALL SELECT 'artists', {k} * (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
                                                         artist_latitude, artist_longitude
                                                         FROM song_catalog WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'time', {k} * (SELECT COUNT(DISTINCT ts - ts % 1000) FROM activity_log)
"""

POPULATE_STAR_SQL = _STAR_COUNTS.format(k=1, k_fact=1)

RERUN_ETL_WITHOUT_RESET_SQL = _STAR_COUNTS.format(k=2, k_fact=5) + """
UNION ALL SELECT 'staging_events', 2 * (SELECT COUNT(*) FROM activity_log)
UNION ALL SELECT 'staging_songs', 2 * (SELECT COUNT(*) FROM song_catalog)
"""

FULL_REFRESH_ETL_SQL = _STAR_COUNTS.format(k=1, k_fact=1) + """
UNION ALL SELECT 'staging_events', (SELECT COUNT(*) FROM activity_log)
UNION ALL SELECT 'staging_songs', (SELECT COUNT(*) FROM song_catalog)
"""

SCAN_LOG_PREFIX_SQL = """
SELECT path, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE line IS NULL OR regexp_replace(line, '^\\s+|\\s+$', '', 'g') = '') AS blank_lines
FROM log_lines WHERE starts_with(path, 'log_data/') GROUP BY path
"""
