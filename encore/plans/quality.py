"""Data-quality jobs: column profiles, unmatched plays, constraint audits, reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from encore.operators.constraints import duplicate_keys, null_counts
from encore.operators.star import COPY_KEY, dedup_copies
from encore.operators.star import plays as play_rows
from encore.functions.convert import checked_number
from encore.functions.digest import row_digest
from encore.functions.timeparts import start_time
from encore.plans.inputs import Star
from encore.schemas import ALL_TABLES, STAGING_EVENTS, TABLES
from encore.sinks.warehouse import Warehouse
from encore.sources.json_load import one_json_object
from encore.sources.tables import activity_log, log_lines, song_catalog


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the activity log: rows, NULLs, blank strings and distinct values.

    One small aggregate per column, unioned: each branch reads only its column
    from Parquet and counts distinct values with a two-phase aggregate, so no
    row is copied once per column.  The ``'*'`` row counts distinct whole rows.
    """
    ev = activity_log(spark, data_dir)
    parts = []
    for f in ev.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            blank = F.count_if(F.coalesce(F.regexp_replace(c, r"^\s+|\s+$", "") == "", F.lit(False)))
        else:
            blank = F.lit(0).cast("bigint")
        parts.append(ev.select(f.name).agg(
            F.lit(f.name).alias("column_name"), F.count("*").alias("rows"),
            F.count_if(c.isNull()).alias("nulls"), blank.alias("empty"),
            F.count_distinct(c).alias("distinct_values")))
    # Whole rows with their multiplicities: their sum is all rows, their number the distinct rows.
    # Their digests stand for them, since a task holds all those that it reads.
    copies = ev.groupBy(row_digest(ev, ev.columns)).agg(F.count("*").alias("_n"))
    parts.append(copies.agg(
        F.lit("*").alias("column_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("nulls"),
        F.lit(0).cast("bigint").alias("empty"), F.count("*").alias("distinct_values")))
    return _union(parts)


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) pairs that match no catalogue row, which the fact drops."""
    played = dedup_copies(play_rows(activity_log(spark, data_dir))).groupBy("song", "artist").agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    cat = song_catalog(spark, data_dir).select("title", "artist_name").distinct()
    return played.join(cat, (played.song == cat.title) & (played.artist == cat.artist_name), "left_anti")


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column of the five star tables, before writing."""
    s = Star.load(spark, data_dir)
    frames = {"songplays": s.songplay_rows, "users": s.users, "songs": s.songs,
              "artists": s.artists, "time": s.time}
    parts = []
    for name, df in frames.items():
        required = [c for c in TABLES[name].required if c in df.columns]
        parts.append(null_counts(df, name, required))
    return _union(parts)


def missing_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the raw log with gaps in their event numbers: what they hold, what they lack and from where.

    A session numbers its events from 0.  The first absent number is 0 or
    follows a present one, so each event also names the number after its own;
    those that no event holds are where gaps begin.  Events are grouped by
    session and number first, so a session of any length is spread over tasks.
    """
    _, is_object = one_json_object(F.col("line"))
    fields = F.from_json("line", "sessionId string, itemInSession string")
    read = log_lines(spark, data_dir).select(is_object.alias("is_object"), fields.alias("f")).where("is_object")
    session, number = (checked_number(F.col(f"f.{name}"), LongType())[0] for name in ("sessionId", "itemInSession"))
    events = read.select(session.alias("session_id"), number.alias("n")).where("session_id >= 0 AND n >= 0")
    named = F.explode(F.expr("array(struct(n, true AS held), struct(try_add(n, 1L) AS n, false AS held), struct(0L AS n, false AS held))"))
    numbers = (events.select("session_id", named.alias("e")).groupBy("session_id", F.col("e.n").alias("n"))
               .agg(F.bool_or("e.held").alias("held")))
    sessions = numbers.groupBy("session_id").agg(
        F.count_if("held").alias("events"), F.max(F.when(F.col("held"), F.col("n"))).alias("last"),
        F.min(F.when(~F.col("held"), F.col("n"))).alias("first_missing"))
    return sessions.select("session_id", "events", F.expr("last - events + 1").alias("missing"), "first_missing").where("missing > 0")


def _key_text(df: DataFrame, key: str) -> F.Column:
    c = F.col(key)
    if dict(df.dtypes)[key].startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared dimension keys that occur in more than one row."""
    s = Star.load(spark, data_dir)
    frames = {"users": s.users, "songs": s.songs, "artists": s.artists, "time": s.time}
    parts = []
    for name, df in frames.items():
        key = TABLES[name].key
        dups = duplicate_keys(df.select(key), key)
        parts.append(dups.select(F.lit(name).alias("table_name"),
                                 _key_text(dups, key).alias("key_value"), "row_count"))
    return _union(parts)


def _violations(name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def reconcile_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential checks between the star tables and staging, one row per check."""
    s = Star.load(spark, data_dir)
    # Orphan checks read the deterministic fact rows, so their shared join and scans can be
    # reused across branches; only the uniqueness check needs the numbered fact.
    rows, fact = s.songplay_rows, s.songplays

    def orphans(col: str, dim: DataFrame) -> DataFrame:
        return rows.select(col).join(dim.select(col).distinct(), col, "left_anti")

    seconds = s.events.select(start_time("ts").alias("start_time")).distinct()
    shared = (fact.groupBy("songplay_id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
              .select(F.lit("unique_songplay_id").alias("check_name"), "violations"))
    return _union([
        _violations("fact_time", orphans("start_time", s.time)),
        _violations("fact_user", orphans("user_id", s.users)),
        _violations("fact_song", orphans("song_id", s.songs)),
        _violations("fact_artist", orphans("artist_id", s.artists)),
        _violations("time_events", seconds.join(s.time.select("start_time"), "start_time", "left_anti")),
        shared,
    ])


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two staging and five star tables, as the builds define them."""
    s = Star.load(spark, data_dir)
    # Counting needs no surrogate ids: the fact is counted from its deterministic rows.
    frames = {**s.frames(), "songplays": s.songplay_rows}
    return _union([frames[n].agg(F.count("*").alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in ALL_TABLES])


def dedup_activity_log(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the distinct rows of the activity log as the staging events table."""
    wh = warehouse or Warehouse.fresh(spark, "dedup")
    # Dealt out first: a task then holds the rows of one small part, not all those of a large piece of a file.
    wh.replace("staging_events", activity_log(spark, data_dir).repartition(*COPY_KEY).distinct())
    return wh.table("staging_events")


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the plans above --
UNMATCHED_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong')
SELECT song, artist, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners FROM p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist
"""

ROW_COUNT_REPORT_SQL = """
WITH sp AS (SELECT 1 FROM activity_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name)
SELECT 'staging_events' AS table_name, (SELECT COUNT(*) FROM activity_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT COUNT(*) FROM song_catalog)
UNION ALL SELECT 'songplays', (SELECT COUNT(*) FROM sp)
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level
                                                 FROM activity_log WHERE user_id IS NOT NULL))
UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
                                                 FROM song_catalog WHERE song_id IS NOT NULL))
UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
                                                   artist_latitude, artist_longitude
                                                   FROM song_catalog WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'time', (SELECT COUNT(DISTINCT ts - ts % 1000) FROM activity_log)
"""

MISSING_LOG_EVENTS_SQL = """
WITH d AS (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM log_lines),
t AS (SELECT json_extract_string(line, '$.sessionId') AS s, json_extract_string(line, '$.itemInSession') AS i
      FROM d WHERE json_type(line) = 'OBJECT'),
e AS (SELECT DISTINCT TRY_CAST(s AS BIGINT) AS session_id, TRY_CAST(i AS BIGINT) AS n FROM t
      WHERE TRY_CAST(s AS BIGINT) = TRY_CAST(s AS DOUBLE) AND TRY_CAST(i AS BIGINT) = TRY_CAST(i AS DOUBLE)
        AND TRY_CAST(s AS BIGINT) >= 0 AND TRY_CAST(i AS BIGINT) >= 0),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY n) - 1 AS place FROM e)
SELECT session_id, COUNT(*) AS events, MAX(n) + 1 - COUNT(*) AS missing,
       MIN(place) FILTER (place < n) AS first_missing
FROM r GROUP BY 1 HAVING MAX(n) + 1 > COUNT(*)
"""

DEDUP_ACTIVITY_LOG_SQL = "SELECT DISTINCT * FROM activity_log"

PRIMARY_KEY_AUDIT_SQL = """
WITH users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM activity_log WHERE user_id IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
            FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM users
GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1
"""


def _profile_sql() -> str:
    parts = []
    for f in STAGING_EVENTS.fields:
        c = f'"{f.name}"'
        empty = (f"COUNT(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"
                 if isinstance(f.dataType, StringType) else "0")
        parts.append(f"SELECT '{f.name}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"{empty} AS empty, COUNT(DISTINCT {c}) AS distinct_values FROM activity_log")
    parts.append("SELECT '*', COUNT(*), 0, 0, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM activity_log)) "
                 "FROM activity_log")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = _profile_sql()

_STAR_FOR_AUDIT = """
WITH songplays AS (SELECT ROW_NUMBER() OVER () AS songplay_id,
                          make_timestamp((e.ts - e.ts % 1000) * 1000) AS start_time, e.user_id, s.song_id, s.artist_id
                   FROM activity_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM activity_log WHERE user_id IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   artist_latitude AS latitude, artist_longitude AS longitude
            FROM song_catalog WHERE artist_id IS NOT NULL),
time AS (SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
                month(start_time) AS month, year(start_time) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
         FROM (SELECT DISTINCT make_timestamp((ts - ts % 1000) * 1000) AS start_time FROM activity_log))
"""

NOT_NULL_AUDIT_SQL = _STAR_FOR_AUDIT + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) FILTER (WHERE {column} IS NULL) AS null_rows "
    f"FROM {table}"
    for table, columns in (("songplays", ("start_time", "user_id", "song_id", "artist_id")),
                           ("users", ("user_id", "first_name", "last_name", "gender")),
                           ("songs", ("song_id", "title", "artist_id", "year")),
                           ("artists", ("artist_id", "name")),
                           ("time", ("start_time", "hour", "day", "week", "month", "year", "weekday")))
    for column in columns)

RECONCILE_STAR_COUNTS_SQL = _STAR_FOR_AUDIT + """
SELECT 'fact_time' AS check_name, COUNT(*) AS violations FROM songplays f
WHERE NOT EXISTS (SELECT 1 FROM time t WHERE t.start_time = f.start_time)
UNION ALL SELECT 'fact_user', COUNT(*) FROM songplays f WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.user_id)
UNION ALL SELECT 'fact_song', COUNT(*) FROM songplays f WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = f.song_id)
UNION ALL SELECT 'fact_artist', COUNT(*) FROM songplays f
WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = f.artist_id)
UNION ALL SELECT 'time_events', COUNT(*) FROM (SELECT DISTINCT make_timestamp((ts - ts % 1000) * 1000) AS s FROM activity_log) e
WHERE NOT EXISTS (SELECT 1 FROM time t WHERE t.start_time = e.s)
UNION ALL SELECT 'unique_songplay_id', CAST(COALESCE(SUM(n), 0) AS BIGINT)
FROM (SELECT COUNT(*) AS n FROM songplays GROUP BY songplay_id HAVING COUNT(*) > 1)
"""
