"""The daily run: raw files of new delivery days into staging and star, each day once.

All pending days are loaded together, an event counting for the first day that
brought it, which gives what loading them one after the other would give.  The
ledger of days is written and committed with the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from encore.functions.digest import row_digest
from encore.functions.timeparts import calendar_parts, start_time
from encore.operators import star
from encore.operators.bags import balance, missing_rows
from encore.operators.ids import next_free_id, with_surrogate_id
from encore.schemas import QUARANTINE, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from encore.sinks.loads import LoadedTables
from encore.sources import json_load
from encore.sources.tables import log_json_paths, log_lines, song_files

DAY = StructField("delivery_date", DateType())
COUNTS = ["lines", "bad_lines", "new_events", "new_plays", "new_users", "new_seconds"]
LEDGER = StructType([DAY, *(StructField(c, LongType()) for c in COUNTS)])
TABLES = {"staging_songs": STAGING_SONGS, "quarantine": QUARANTINE, "ledger": LEDGER,
          **{name: StructType([*schema.fields, DAY]) for name, schema in
             (("staging_events", STAGING_EVENTS), ("songplays", SONGPLAYS), ("users", USERS), ("time", TIME))}}
EVENT = STAGING_EVENTS.names


def delivered_tables(spark: SparkSession, database: str) -> LoadedTables:
    """The tables that the daily run fills; the same name finds them again on the next day."""
    return LoadedTables(spark, database, TABLES)


def _set_aside(bad: DataFrame, source: str, text: str) -> DataFrame:
    line_no = F.col("line_no") if "line_no" in bad.columns else F.lit(None).cast("int")
    return bad.select(F.lit(source).alias("source"), "path", line_no.alias("line_no"), F.col(text).alias("line"), "reason")


def load_song_documents(tables: LoadedTables, files: DataFrame) -> None:
    """Add the catalogue rows, and the unreadable documents, that the tables do not hold yet."""
    known = tables.table("quarantine").where("source = 'song'").select("path")
    with tables.warehouse.scratch(json_load.parse_song_documents(files), partition_by=json_load.STATUS) as rows:
        load = tables.begin()
        good = json_load.good_rows(rows, STAGING_SONGS).distinct()
        tables.write(load, "staging_songs", missing_rows(balance(tables.table("staging_songs"), good)))
        bad = json_load.bad_rows(rows).join(known, "path", "left_anti")
        tables.write(load, "quarantine", _set_aside(bad, "song", "body"))
        tables.commit(load)


def load_delivery_days(tables: LoadedTables, lines: DataFrame, paths: DataFrame) -> None:
    """Load the log files of all days that the ledger lacks.

    The day is the date in a file's name; files without one are left out.  New
    events are compared with stored ones of their own time range only.  New
    plays are matched with the catalogue as it is now.
    """
    day = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date").alias(DAY.name)
    pending = lines.select("*", day).where(F.col(DAY.name).isNotNull()).join(tables.table("ledger").select(DAY.name), DAY.name, "left_anti")
    parsed = json_load.parse_log_lines(pending, json_load.load_paths(paths))
    text = F.when(F.col(json_load.STATUS) != "ok", F.col("line")).alias("line")  # of no use once it is loaded
    parsed = parsed.select(day, text, *[c for c in parsed.columns if c != "line"])
    with tables.warehouse.scratch(parsed, partition_by=json_load.STATUS) as rows:
        if rows.isEmpty():
            return
        load = tables.begin()
        tables.write(load, "quarantine", _set_aside(json_load.bad_rows(rows), "log", "line"))
        events = tables.write(load, "staging_events", _new_events(tables, rows.where(F.col(json_load.STATUS) == "ok")))
        added = {"new_events": events, "new_plays": _add_plays(tables, load, events),
                 "new_users": _add_users(tables, load, events), "new_seconds": _add_seconds(tables, load, events)}
        status = F.col(json_load.STATUS)
        counts = rows.groupBy(DAY.name).agg(F.count_if(status != "blank").alias("lines"),
                                            F.count_if(status.isin("not_json", "bad_value")).alias("bad_lines"))
        for column, new in added.items():
            counts = counts.unionByName(new.groupBy(DAY.name).agg(F.count("*").alias(column)), allowMissingColumns=True)
        tables.write(load, "ledger", counts.groupBy(DAY.name).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]))
        tables.commit(load)


def _new_events(tables: LoadedTables, good: DataFrame) -> DataFrame:
    """Distinct events that no load holds, each with the first day that brought it."""
    arrived = good.groupBy(*EVENT).agg(F.min(DAY.name).alias(DAY.name))
    low, high = good.agg(F.min("ts"), F.max("ts")).first()
    stored = tables.table("staging_events").where(F.col("ts").isNull() | F.col("ts").between(low, high))
    held = stored.select(row_digest(stored, EVENT).alias("_event"))
    return arrived.withColumn("_event", row_digest(arrived, EVENT)).join(held, "_event", "left_anti")


def _add_plays(tables: LoadedTables, load: str, events: DataFrame) -> DataFrame:
    plays = star.plays(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    songs = tables.table("staging_songs").where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    rows = star.songplay_rows(plays, songs, keep=[DAY.name])
    start = next_free_id(tables.table("songplays"), "songplay_id")
    return tables.write(load, "songplays", with_surrogate_id(rows, "songplay_id", start))


def _add_users(tables: LoadedTables, load: str, events: DataFrame) -> DataFrame:
    """Listeners not seen before, as their first event names them."""
    names = [c for c in USERS.names if c != "user_id"]
    first = F.min_by(F.struct(*names), F.struct(DAY.name, "ts", "session_id", "session_item")).alias("first")
    seen = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(DAY.name).alias(DAY.name), first)
    new = seen.join(tables.table("users").select("user_id"), "user_id", "left_anti")
    return tables.write(load, "users", new.select("user_id", "first.*", DAY.name))


def _add_seconds(tables: LoadedTables, load: str, events: DataFrame) -> DataFrame:
    seen = events.where(F.col("ts").isNotNull()).groupBy(start_time("ts").alias("start_time")).agg(F.min(DAY.name).alias(DAY.name))
    new = seen.join(tables.table("time").select("start_time"), "start_time", "left_anti")
    return tables.write(load, "time", new.select("start_time", *calendar_parts("start_time"), DAY.name))


def daily_delivery_etl(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load new song documents, then new delivery days; returns the ledger of all days.

    Name the ``database`` of the last run to go on from there; without one, a
    new database is filled.
    """
    tables = delivered_tables(spark, database or f"deliveries_{uuid.uuid4().hex[:12]}")
    load_song_documents(tables, song_files(spark, data_dir))
    load_delivery_days(tables, log_lines(spark, data_dir), log_json_paths(spark, data_dir))
    return tables.table("ledger")
