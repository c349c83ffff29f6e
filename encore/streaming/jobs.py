"""Live jobs over the activity log read as a stream.

Every job reads the log with a fixed schema and checkpoints into the session's
shared checkpoint folder, so a restart resumes where it stopped.  Reports set a
3-day watermark on the event time; :func:`streaming_dedup_events` has no time
limit and compares events with those it stored.  Two more exactly-once sinks are
used:

* append output goes to a Parquet file sink, whose own commit log skips a
  replayed batch;
* update output goes to a *changelog*: each micro-batch overwrites its own
  ``batch=<id>`` folder (so a replay rewrites the same rows), and readers keep
  the latest version of each key.

Runs use ``trigger(availableNow=True)``: all input present is processed and
the query stops, which is how a scheduled job drains a landing zone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from encore.functions.digest import row_digest
from encore.functions.timeparts import event_date, event_time, event_time_utc, instant_to_ntz
from encore.operators.star import COPY_KEY
from encore.plans.layout import upsert_users
from encore.schemas import STAGING_EVENTS
from encore.session import checkpoint_dir
from encore.sinks.warehouse import Warehouse

LATENESS = "3 days"
COLUMNS = [f.name for f in STAGING_EVENTS.fields]


class StreamRun:
    """Folders of one streaming job: its output and its checkpoint.

    To resume a job, pass the same ``output`` and ``checkpoint`` again; left
    out, both are new folders (under the warehouse and the session's
    checkpoint folder) and the job starts from the beginning.
    """

    def __init__(self, spark: SparkSession, name: str, warehouse: Warehouse | None = None,
                 checkpoint: str | None = None, output: str | None = None):
        self.spark = spark
        if output is None:
            wh = warehouse or Warehouse.fresh(spark, name)
            output = f"{wh.location}/streams/{name}"
        self.output = output.rstrip("/")
        base = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"
        self.checkpoint = base


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def activity_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The activity log as a stream with event time ``et`` and a 3-day watermark."""
    return log_stream(spark, data_dir, files_per_batch).withColumn("et", event_time_utc("ts")).withWatermark("et", LATENESS)


def log_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The activity log as a stream of its rows.

    A folder of that name is the table, and each of its part files a delivery;
    otherwise every ``activity_log.parquet`` file under ``data_dir`` (at any
    depth) is one.  Files are taken in arrival order, ``files_per_batch`` at a time.
    """
    reader = spark.readStream.schema(STAGING_EVENTS).option("recursiveFileLookup", "true")
    table = f"{data_dir.rstrip('/')}/activity_log.parquet"
    if _is_folder(spark, table):
        data_dir = table
    else:
        reader = reader.option("pathGlobFilter", "activity_log.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(data_dir)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Pass the first arrival of each event and drop later copies.

    Copies of an event are equal in every column and in particular share
    (session_id, session_item) and the event time ``et``; keying the state on
    those three keeps it to a few bytes per event instead of the whole row,
    and it expires with the watermark.
    """
    return stream.dropDuplicates(COPY_KEY + ["et"])


def _drain_append(df: DataFrame, run: StreamRun) -> None:
    q = (df.writeStream.outputMode("append").format("parquet")
         .option("path", run.output).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _drain_changelog(df: DataFrame, run: StreamRun) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{run.output}/batch={batch_id}"))

    q = (df.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_changelog(spark: SparkSession, run: StreamRun, key: list[str], schema: str) -> DataFrame:
    """Latest version of every key written to a changelog sink."""
    try:
        log = spark.read.parquet(run.output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch was written yet.
        return spark.createDataFrame([], schema)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*[c for c in log.columns if c not in key]),
                                            F.col("batch")).alias("_v"))
    return latest.select(*key, "_v.*").drop("_batch", "batch")


# -- jobs -------------------------------------------------------------------------
def streaming_dedup_events(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Pass on the first arrival of each event; later copies are dropped, however late they come."""
    run = run or StreamRun(spark, "dedup")
    q = (log_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(lambda batch, n: pass_new_events(batch, n, run))
         .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return _passed_events(spark, run.output).select(*COLUMNS)


PASSED_EVENTS = StructType([*STAGING_EVENTS.fields, StructField("digest", BinaryType()),
                            StructField("day", StringType()), StructField("batch", LongType())])


def _passed_events(spark: SparkSession, output: str, days: list[str] | None = None) -> DataFrame:
    """Events passed on so far; with ``days``, only the folders of these are listed and read."""
    places = [output] if days is None else [f"{output}/day={{{','.join(days)}}}"]
    try:
        return spark.read.schema(PASSED_EVENTS).option("basePath", output).parquet(*places)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PASSED_EVENTS)


def once_each(rows: DataFrame, parts: int) -> DataFrame:
    """One row for each (day, digest), with every day in at most ``parts`` tasks, which write its files.

    Whole rows are shuffled once: copies are dropped where the rows lie for writing.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts))).repartition("day", "part")
    return dealt.dropDuplicates(["day", "part", "digest"]).drop("part")


def pass_new_events(batch: DataFrame, batch_id: int, run: StreamRun) -> None:
    """Store the events of a batch that no earlier batch held.

    Copies agree on ``ts``, so a batch is compared only with the stored digests
    of the days it has events of: what it costs does not grow with the history,
    and no event is too late.  A replayed batch writes the same folders again.
    """
    day = F.coalesce(event_date("ts").cast("string"), F.lit("none"))
    rows = batch.select(*COLUMNS, row_digest(batch, COLUMNS).alias("digest"), day.alias("day"))
    days = [r["day"] for r in batch.select(day.alias("day")).distinct().collect()]  # one value a day
    if not days:
        return
    seen = _passed_events(batch.sparkSession, run.output, days).where(F.col("batch") < batch_id).select("day", "digest")
    if not seen.isEmpty():
        rows = rows.join(seen, ["day", "digest"], "left_anti")
    new = once_each(rows, max(1, int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")) // len(days)))
    (new.select(*COLUMNS, "digest", "day", F.lit(batch_id).cast("bigint").alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(run.output))


def streaming_plays_per_minute(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Plays, listeners and paid plays per one-minute event-time window."""
    run = run or StreamRun(spark, "per_minute")
    plays = first_arrivals(activity_stream(spark, data_dir, files_per_batch).where(F.col("page") == "NextSong"))
    # Per (window, listener) counts stream out; listeners are counted from them on read.
    partial = plays.groupBy(F.window("et", "1 minute").alias("w"), "user_id").agg(
        F.count("*").alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays"))
    _drain_changelog(partial.select(instant_to_ntz("w.start").alias("window_start"), "user_id",
                                    "plays", "paid_plays"), run)
    per_user = read_changelog(spark, run, ["window_start", "user_id"],
                              "window_start timestamp_ntz, user_id bigint, plays bigint, paid_plays bigint")
    return per_user.groupBy("window_start").agg(
        F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"),
        F.sum("paid_plays").alias("paid_plays"))


def streaming_top_songs_hourly(spark: SparkSession, data_dir: str, k: int = 3,
                               run: StreamRun | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The ``k`` most played songs of every event-time hour, ties sharing a rank."""
    run = run or StreamRun(spark, "top_hourly")
    plays = first_arrivals(activity_stream(spark, data_dir, files_per_batch).where(
        (F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull()))
    counts = plays.groupBy(F.window("et", "1 hour").alias("w"), "song", "artist").agg(
        F.count("*").alias("plays"))
    _drain_changelog(counts.select(instant_to_ntz("w.start").alias("window_start"), "song", "artist",
                                   "plays"), run)
    latest = read_changelog(spark, run, ["window_start", "song", "artist"],
                            "window_start timestamp_ntz, song string, artist string, plays bigint")
    r = F.rank().over(Window.partitionBy("window_start").orderBy(F.desc("plays")))
    return latest.withColumn("rank", r.cast("int")).where(F.col("rank") <= k)


def streaming_latest_level_upsert(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                                  files_per_batch: int | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """A live one-row-per-user table of each user's latest names and level.

    Every batch is merged into the stored table ``users_current``: the later
    event of a user wins, so late rows and replayed batches change nothing.
    Pass the same ``warehouse`` and ``run`` to go on with a table.
    """
    wh = warehouse or Warehouse.fresh(spark, "latest_level")
    run = run or StreamRun(spark, "latest_level", warehouse=wh)
    outdated: list[str] = []

    def merge(batch: DataFrame, _: int) -> None:
        if wh.exists("users_current"):
            outdated.append(wh.files_of("users_current"))
        upsert_users(wh, batch)
        while len(outdated) > 1:  # the last version stays for those who still read it
            wh.delete_own_files(outdated.pop(0))

    q = (log_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(merge)
         .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return wh.table("users_current").select("user_id", "first_name", "last_name", "gender", "level", "last_seen")


def streaming_session_windows(spark: SparkSession, data_dir: str, gap: str = "30 minutes",
                              run: StreamRun | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-user activity sessions closed by 30 minutes without events.

    Closed sessions stream to a file sink once the watermark passes them.  At
    the end of input the sessions still open are exactly the session-window
    aggregates left in the query's state store; they are read from there
    (Spark's state data source), so the flush costs one row per open session.
    """
    run = run or StreamRun(spark, "sessions")
    rows = first_arrivals(activity_stream(spark, data_dir, files_per_batch).where(F.col("user_id").isNotNull()))
    sessions = rows.groupBy(F.session_window("et", gap).alias("w"), "user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"))
    _drain_append(sessions.select("user_id", "first_ts", "last_ts", "events", "plays"), run)
    closed = spark.read.schema(SESSION_PARTS).parquet(run.output)
    return _session_rows(closed.unionByName(open_sessions(spark, run.checkpoint)))


SESSION_PARTS = "user_id bigint, first_ts bigint, last_ts bigint, events bigint, plays bigint"


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Session-window aggregates still held in a query's state: the sessions not yet emitted.

    The state value is the window, the grouping key, then one buffer per
    aggregate in declared order; min, max and counts keep their results as
    their buffers.
    """
    if not _is_folder(spark, f"{checkpoint}/state"):  # the query never ran a batch: nothing is open
        return spark.createDataFrame([], SESSION_PARTS)
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId", "operatorName").collect()
    ids = [r["operatorId"] for r in operators if "session" in r["operatorName"].lower()]
    if not ids:
        raise ValueError(f"no session windows in the state under {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", ids[0]).load(checkpoint)
    # Buffers of two counts share a field name; a struct cast renames fields by position.
    named = F.col("value").cast("struct<w: struct<start: timestamp, end: timestamp>, user_id: bigint, "
                                "first_ts: bigint, last_ts: bigint, events: bigint, plays: bigint>")
    return state.select(named.alias("v")).select("v.user_id", "v.first_ts", "v.last_ts", "v.events", "v.plays")


def _session_rows(parts: DataFrame) -> DataFrame:
    return parts.select("user_id", event_time("first_ts").alias("session_start"),
                        event_time("last_ts").alias("session_end"), "events", "plays")


# -- reference SQL (DuckDB dialect) over the activity log, used to test the jobs above --
STREAMING_PLAYS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(ts * 1000)) AS window_start, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners, COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong') GROUP BY 1
"""

STREAMING_TOP_SONGS_HOURLY_SQL = """
WITH c AS (SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(ts * 1000)) AS window_start, song, artist, COUNT(*) AS plays
           FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong')
           WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY window_start ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""
