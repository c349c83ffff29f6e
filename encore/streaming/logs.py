"""Incremental loading of raw log deliveries: each file exactly once, across restarts.

The log folder is read with the streaming file source, which records every
file it has taken in its checkpoint, so a rerun picks up only files that
arrived since.  Each micro-batch is one load of the staging tables: its lines
are numbered and parsed once, rows and bad lines are written side by side, and
both appear together.  A batch that a stopped run had already committed is
skipped when it comes again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import QUARANTINE, STAGING_EVENTS
from encore.sinks.loads import LoadedTables
from encore.sources import json_load
from encore.sources.raw import line_places, log_lines_of, relative_path, with_line_numbers


def staging_tables(spark: SparkSession, database: str) -> LoadedTables:
    """The staging table of events and the bad lines set aside, in a database that later runs find again."""
    return LoadedTables(spark, database, {"staging_events": STAGING_EVENTS, "quarantine": QUARANTINE})


def load_new_log_files(tables: LoadedTables, folder: str, paths: DataFrame, checkpoint: str,
                       files_per_batch: int = 256, named: Callable[[Column], Column] | None = None) -> None:
    """Append the rows of every log file under ``folder`` not loaded before to ``staging_events``.

    Lines that do not load go to ``quarantine`` with the file's path below
    ``folder`` and their number in it.  ``named`` makes another name of that
    path, for deliveries that were stored under a folder of their name.
    """
    json_paths = json_load.load_paths(paths)
    name = relative_path(folder)
    files = (tables.spark.readStream.format("text").schema("value string").option("lineSep", "\n")
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).load(folder))

    def load(batch: DataFrame, batch_id: int) -> None:
        source = f"{checkpoint} {batch_id}"
        if tables.has(source):
            return
        parsed = json_load.parse_log_lines(log_lines_of(with_line_numbers(batch)), json_paths, drop_blank=True)
        with tables.warehouse.scratch(parsed, partition_by=json_load.STATUS) as rows:
            this = tables.begin()
            tables.write(this, "staging_events", json_load.good_rows(rows, STAGING_EVENTS))
            bad = json_load.bad_rows(rows).select(F.lit("log").alias("source"), "path", "line_no", "line", "reason")
            tables.write(this, "quarantine", bad)
            tables.commit(this, source)

    query = (files.select(*line_places(named(name) if named else name)).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
