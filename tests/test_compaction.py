"""Merging the files of a table divided by date: the same rows in fewer files, switched date by date."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.sinks import compaction
from encore.sinks.compaction import compact, stored_files
from encore.sinks.warehouse import Warehouse


@pytest.fixture
def log(spark):
    """Twelve appends: two days of several files, one day of a single file, and rows without a day."""
    wh = Warehouse.fresh(spark, "compaction")
    day = "CASE WHEN id % 12 < 5 THEN DATE'2026-01-01' WHEN id % 12 < 10 THEN DATE'2026-01-02' WHEN id % 12 = 10 THEN DATE'2026-01-03' END"
    rows = spark.range(6000).selectExpr("id DIV 2 AS ts", "repeat(md5(string(id DIV 2)), 4) AS text", f"{day} AS event_date", "int(id % 12) AS nth")
    (rows.union(rows.where("ts % 7 = 0"))
     .repartitionById(12, "nth").drop("nth").write.partitionBy("event_date").saveAsTable(wh.qualified("log")))
    return wh


def bag(wh):
    return Counter(map(tuple, wh.table("log").collect()))


def files(wh):
    return {r.file for r in stored_files(wh.table("log"), "event_date").collect()}


def report(df):
    return {str(r.event_date): (r.files_before, r.files_after) for r in df.collect()}


def test_rows_stay_and_a_second_run_rewrites_nothing(log):
    rows, before = bag(log), files(log)
    assert report(compact(log, "log", "event_date", "ts")) == {
        "2026-01-01": (5, 1), "2026-01-02": (5, 1), "2026-01-03": (1, 1), "None": (1, 1)}
    after = files(log)
    assert bag(log) == rows and len(after) == 4 and len(after & before) == 2
    assert set(report(compact(log, "log", "event_date", "ts")).values()) == {(1, 1)} and files(log) == after


def test_large_days_keep_several_files(log):
    rows = bag(log)
    sizes = stored_files(log.table("log"), "event_date").where("part = '2026-01-01'").agg(F.sum("bytes")).first()[0]
    first = report(compact(log, "log", "event_date", "ts", max_file_bytes=sizes // 2))
    assert 1 < first["2026-01-01"][1] < 5 and bag(log) == rows
    settled = files(log)
    compact(log, "log", "event_date", "ts", max_file_bytes=sizes // 2)
    assert files(log) == settled


def test_later_appends_are_merged_too(spark, log):
    compact(log, "log", "event_date", "ts")
    spark.sql(f"INSERT INTO {log.qualified('log')} SELECT 1, 'late', DATE'2026-01-02'")
    rows = bag(log)
    assert report(compact(log, "log", "event_date", "ts"))["2026-01-02"] == (2, 1) and bag(log) == rows


def test_stopped_run_changes_nothing_and_can_start_again(log, monkeypatch):
    rows, before = bag(log), files(log)
    monkeypatch.setattr(compaction, "uuid", None)  # stops the run before it writes
    with pytest.raises(AttributeError):
        compact(log, "log", "event_date", "ts")
    assert files(log) == before
    monkeypatch.undo()
    assert report(compact(log, "log", "event_date", "ts"))["2026-01-01"] == (5, 1) and bag(log) == rows


def test_a_long_list_of_files_gives_the_same_rows(log, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_LISTED_FILES", 0)
    rows = bag(log)
    assert report(compact(log, "log", "event_date", "ts"))["2026-01-01"] == (5, 1) and bag(log) == rows
