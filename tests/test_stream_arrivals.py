"""Live jobs fed the log as ten arrivals in table order give the batch answers.

Each arrival is one micro-batch, so the watermark moves between them and rows
arriving up to three days late meet state that was built in earlier batches.
"""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from encore.plans import activity, layout, quality
from encore.streaming import jobs


@pytest.fixture(scope="module")
def arrivals(sf001, scratch):
    folder = os.path.join(scratch, "arrivals")
    table = pq.read_table(os.path.join(sf001, "activity_log.parquet"))
    size = -(-table.num_rows // 10)
    for k in range(10):
        os.makedirs(os.path.join(folder, f"{k:03d}"), exist_ok=True)
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"{k:03d}", "activity_log.parquet"))
        # Arrival order is file age: make each delivery strictly newer than the last.
        os.utime(os.path.join(folder, f"{k:03d}", "activity_log.parquet"), (1_000_000 + k, 1_000_000 + k))
    return folder


CASES = [
    (jobs.streaming_dedup_events, quality.DEDUP_ACTIVITY_LOG_SQL),
    (jobs.streaming_plays_per_minute, jobs.STREAMING_PLAYS_PER_MINUTE_SQL),
    (jobs.streaming_top_songs_hourly, jobs.STREAMING_TOP_SONGS_HOURLY_SQL),
    (jobs.streaming_latest_level_upsert, layout.UPSERT_USERS_DIMENSION_SQL),
    (jobs.streaming_session_windows, activity.SESSIONIZE_BY_GAP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_ten_arrivals_give_the_batch_answer(spark, sf001, arrivals, fn, sql):
    assert_same(fn(spark, arrivals, files_per_batch=1), sf001, sql)


def test_table_stored_as_a_folder_of_part_files(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/activity_log.parquet")
    log.repartition(3).write.parquet(f"{scratch}/folder-table/activity_log.parquet")
    streamed = jobs.streaming_dedup_events(spark, f"{scratch}/folder-table")
    assert streamed.count() == log.dropDuplicates(["session_id", "session_item"]).count() > 0


@pytest.mark.parametrize("order", ["newest first", "shuffled"])
def test_no_event_is_too_late_to_pass(spark, sf001, scratch, order):
    """The log comes newest part first, or at random, with copies in different batches, and the job restarts midway."""
    folder = os.path.join(scratch, f"late-{order.split()[0]}")
    table = pq.read_table(os.path.join(sf001, "activity_log.parquet")).sort_by([("ts", "descending")])
    if order == "shuffled":
        table = table.take(random.Random(3).sample(range(table.num_rows), table.num_rows))
    parts = [table.slice(at, 5000) for at in range(0, table.num_rows, 5000)] + [table.slice(0, 3000)]
    assert len(parts) > 3
    run = jobs.StreamRun(spark, "late", output=f"{folder}/out", checkpoint=f"{folder}/ck")
    for k, part in enumerate(parts):
        os.makedirs(f"{folder}/in/{k}")
        pq.write_table(part, f"{folder}/in/{k}/activity_log.parquet")
        if k % 2 or k == len(parts) - 1:
            passed = jobs.streaming_dedup_events(spark, f"{folder}/in", run=run, files_per_batch=1)
    assert_same(passed, sf001, quality.DEDUP_ACTIVITY_LOG_SQL)


def test_replayed_batch_passes_nothing_twice(spark, sf0001, scratch):
    """A run that stopped after writing a batch but before noting it gets the batch again."""
    log = spark.read.parquet(f"{sf0001}/activity_log.parquet")
    run = jobs.StreamRun(spark, "replay", output=f"{scratch}/replay/out", checkpoint=f"{scratch}/replay/ck")
    for batch_id, batch in ((0, log.limit(300)), (1, log), (1, log), (2, log)):
        jobs.pass_new_events(batch, batch_id, run)
    assert spark.read.parquet(run.output).count() == log.distinct().count()


def test_whole_rows_are_shuffled_once(spark):
    from pyspark.sql import functions as F

    from encore.streaming.jobs import once_each

    rows = spark.range(600).select(F.concat(F.lit("day "), F.col("id") % 3).alias("day"), F.sha1((F.col("id") % 60).cast("string")).alias("digest"),
                                   (F.col("id") % 60).alias("value"))
    got = once_each(rows, 4)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert got.count() == got.select("day", "digest").distinct().count() == 60
