"""Job behaviour across failures, reruns and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from compare import rows_of
from encore.plans import etl
from encore.schemas import STAR_TABLES
from encore.sinks.warehouse import Warehouse
from encore.sources.tables import log_json_paths, log_lines, song_files
from encore.streaming import jobs


def _counts(wh, names):
    return {n: wh.count(n) for n in names}


def test_failed_step_keeps_earlier_tables(spark, sf0001):
    # At this scale the raw song files include documents keyed 'Title', so titles load as NULL
    # and the songs build fails after songplays and users were appended.
    wh = Warehouse.fresh(spark, "stepwise")
    wh.reset()
    with pytest.raises(PySparkException, match="NULL in required column songs.title"):
        etl.run_etl(wh, log_lines(spark, sf0001), log_json_paths(spark, sf0001), song_files(spark, sf0001))
    counts = _counts(wh, ("staging_events", "staging_songs") + STAR_TABLES)
    assert counts["staging_events"] > 0 and counts["staging_songs"] > 0
    assert counts["songplays"] > 0 and counts["users"] > 0
    assert counts["songs"] == counts["artists"] == counts["time"] == 0


def test_full_refresh_is_repeatable(spark, sf0001):
    wh = Warehouse.fresh(spark, "refresh_twice")
    first = {n: rows_of(wh_rows) for n, wh_rows in _snapshot(spark, sf0001, wh).items()}
    second = {n: rows_of(wh_rows) for n, wh_rows in _snapshot(spark, sf0001, wh).items()}
    assert first == second


def _snapshot(spark, data_dir, wh):
    etl.full_refresh_etl(spark, data_dir, warehouse=wh).collect()
    out = {}
    for n in ("staging_events", "staging_songs") + STAR_TABLES:
        df = wh.table(n)
        out[n] = df.drop("songplay_id").collect() if "songplay_id" in df.columns else df.collect()
    return out


def test_stream_restart_adds_nothing(spark, sf0001):
    run = jobs.StreamRun(spark, "dedup_restart")
    first = jobs.streaming_dedup_events(spark, sf0001, run=run).count()
    again = jobs.streaming_dedup_events(spark, sf0001, run=run).count()
    assert first == again > 0


def test_changelog_restart_keeps_final_state(spark, sf0001):
    run = jobs.StreamRun(spark, "minute_restart")
    first = rows_of(jobs.streaming_plays_per_minute(spark, sf0001, run=run).collect())
    again = rows_of(jobs.streaming_plays_per_minute(spark, sf0001, run=run).collect())
    assert first == again and first


def test_upserts_are_idempotent(spark, sf0001):
    from encore.plans import layout
    from encore.sources.tables import activity_log, song_catalog

    wh = Warehouse.fresh(spark, "upserts")
    ev = activity_log(spark, sf0001)
    layout.upsert_users(wh, ev)
    once = rows_of(wh.table("users_current").collect())
    layout.upsert_users(wh, ev.where("ts >= 1795132800000"))
    layout.upsert_users(wh, ev)
    assert rows_of(wh.table("users_current").collect()) == once
    layout.upsert_songs(wh, song_catalog(spark, sf0001))
    songs = rows_of(wh.table("songs_current").collect())
    layout.upsert_songs(wh, song_catalog(spark, sf0001))
    assert rows_of(wh.table("songs_current").collect()) == songs


def test_incremental_star_rerun_changes_nothing(spark, sf0001):
    from encore.plans import layout
    from encore.sources.tables import activity_log, song_catalog

    wh = Warehouse.fresh(spark, "incremental_rerun")
    ev, cat = activity_log(spark, sf0001), song_catalog(spark, sf0001)
    second = ev.where("ts >= 1795132800000")
    layout.extend_star(wh, ev.where("ts < 1795132800000"), cat)
    layout.extend_star(wh, second, cat)
    before = {n: wh.count(n) for n in ("songplays", "time", "users_current")}
    layout.extend_star(wh, second, cat)
    assert {n: wh.count(n) for n in ("songplays", "time", "users_current")} == before
    ids = wh.table("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_ids_unique_and_growing_across_appends(spark, sf001):
    from pyspark.sql import functions as F

    from encore.functions.timeparts import event_time
    from encore.plans.layout import SECOND_BATCH_TS, assign_songplay_ids

    df = assign_songplay_ids(spark, sf001)
    boundary = event_time(F.lit(SECOND_BATCH_TS))
    stats = df.agg(
        F.count("*").alias("n"), F.count_distinct("songplay_id").alias("ids"), F.min("songplay_id").alias("lo"),
        F.max(F.when(F.col("start_time") < boundary, F.col("songplay_id"))).alias("first_max"),
        F.min(F.when(F.col("start_time") >= boundary, F.col("songplay_id"))).alias("second_min")).first()
    assert stats.n == stats.ids and stats.lo >= 0
    assert stats.first_max < stats.second_min


def test_session_stream_restart_keeps_sessions(spark, sf0001):
    run = jobs.StreamRun(spark, "sessions_restart")
    first = rows_of(jobs.streaming_session_windows(spark, sf0001, run=run).collect())
    again = rows_of(jobs.streaming_session_windows(spark, sf0001, run=run).collect())
    assert first == again and first


def test_stream_resumes_from_named_folders(spark, sf0001, scratch):
    import os

    out, ck = os.path.join(scratch, "named_stream_out"), os.path.join(scratch, "named_stream_ck")
    first = jobs.streaming_dedup_events(spark, sf0001, run=jobs.StreamRun(spark, "x", output=out, checkpoint=ck))
    n = first.count()
    again = jobs.streaming_dedup_events(spark, sf0001, run=jobs.StreamRun(spark, "x", output=out, checkpoint=ck))
    assert again.count() == n > 0


def test_replace_swaps_whole_versions(spark, sf0001):
    from encore.sources.tables import song_catalog

    wh = Warehouse.fresh(spark, "swap")
    catalog = song_catalog(spark, sf0001)
    wh.replace("staging_songs", catalog)
    before = wh.table("staging_songs")  # planned against the first version
    first = rows_of(before.collect())
    wh.replace("staging_songs", catalog.where("year <> 0"))
    assert rows_of(before.collect()) == first
    assert wh.count("staging_songs") == catalog.where("year <> 0").count() < len(first)


def test_session_stream_without_any_delivery_has_no_sessions(spark, sf0001, tmp_path):
    (tmp_path / "activity_log.parquet").mkdir()
    run = jobs.StreamRun(spark, "no_deliveries", output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    assert jobs.streaming_session_windows(spark, str(tmp_path), run=run).count() == 0


def test_unreadable_session_state_is_an_error(spark, sf0001, tmp_path):
    described = tmp_path / "ck" / "state" / "0" / "_metadata"
    described.mkdir(parents=True)
    (described / "metadata").write_text("damaged for this test")
    with pytest.raises((PySparkException, ValueError)):
        jobs.open_sessions(spark, str(tmp_path / "ck")).collect()
