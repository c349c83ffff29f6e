"""Eight events and six catalogue rows with exact expected tables and answers.

The rows are made up for the test; each one exercises one rule (truncated
milliseconds, repeated catalogue rows, level changes, case-sensitive matching,
namesakes, the fifth day of a month).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from encore.plans import etl
from encore.plans.inputs import Star
from encore.schemas import STAGING_EVENTS, STAGING_SONGS

CATALOG = [  # song_id, title, artist_id, artist_name, location, lat, lon, duration, year
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 200.5, 2001),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 200.5, 2001),
    ("S2", "Beta", "A2", "Bob", None, None, None, 180.0, 0),
    ("S3", "Gamma", "A2", "Bob", "Rome", 41.9, 12.5, 240.25, 2010),
    (None, "Lost", None, "Nobody", None, None, None, 100.0, 1999),
    ("S4", "Alpha", "A3", "Cy", None, None, None, 150.0, 2015),
]

EVENTS = [  # ts, user_id, first, last, gender, level, page, song, artist
    (1541376000999, 1, "Jo", "Lee", "F", "free", "NextSong", "Alpha", "Ann"),
    (1541376000001, 2, "Max", "Ray", "M", "paid", "NextSong", "Beta", "Bob"),
    (1541635200000, 1, "Jo", "Lee", "F", "paid", "NextSong", "Gamma", "Bob"),
    (1541289600000, None, None, None, None, "free", "Home", None, None),
    (1546214400000, 3, "Jo", "Lee", "F", "free", "Home", "Alpha", "Cy"),
    (1543968000000, 2, "Max", "Ray", "M", "paid", "NextSong", "alpha", "Ann"),
    (1543968001000, 2, "Max", "Ray", "M", "paid", "NextSong", "Alpha", "Cy"),
    (1541638800000, 2, "Max", "Ray", "M", "paid", "NextSong", "Alpha", "Cy"),
]


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch):
    folder = os.path.join(scratch, "hand_fixture")
    events = []
    for i, (ts, uid, first, last, gender, level, page, song, artist) in enumerate(EVENTS):
        row = dict.fromkeys(STAGING_EVENTS.names)
        row.update(ts=ts, user_id=uid, first_name=first, last_name=last, gender=gender, level=level,
                   page=page, song=song, artist=artist, session_id=100 + i, session_item=0)
        events.append(tuple(row[c] for c in STAGING_EVENTS.names))
    songs = []
    for song_id, title, artist_id, name, loc, lat, lon, duration, year in CATALOG:
        songs.append((1, artist_id, lat, lon, loc, name, song_id, title, duration, year))
    spark.createDataFrame(events, STAGING_EVENTS).write.mode("overwrite").parquet(f"{folder}/activity_log.parquet")
    spark.createDataFrame(songs, STAGING_SONGS).write.mode("overwrite").parquet(f"{folder}/song_catalog.parquet")
    return folder


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_first_run_counts(spark, fixture_dir):
    frames = Star.load(spark, fixture_dir).frames()
    assert {k: v.count() for k, v in frames.items()} == {
        "staging_events": 8, "staging_songs": 6, "songplays": 7, "users": 4, "songs": 4,
        "artists": 4, "time": 7}


def test_second_run_without_reset(spark, fixture_dir):
    assert _counts(etl.rerun_etl_without_reset(spark, fixture_dir)) == {
        "staging_events": 16, "staging_songs": 12, "songplays": 35, "users": 8, "songs": 8,
        "artists": 8, "time": 14}


def test_time_dimension(spark, fixture_dir):
    rows = sorted(tuple(r) for r in Star.load(spark, fixture_dir).time.collect())
    t = dt.datetime
    assert rows == [
        (t(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, "0"),
        (t(2018, 11, 5, 0, 0, 0), 0, 5, 45, 11, 2018, "1"),
        (t(2018, 11, 8, 0, 0, 0), 0, 8, 45, 11, 2018, "4"),
        (t(2018, 11, 8, 1, 0, 0), 1, 8, 45, 11, 2018, "4"),
        (t(2018, 12, 5, 0, 0, 0), 0, 5, 49, 12, 2018, "3"),
        (t(2018, 12, 5, 0, 0, 1), 0, 5, 49, 12, 2018, "3"),
        (t(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, "1"),
    ]


def test_results_do_not_depend_on_session_time_zone(spark, fixture_dir):
    before = sorted(map(tuple, Star.load(spark, fixture_dir).time.collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, Star.load(spark, fixture_dir).time.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_key_audit_reports_fan_out(spark, fixture_dir):
    from encore.plans.quality import primary_key_audit

    got = {(r.table_name, r.key_value): r.row_count for r in primary_key_audit(spark, fixture_dir).collect()}
    assert got == {("users", "1"): 2, ("artists", "A2"): 2}


def _staging(spark, extra_event=None):
    events = []
    rows = EVENTS + ([extra_event] if extra_event else [])
    for i, (ts, uid, first, last, gender, level, page, song, artist) in enumerate(rows):
        row = dict.fromkeys(STAGING_EVENTS.names)
        row.update(ts=ts, user_id=uid, first_name=first, last_name=last, gender=gender, level=level,
                   page=page, song=song, artist=artist, session_id=100 + i, session_item=0)
        events.append(tuple(row[c] for c in STAGING_EVENTS.names))
    songs = [(1, aid, lat, lon, loc, name, sid, title, dur, year)
             for sid, title, aid, name, loc, lat, lon, dur, year in CATALOG]
    return spark.createDataFrame(events, STAGING_EVENTS), spark.createDataFrame(songs, STAGING_SONGS)


def _run(spark, extra_event):
    from encore.sinks.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "fixture_failure")
    wh.reset()
    events, songs = _staging(spark, extra_event)
    wh.append("staging_events", events)
    wh.append("staging_songs", songs)
    with pytest.raises(Exception, match="NULL in required column"):
        etl.populate(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return {n: wh.count(n) for n in ("staging_events", "staging_songs", "songplays", "users", "songs",
                                     "artists", "time")}


def test_matched_event_without_user_stops_at_the_fact(spark):
    # Made up for the test: a play of a catalogued song with no logged-in user.
    counts = _run(spark, (1541376005000, None, None, None, None, "free", "NextSong", "Alpha", "Ann"))
    assert counts == {"staging_events": 9, "staging_songs": 6, "songplays": 0, "users": 0, "songs": 0,
                      "artists": 0, "time": 0}


def test_event_without_time_stops_at_the_time_table(spark):
    # Made up for the test: an unmatched event that lost its timestamp.
    counts = _run(spark, (None, 4, "Al", "Ko", "M", "free", "Home", None, None))
    assert counts == {"staging_events": 9, "staging_songs": 6, "songplays": 7, "users": 5, "songs": 4,
                      "artists": 4, "time": 0}
