"""Gaps in event numbers, plays that overlap and months without events, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from encore.plans.activity import monthly_subscriber_balance
from encore.plans.listening import parallel_listening
from encore.plans.quality import missing_log_events
from encore.schemas import STAGING_EVENTS


def store_log(spark, folder, rows):
    blank = dict.fromkeys(STAGING_EVENTS.names) | {"auth": "Logged In", "method": "PUT", "status": 200, "user_agent": "x"}
    full = [tuple((blank | row)[c] for c in STAGING_EVENTS.names) for row in rows]
    spark.createDataFrame(full, STAGING_EVENTS).write.parquet(f"{folder}/activity_log.parquet")
    return str(folder)


def test_missing_log_events(spark, tmp_path):
    most = 2**63 - 1
    lines = ['{"sessionId": 1, "itemInSession": 0}', '{"sessionId": "1", "itemInSession": 1.0}',  # complete
             '{"sessionId": 2, "itemInSession": "3"}', '{"sessionId": 2, "itemInSession": 3}',  # begins late, repeated
             '{"sessionId": 3, "itemInSession": 0}', '{"sessionId": 3, "itemInSession": 1', '{"sessionId": 3, "itemInSession": 2}',
             f'{{"sessionId": 4, "itemInSession": {most}}}', '{"sessionId": 4, "itemInSession": 0}',
             '{"sessionId": 5, "itemInSession": 1.5}', '{"sessionId": -5, "itemInSession": 4}', '{"itemInSession": 4}', "[]", "", None]
    rows = [("a.json", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
    found = sorted(map(tuple, missing_log_events(spark, str(tmp_path)).collect()))
    assert found == [(2, 1, 3, 0), (3, 2, 1, 1), (4, 2, most - 1, 1)]


def test_parallel_listening(spark, tmp_path):
    def play(user, session, item, ts, seconds):
        return {"page": "NextSong", "level": "paid", "user_id": user, "session_id": session, "session_item": item, "ts": ts, "length": seconds}

    hour = 3_600_000
    folder = store_log(spark, tmp_path, [
        play(1, 10, 0, 0, 10.0), play(1, 11, 0, 10_000, 5.0),  # one ends as the other starts
        play(2, 20, 0, 0, 10.0), play(2, 20, 1, 4_000, 1.0), play(2, 21, 0, 4_500, 100.0009),  # cut short by the next play
        play(3, 30, 0, hour - 2_000, 2 * 3600.0), play(3, 31, 0, hour + 1_000, 1.0), play(3, 32, 0, hour + 1_500, 1.0),
        play(4, 40, 0, 0, 9.0), play(4, 40, 1, 0, 9.0), play(4, 41, 0, 1, float("nan")), play(4, 42, 0, 1, float("inf")),
        play(None, 50, 0, 0, 9.0), play(None, 51, 0, 0, 9.0)])
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    assert sorted(map(tuple, parallel_listening(spark, folder).collect())) == [
        (2, 2, 500, 104_500, at(4_500)), (3, 3, 1_500, 2 * hour, at(hour + 1_000))]


def test_monthly_subscriber_balance_fills_quiet_months(spark, tmp_path):
    def row(user, day, level, page="Home", item=0):
        ts = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return {"page": page, "level": level, "user_id": user, "session_id": 1, "session_item": item, "ts": ts}

    folder = store_log(spark, tmp_path, [
        row(1, "2025-11-30", "paid"), row(1, "2026-02-01", "paid", "Cancellation Confirmation"),
        row(2, "2025-11-01", "free"), row(2, "2026-02-02", "free"), row(2, "2026-02-02", "paid", item=1),
        row(3, "2025-11-02", "paid"), row(3, "2026-02-28", "free"), row(None, "2026-05-01", "paid")])
    assert [tuple(r) for r in monthly_subscriber_balance(spark, folder).orderBy("month").collect()] == [
        ("2025-11", 0, 2, 0, 0, 0, 2), ("2025-12", 2, 0, 0, 0, 0, 2), ("2026-01", 2, 0, 0, 0, 0, 2), ("2026-02", 2, 0, 1, 1, 1, 1)]
