"""Every time-derived result is the UTC reading of epoch milliseconds, whatever the session zone."""

from __future__ import annotations

import pytest

from compare import rows_of
from encore.plans import activity
from encore.streaming import jobs


QUERIES = [activity.plays_by_hour, activity.daily_active_users, activity.plays_by_weekday,
           activity.registration_cohort_retention, activity.sessionize_by_gap,
           jobs.streaming_plays_per_minute]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_same_result_in_any_session_zone(spark, sf0001, fn):
    expected = rows_of(fn(spark, sf0001).collect())
    for zone in ("America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = rows_of(fn(spark, sf0001).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone
