"""Physical plan properties: shuffle-free calendar join, pushdown, no Python in SQL paths."""

from __future__ import annotations

import re

import pytest

from encore.plans import activity
from encore.plans.layout import calendar_join
from encore.plans.etl import BUILDS
from encore.sinks.warehouse import Warehouse
from encore.sources.tables import activity_log, song_catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("files_per_bucket", [1, 3])
def test_bucketed_fact_and_time_join_without_exchange(spark, sf0001, files_per_bucket):
    wh = Warehouse.fresh(spark, "plan_calendar", buckets=4, files_per_bucket=files_per_bucket)
    ev, so = activity_log(spark, sf0001), song_catalog(spark, sf0001)
    wh.append("songplays", BUILDS["songplays"](ev, so))
    wh.append("time", BUILDS["time"](ev, so))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(calendar_join(wh))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert calendar_join(wh).count() == wh.count("songplays")


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(activity.plays_by_hour(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    # Deduplicating copies by their key lets the scan skip every unused column.
    fields = set(schema.removeprefix("struct<").removesuffix(">").split(","))
    assert fields == {"level:string", "page:string", "session_id:bigint", "session_item:int", "ts:bigint",
                      "user_id:bigint"}


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf0001):
    from encore.plans import affinity

    # The tasks that count a song's pairs also choose among them: no ranking, and so no shuffle for one, comes after.
    ranked = _plan(affinity.similar_songs(spark, sf0001))
    assert ranked.count("MapInArrow") == 1 and "Window" not in ranked.split("MapInArrow")[0]
    for df in (activity.top_songs_per_day(spark, sf0001), activity.top_songs_by_level(spark, sf0001)):
        # A partial group limit runs in each task ahead of the exchange, a final one after it.
        assert _plan(df).count("WindowGroupLimit") == 2


def test_normal_forms_are_computed_above_the_distinct_texts(spark, sf0001):
    from encore.plans.matching import normalized_song_match
    plan = normalized_song_match(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "ArrowEvalPython" in line or "Aggregate" in line]
    evaluated = [i for i, line in enumerate(steps) if "ArrowEvalPython" in line]
    assert 0 < len(evaluated) <= 4 and all("Aggregate" in steps[i + 1] for i in evaluated)


def test_the_profile_counts_whole_rows_by_their_digests(spark, sf0001):
    from encore.plans.quality import data_quality_profile

    dealt_by = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(data_quality_profile(spark, sf0001)))
    assert len(dealt_by) > 1 and all(keys.count("#") == 1 for keys in dealt_by)


def test_log_rows_are_dealt_out_before_copies_are_dropped(spark, sf0001):
    from encore.plans.quality import dedup_activity_log

    class Kept:
        def replace(self, name, rows):
            self.rows = rows

        def table(self, name):
            return self.rows

    plan = _plan(dedup_activity_log(spark, sf0001, warehouse=Kept()))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
