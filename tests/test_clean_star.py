"""The clean star: what is published, and what stays when a check fails."""

from __future__ import annotations

from encore.plans.clean_star import publish_clean_star
from encore.schemas import STAR_TABLES, TABLES
from encore.sinks.releases import Releases
from encore.sources.tables import activity_log, song_catalog


def test_published_star_holds_each_play_and_key_once(spark, sf0001):
    releases = Releases.fresh(spark, "clean_test")
    report = {r.table_name: r for r in publish_clean_star(spark, sf0001, releases).collect()}
    assert list(report) == list(STAR_TABLES) and all(r.published for r in report.values())
    tables = {name: releases.current().table(name).collect() for name in STAR_TABLES}
    for name, rows in tables.items():
        assert len(rows) == report[name].row_count == len({r[TABLES[name].key] for r in rows})
    smallest = {}
    for s in song_catalog(spark, sf0001).collect():
        match = (s.title, s.artist_name)
        smallest[match] = min(smallest.get(match, (s.song_id, s.artist_id)), (s.song_id, s.artist_id))
    plays = {tuple(e): e for e in activity_log(spark, sf0001).collect() if e.page == "NextSong"}.values()
    due = sorted((e.session_id, e.ts // 1000, *smallest[e.song, e.artist]) for e in plays if (e.song, e.artist) in smallest)
    seconds = lambda t: int((t - t.__class__(1970, 1, 1)).total_seconds())
    assert sorted((p.session_id, seconds(p.start_time), p.song_id, p.artist_id) for p in tables["songplays"]) == due


def test_failed_check_keeps_the_published_star(spark, sf0001, odd_dir):
    releases = Releases.fresh(spark, "clean_fails")
    assert not any(r.published for r in publish_clean_star(spark, odd_dir, releases).collect())
    assert releases.current() is None
    publish_clean_star(spark, sf0001, releases)
    before = releases.current().database
    report = publish_clean_star(spark, odd_dir, releases).collect()
    assert sum(r.violations for r in report) > 0 and not any(r.published for r in report)
    assert releases.current().database == before
