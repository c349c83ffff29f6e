"""Jobs on a stored star: repairs, erasures, late songs and its lag, each also run a second time."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from encore.operators.star import clean_songplay_rows
from encore.plans import upkeep
from encore.plans.etl import BUILDS
from encore.schemas import ALL_TABLES, STAR_TABLES
from encore.sinks.releases import Releases
from encore.sinks.warehouse import Warehouse
from encore.sources.tables import activity_log, song_catalog

SPLIT = 1795132800000


@pytest.fixture(scope="module")
def source(spark, sf0001):
    return activity_log(spark, sf0001), song_catalog(spark, sf0001)


def bag(df) -> Counter:
    """The rows with their repeats, without surrogate ids."""
    return Counter(map(tuple, df.drop("songplay_id").collect()))


def ids(df) -> dict:
    return {r.songplay_id: tuple(r)[1:] for r in df.collect()}


def published(spark, name, *writes) -> Releases:
    releases = Releases.fresh(spark, name)
    draft = releases.draft()
    for table, rows in writes:
        draft.append(table, rows)
    releases.publish(draft)
    return releases


def test_repair_gives_the_due_tables_and_keeps_ids(spark, source):
    events, songs = source
    earlier = events.where(f"ts < {SPLIT}")
    once = [(name, BUILDS[name](earlier, songs)) for name in STAR_TABLES]
    releases = published(spark, "repair_test", *once, *once)
    held = {name: bag(releases.current().table(name)) for name in STAR_TABLES}
    plays_before = ids(releases.current().table("songplays"))
    report = {r.table_name: tuple(r)[1:] for r in upkeep.repair_star(releases, events, songs).collect()}
    for name in STAR_TABLES:
        due = bag(BUILDS[name](events, songs))
        assert bag(releases.current().table(name)) == due
        assert report[name] == (held[name].total(), (held[name] - due).total(), (due - held[name]).total(), due.total())
    plays = ids(releases.current().table("songplays"))
    assert len(plays) == releases.current().count("songplays")  # unique
    stayed = plays.keys() & plays_before.keys()
    assert len(stayed) == report["songplays"][0] - report["songplays"][1]
    assert all(plays[i] == plays_before[i] for i in stayed)
    database = releases.current().database
    again = upkeep.repair_star(releases, events, songs).collect()
    assert all((r.surplus_rows, r.missing_rows) == (0, 0) for r in again) and releases.current().database == database


def test_failed_repair_publishes_nothing(spark, source):
    events, songs = source
    releases = published(spark, "repair_fails", *[(name, BUILDS[name](events.limit(50), songs)) for name in STAR_TABLES])
    before = releases.current().database
    nameless = songs.selectExpr(*[f"CAST(NULL AS STRING) AS {c}" if c == "artist_name" else c for c in songs.columns])
    with pytest.raises(Exception, match="NULL in required column artists.name"):
        upkeep.repair_star(releases, events, songs.union(nameless))
    assert releases.current().database == before


def test_erased_listeners_are_in_no_table_and_no_earlier_version(spark, source):
    events, songs = source
    releases = published(spark, "erase_test", ("staging_events", events),
                         *[(name, BUILDS[name](events, songs)) for name in ("songplays", "users", "time")])
    first = releases.current()
    gone = {r.user_id for r in events.where("page = 'Cancellation Confirmation' AND user_id IS NOT NULL").collect()}
    plays_before, folders = ids(first.table("songplays")), [first.files_of(n) for n in ALL_TABLES if first.exists(n)]
    report = {r.table_name: tuple(r)[1:] for r in upkeep.erase_cancelled(releases).collect()}
    stays = events.where(~events.user_id.isin(gone) | events.user_id.isNull())
    now = releases.current()
    assert gone and bag(now.table("staging_events")) == bag(stays)
    for name in ("songplays", "users", "time"):
        assert bag(now.table(name)) == bag(BUILDS[name](stays, songs))
        assert report[name][2] == now.count(name) == report[name][0] - report[name][1]
    assert ids(now.table("songplays")).items() <= plays_before.items()
    assert not any(map(os.path.exists, folders)) and not releases.earlier()
    assert all(r.rows_removed == 0 for r in upkeep.erase_cancelled(releases).collect())


def test_late_songs_add_their_plays_once(spark, source):
    events, songs = source
    first, late = songs.where("year < 2020"), songs.where("year >= 2020")
    wh = Warehouse.fresh(spark, "late_songs")
    wh.append("staging_songs", first)
    wh.append("songplays", clean_songplay_rows(events, first))
    before = ids(wh.table("songplays"))
    added = upkeep.backfill_songs(wh, events, late).collect()
    due, stored = bag(clean_songplay_rows(events, songs)), ids(wh.table("songplays"))
    assert bag(wh.table("songplays")) == due and before.items() <= stored.items() and len(stored) == due.total()
    new = [row for i, row in stored.items() if i not in before]
    assert sum(r.plays_added for r in added) == len(new) > 0
    assert {(r.song_id, r.listeners, r.first_play) for r in added} == {
        (song, len({row[1] for row in new if row[3] == song}), min(row[0] for row in new if row[3] == song)) for song in {row[3] for row in new}}
    assert upkeep.backfill_songs(wh, events, late).count() == 0
    assert ids(wh.table("songplays")) == stored


def test_lag_of_a_star_and_of_an_empty_one(spark, source):
    events, songs = source
    wh = Warehouse.fresh(spark, "lag")
    wh.reset()
    assert {(r.newest_held, r.lag_seconds) for r in upkeep.star_lag(wh, events).collect()} == {(None, None)}
    wh.append("time", BUILDS["time"](events.where(f"ts < {SPLIT}"), songs))
    rows = {r.table_name: r for r in upkeep.star_lag(wh, events).collect()}
    seconds = [r.ts // 1000 for r in events.select("ts").collect()]
    assert rows["time"].lag_seconds == max(seconds) - max(s for s in seconds if s < SPLIT // 1000)
    assert len(rows) == 5 and rows["songplays"].newest_held is None


@pytest.fixture
def shuffled(monkeypatch) -> list[str]:
    """Names of the tables whose rows a write sends through a shuffle of its own."""
    names, arranged = [], Warehouse._arranged
    monkeypatch.setattr(Warehouse, "_arranged", lambda self, spec, df: names.append(spec.name) or arranged(self, spec, df))
    return names


def test_repaired_plays_are_shuffled_once(spark, source, shuffled):
    events, songs = source
    releases = published(spark, "repair_once", *[(name, BUILDS[name](events.where(f"ts < {SPLIT}"), songs)) for name in STAR_TABLES])
    shuffled.clear()
    upkeep.repair_star(releases, events, songs)
    assert "songplays" not in shuffled and "time" in shuffled


def test_erasing_listeners_moves_no_stored_plays(spark, source, shuffled):
    events, songs = source
    releases = published(spark, "erase_in_place", ("staging_events", events),
                         *[(name, BUILDS[name](events, songs)) for name in ("songplays", "users", "time")])
    shuffled.clear()
    assert any(r.rows_removed for r in upkeep.erase_cancelled(releases).collect())
    assert "songplays" not in shuffled and "time" in shuffled


def test_rows_of_other_songs_are_left_out_before_the_shuffle(spark, source):
    events, songs = source
    late = songs.where("year >= 2020")
    near = upkeep._candidates(events, ["song", "artist"], late, ["title", "artist_name"])
    assert clean_songplay_rows(near, late).count() == clean_songplay_rows(events, late).count() > 0
    assert near.count() < events.count() / 2 and "hashpartitioning(song" not in near._jdf.queryExecution().executedPlan().toString()
