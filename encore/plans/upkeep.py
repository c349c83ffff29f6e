"""Keeping a stored star right: repairs, erasures, late songs and how far it lags.

These jobs work on tables that earlier jobs stored, not on a fresh build.  Those
that rewrite tables prepare a new release and switch to it at the end, so a
stopped run has changed nothing for readers and can simply be started again.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.digest import row_digest
from encore.functions.timeparts import start_time
from encore.operators import star
from encore.operators.bags import DUE, HELD, balance, missing_rows, repeated
from encore.operators.ids import next_free_id
from encore.plans.etl import BUILDS
from encore.schemas import STAR_TABLES, TABLES
from encore.sinks.releases import Releases
from encore.sinks.warehouse import Warehouse

CANCELLED = "Cancellation Confirmation"

#: Lists of up to so many numbers are sent to every task, so that large tables need not be shuffled to meet them.
MAX_SENT_KEYS = 4_000_000
REPAIR_REPORT = "table_name string, stored_rows bigint, surplus_rows bigint, missing_rows bigint, final_rows bigint"
ERASE_REPORT = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"


# -- repair ------------------------------------------------------------------
def repair_star(releases: Releases, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Bring the stored star to what staging says it should hold; reports each table.

    Rows are compared whole and with their repeats, so a table that a rerun
    filled twice loses exactly its surplus.  Plays that stay keep their ids.
    All repaired tables are published at once; tables that are right keep
    their files.
    """
    stored, draft = releases.current(), releases.draft()
    report = [_repair(name, stored, draft, BUILDS[name](events, songs)) for name in STAR_TABLES]
    if any(surplus or missing for _, _, surplus, missing, _ in report):
        releases.publish(draft)
    return stored.spark.createDataFrame(report, REPAIR_REPORT)


def _repair(name: str, stored: Warehouse, draft: Warehouse, due: DataFrame) -> tuple[str, int, int, int, int]:
    if TABLES[name].key == "songplay_id":
        return _repair_plays(name, stored, draft, due)
    held = stored.table(name)
    with draft.scratch(balance(held, due)) as counts:
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        surplus, missing = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in ((HELD, DUE), (DUE, HELD)))
        sizes = counts.agg(total(F.col(HELD)), total(surplus), total(missing), total(F.col(DUE))).first()
        if sizes[1] or sizes[2]:
            draft.replace(name, repeated(counts, F.col(DUE)))
    return (name, *sizes)


def _repair_plays(name: str, stored: Warehouse, draft: Warehouse, due: DataFrame) -> tuple[str, int, int, int, int]:
    """Store the due plays, each with the id of its equal in the stored table if there is one.

    Of equal plays the first ids stay.  Stored plays are compared by a digest,
    and meet the due ones in the shuffle that writing those needs anyway.
    """
    held = stored.table(name)
    rest = [c for c in held.columns if c not in ("songplay_id", "start_time")]
    known = held.select("start_time", F.col("songplay_id").alias("_known"), row_digest(held, rest).alias("_row"))
    both = known.unionByName(due, allowMissingColumns=True).repartition(draft.buckets, "start_time")
    marked = both.withColumn("_row", F.coalesce("_row", row_digest(held, rest))).withColumn("_is_due", F.isnull("_known"))
    nth = F.row_number().over(Window.partitionBy("start_time", "_row", "_is_due").orderBy("_known"))
    equal = F.max("_known").over(Window.partitionBy("start_time", "_row", "_nth"))
    first_new = next_free_id(held, "songplay_id")
    new = F.monotonically_increasing_id() + first_new
    repaired = marked.withColumn("_nth", nth).withColumn("_equal", equal).where("_is_due")
    draft.replace(name, repaired.select(F.coalesce("_equal", new).alias("songplay_id"), "start_time", *rest), arranged=True)
    n_held, written = held.count(), draft.table(name)
    n_due, stay = written.agg(F.count("*"), F.count_if(F.col("songplay_id") < first_new)).first()
    if stay == n_held == n_due:  # it was right: its files stay in use
        copy = draft.files_of(name)
        draft.drop(name)
        draft.adopt(name, stored.files_of(name))
        draft.delete_own_files(copy)
    return name, n_held, n_held - stay, n_due - stay, n_due


# -- erasure -----------------------------------------------------------------
def erase_cancelled(releases: Releases) -> DataFrame:
    """Erase every listener who cancelled their account from staging and star; reports each table.

    The tables without them are published at once, and then earlier releases
    are removed with their files, also the drafts of a stopped run.  No other
    job may prepare a release meanwhile.  Files that an earlier process wrote
    are not this job's to delete: a warning names their folders for the
    storage's clean-up.
    """
    stored = releases.current()
    events = stored.table("staging_events")
    gone = events.where((F.col("page") == CANCELLED) & F.col("user_id").isNotNull()).select("user_id").distinct()
    names = ("staging_events", "songplays", "users", "time")
    before = {name: stored.count(name) for name in names}
    after = before
    n_gone = gone.count()
    if n_gone:
        draft = releases.draft()
        few = n_gone <= MAX_SENT_KEYS  # then no stored row moves, and each stays in its bucket
        for name in names[:3]:
            rows = stored.table(name).join(F.broadcast(gone) if few else gone, "user_id", "left_anti")
            draft.replace(name, rows.select(stored.table(name).columns), arranged=few and name == "songplays")
        seconds = draft.table("staging_events").select(start_time("ts").alias("start_time")).distinct()
        draft.replace("time", stored.table("time").join(seconds, "start_time", "left_semi"))
        after = {name: draft.count(name) for name in names}
        releases.publish(draft)
    left = [path for release in releases.earlier() for path in releases.retire(release)]
    if left:
        warnings.warn(f"erased listeners remain in files of earlier runs: {', '.join(left)}", stacklevel=2)
    return stored.spark.createDataFrame(
        [(name, before[name], before[name] - after[name], after[name]) for name in names], ERASE_REPORT)


# -- late songs --------------------------------------------------------------
def _candidates(rows: DataFrame, columns: list[str], wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without nearly all of those whose ``columns`` equal the ``keys`` of no wanted row.

    They are told by a hash of the keys, where they lie; what is left still has to be compared.
    """
    hashes = wanted.select(F.xxhash64(*keys).alias("_hash")).distinct()
    if hashes.count() > MAX_SENT_KEYS:
        return rows
    return rows.join(F.broadcast(hashes), F.xxhash64(*[rows[c] for c in columns]) == F.col("_hash"), "left_semi")


def backfill_songs(wh: Warehouse, events: DataFrame, late: DataFrame) -> DataFrame:
    """Add the plays that songs explain which reached the catalogue after they were played.

    Only the late songs' own plays are built and compared with the stored ones,
    so whatever part of a delivery was already added, by an earlier or a
    stopped run, is not added again.  Returns per song what this run added.
    """
    known = wh.table("staging_songs")
    rows = late.select(known.columns).distinct()
    ids = rows.select("song_id", "artist_id").distinct()
    key = ["song_id", "artist_id"]
    of_late = lambda table: _candidates(table, key, ids, key).join(ids, key, "left_semi").select(table.columns)
    explained = of_late(known).unionByName(rows)
    played = _candidates(events, ["song", "artist"], explained, ["title", "artist_name"])
    due = star.clean_songplay_rows(played, explained)
    first_new = next_free_id(wh.table("songplays"), "songplay_id")
    wh.append("songplays", missing_rows(balance(of_late(wh.table("songplays")), due)))
    wh.append("staging_songs", missing_rows(balance(of_late(known), rows)))
    added = wh.table("songplays").where(F.col("songplay_id") >= first_new)
    return added.groupBy("song_id").agg(
        F.count("*").alias("plays_added"), F.count_distinct("user_id").alias("listeners"),
        F.min("start_time").alias("first_play"))


# -- freshness ---------------------------------------------------------------
def star_lag(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Per star table, the newest event second it holds, the newest one in staging and the seconds between.

    Only the time column of each table is read.  Tables without event times
    have no newest second.
    """
    held = []
    for name in STAR_TABLES:
        newest = F.max("start_time") if "start_time" in TABLES[name].columns else F.lit(None).cast("timestamp_ntz")
        rows = wh.table(name) if "start_time" in TABLES[name].columns else wh.spark.range(1)
        held.append(rows.agg(newest.alias("newest_held")).select(F.lit(name).alias("table_name"), "newest_held"))
    every = held[0]
    for one in held[1:]:
        every = every.unionByName(one)
    staged = events.agg(start_time(F.max("ts")).alias("newest_staged"))
    lag = F.timestamp_diff("SECOND", F.col("newest_held"), F.col("newest_staged"))
    return every.join(F.broadcast(staged)).select("table_name", "newest_held", "newest_staged", lag.alias("lag_seconds"))
