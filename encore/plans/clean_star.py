"""A star for reports that must not count twice: unique keys, each play once, published only when it checks out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans.activity import latest_user_level
from encore.plans.catalog import canonical_artists
from encore.schemas import STAR_TABLES, TABLES
from encore.sinks.releases import Releases
from encore.sinks.warehouse import Warehouse
from encore.sources.tables import activity_log, song_catalog

REFERENCES = {"user_id": "users", "song_id": "songs", "artist_id": "artists", "start_time": "time"}
REPORT = "table_name string, row_count bigint, violations bigint, published boolean"


def clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five star tables with one row per user, song, artist, second and play.

    Of several catalogue rows that match a play, the one with the smallest
    (song_id, artist_id) counts; of several rows of a song, the smallest.
    """
    events, songs = activity_log(spark, data_dir), song_catalog(spark, data_dir)
    first = F.min(F.struct("song_id", "artist_id")).alias("first")
    matched = songs.groupBy("title", "artist_name").agg(first).select("title", "artist_name", "first.*")
    per_song = star.song_rows(songs).groupBy("song_id").agg(F.min(F.struct("title", "artist_id", "year", "duration")).alias("s"))
    return {
        "songplays": star.songplay_rows(star.dedup_copies(star.plays(events)), matched),
        "users": latest_user_level(spark, data_dir).select(TABLES["users"].columns),
        "songs": per_song.select("song_id", "s.*"),
        "artists": canonical_artists(spark, data_dir).drop("variants"),
        "time": star.time_rows(events),
    }


def checked(wh: Warehouse, name: str) -> DataFrame:
    """(table_name, row_count, violations) of a stored star table.

    A row is a violation, once, if it lacks a required value, shares its key
    with another row, or, in the fact, names something that its dimension lacks.
    """
    spec = TABLES[name]
    rows = wh.table(name).select(*dict.fromkeys([spec.key, *spec.required]))
    faults = [F.col(c).isNull() for c in spec.required]
    if name == "songplays":
        for column, table in REFERENCES.items():
            # The keys are small beside the fact; one that is not unique must not multiply plays.
            stored = wh.table(table) if table == "time" else wh.dimension(table)
            known = stored.select(column).distinct().withColumn(f"known_{table}", F.lit(True))
            rows = rows.join(known, column, "left")
            faults.append(F.col(f"known_{table}").isNull())
    faulty = reduce(lambda a, b: a | b, faults)
    keys = rows.groupBy(spec.key).agg(F.count("*").alias("n"), F.count_if(faulty).alias("faulty"))
    violations = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("faulty")))
    return keys.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(violations, F.lit(0)).alias("violations"))


def publish_clean_star(spark: SparkSession, data_dir: str, releases: Releases | None = None) -> DataFrame:
    """Build the clean star, check it as written, and publish all five tables or none; reports each table.

    When a check fails, readers keep the tables published before, and the draft
    stays in the catalog for a look at what is wrong.
    """
    releases = releases or Releases.fresh(spark, "clean")
    draft = releases.draft()
    for name, rows in clean_tables(spark, data_dir).items():
        draft.replace(name, rows, strict=False)
    report = reduce(DataFrame.unionByName, [checked(draft, name) for name in STAR_TABLES]).collect()
    sound = not any(r["violations"] for r in report)
    if sound:
        releases.publish(draft)
    return spark.createDataFrame([(*r, sound) for r in report], REPORT)


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the job above --
PUBLISH_CLEAN_STAR_SQL = """
WITH p AS (SELECT user_id FROM (SELECT DISTINCT * FROM activity_log) e
           WHERE page = 'NextSong' AND EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist)),
u AS (SELECT arg_max(first_name IS NULL OR last_name IS NULL OR gender IS NULL, (ts, session_id, session_item)) AS faulty
      FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT 'songplays' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (user_id IS NULL) AS violations FROM p
      UNION ALL SELECT 'users', COUNT(*), COUNT(*) FILTER (faulty) FROM u
      UNION ALL SELECT 'songs', COUNT(DISTINCT song_id), 0 FROM song_catalog
      UNION ALL SELECT 'artists', COUNT(DISTINCT artist_id), 0 FROM song_catalog
      UNION ALL SELECT 'time', COUNT(DISTINCT ts // 1000), 0 FROM activity_log)
SELECT *, (SELECT SUM(violations) FROM r) = 0 AS published FROM r
"""
