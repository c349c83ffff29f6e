"""Reports over the song catalogue: decades, artists, shared titles and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.star import plays as play_rows
from encore.sources.tables import activity_log, song_catalog


def catalog_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs and mean duration per release decade; year 0 or NULL is the unknown decade."""
    cat = song_catalog(spark, data_dir).where(F.col("song_id").isNotNull())
    # A song's year and duration come from its row with the largest (year, duration).
    per_song = cat.groupBy("song_id").agg(F.max(F.struct("year", "duration")).alias("_v"))
    year = F.col("_v.year")
    decade = F.when(year.isNotNull() & (year != 0), year - year % 10)
    return per_song.groupBy(decade.alias("decade")).agg(
        F.count("*").alias("songs"), F.avg("_v.duration").alias("avg_duration"))


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: distinct songs, first and last known release year, total running time."""
    cat = song_catalog(spark, data_dir).where(F.col("artist_id").isNotNull())
    known = F.when(F.col("year") != 0, F.col("year"))
    per_song = cat.groupBy("artist_id", "song_id").agg(
        F.max("duration").alias("duration"), F.min(known).alias("lo"), F.max(known).alias("hi"))
    return per_song.groupBy("artist_id").agg(
        F.count("song_id").alias("songs"),
        F.min("lo").cast("int").alias("first_year"),
        F.max("hi").cast("int").alias("last_year"),
        F.sum(F.when(F.col("song_id").isNotNull(), F.col("duration"))).alias("total_duration"))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by two or more artist ids."""
    cat = song_catalog(spark, data_dir).where(F.col("title").isNotNull() & F.col("artist_id").isNotNull())
    out = cat.groupBy("title").agg(
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("song_id").alias("songs"),
        F.array_sort(F.collect_set("artist_name")).alias("artist_names"))
    return out.where(F.col("artists") >= 2)


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names used by two or more artist ids."""
    cat = song_catalog(spark, data_dir).where(
        F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    out = cat.groupBy("artist_name").agg(
        F.count_distinct("artist_id").alias("ids"),
        F.array_sort(F.collect_set("artist_id")).alias("artist_ids"),
        F.count_distinct("song_id").alias("songs"))
    return out.where(F.col("ids") >= 2)


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs that no play matched on exact title and artist name."""
    cat = song_catalog(spark, data_dir).where(F.col("song_id").isNotNull())
    heard = play_rows(activity_log(spark, data_dir)).select("song", "artist").distinct()
    matched = cat.join(heard, (cat.title == heard.song) & (cat.artist_name == heard.artist), "left_semi")
    never = cat.join(matched.select("song_id").distinct(), "song_id", "left_anti")
    first = never.groupBy("song_id").agg(F.min(F.struct("title", "artist_id")).alias("_f"))
    return first.select("song_id", "_f.title", "_f.artist_id")


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name and location per artist where catalogue rows disagree."""
    cat = song_catalog(spark, data_dir).where(F.col("artist_id").isNotNull()).distinct()
    variant = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    per = cat.groupBy("artist_id", *variant).agg(F.count_distinct("song_id").alias("songs"))
    loc = F.col("artist_location")
    # Smallest key wins: most songs, then a latitude, then a non-empty location,
    # then the smallest location (NULL last); the rest only makes the pick repeatable.
    key = F.struct(-F.col("songs"), F.col("artist_latitude").isNull(),
                   F.coalesce(loc == "", F.lit(True)), loc.isNull(), loc,
                   "artist_name", "artist_latitude", "artist_longitude")
    best = per.groupBy("artist_id").agg(F.min_by(F.struct(*variant), key).alias("_v"),
                                        F.count("*").alias("variants"))
    return best.select("artist_id", F.col("_v.artist_name").alias("name"),
                       F.col("_v.artist_location").alias("location"),
                       F.col("_v.artist_latitude").alias("latitude"),
                       F.col("_v.artist_longitude").alias("longitude"), "variants")


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the plans above --
CATALOG_BY_DECADE_SQL = """
WITH s AS (SELECT song_id, year, duration,
                  ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST) AS rn
           FROM song_catalog WHERE song_id IS NOT NULL)
SELECT CASE WHEN year IS NOT NULL AND year <> 0 THEN CAST(year - year % 10 AS INTEGER) END AS decade,
       COUNT(*) AS songs, AVG(duration) AS avg_duration
FROM s WHERE rn = 1 GROUP BY 1
"""

ARTIST_CATALOG_SUMMARY_SQL = """
WITH p AS (SELECT artist_id, song_id, MAX(duration) AS duration, MIN(NULLIF(year, 0)) AS lo, MAX(NULLIF(year, 0)) AS hi
           FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY 1, 2)
SELECT artist_id, COUNT(song_id) AS songs, CAST(MIN(lo) AS INTEGER) AS first_year, CAST(MAX(hi) AS INTEGER) AS last_year,
       SUM(CASE WHEN song_id IS NOT NULL THEN duration END) AS total_duration
FROM p GROUP BY artist_id
"""

TITLE_COLLISIONS_SQL = """
SELECT title, COUNT(DISTINCT artist_id) AS artists, COUNT(DISTINCT song_id) AS songs,
       list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS artist_names
FROM song_catalog WHERE title IS NOT NULL AND artist_id IS NOT NULL
GROUP BY title HAVING COUNT(DISTINCT artist_id) >= 2
"""

ARTIST_NAMESAKES_SQL = """
SELECT artist_name, COUNT(DISTINCT artist_id) AS ids, list_sort(list(DISTINCT artist_id)) AS artist_ids,
       COUNT(DISTINCT song_id) AS songs
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_name HAVING COUNT(DISTINCT artist_id) >= 2
"""

SONGS_NEVER_PLAYED_SQL = """
WITH played AS (SELECT DISTINCT c.song_id FROM song_catalog c JOIN activity_log e
                ON e.page = 'NextSong' AND e.song = c.title AND e.artist = c.artist_name WHERE c.song_id IS NOT NULL),
r AS (SELECT song_id, title, artist_id,
             ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST, artist_id NULLS FIRST) AS rn
      FROM song_catalog WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM played))
SELECT song_id, title, artist_id FROM r WHERE rn = 1
"""

CANONICAL_ARTISTS_SQL = """
WITH v AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
                  COUNT(DISTINCT song_id) AS songs
           FROM (SELECT DISTINCT * FROM song_catalog WHERE artist_id IS NOT NULL) GROUP BY 1, 2, 3, 4, 5),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY artist_id) AS variants,
             ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY songs DESC, artist_latitude IS NULL,
                                COALESCE(artist_location = '', TRUE), artist_location IS NULL, artist_location,
                                artist_name NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
      FROM v)
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude, variants FROM r WHERE rn = 1
"""
