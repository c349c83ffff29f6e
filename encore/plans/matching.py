"""Loose matching of plays to the catalogue, tolerant of case, blanks and Unicode form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normalized
from encore.functions.timeparts import start_time
from encore.plans.inputs import plays
from encore.sources.tables import song_catalog


def normalized_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play matched to every song_id whose normal-form title and artist agree.

    ``exact`` tells whether some catalogue row of that song_id also matches
    the play's text exactly.  Normal forms are computed once per distinct
    text, then joined back, so the Python step scales with the vocabulary,
    not with the log.
    """
    p = plays(spark, data_dir).select("session_id", "session_item", "user_id", "ts", "song", "artist")
    cat = song_catalog(spark, data_dir).where(F.col("song_id").isNotNull()).select(
        "song_id", "artist_id", "title", "artist_name").distinct()
    texts = (p.select(F.col("song").alias("t")).union(p.select(F.col("artist").alias("t")))
             .union(cat.select(F.col("title").alias("t"))).union(cat.select(F.col("artist_name").alias("t")))
             .where(F.col("t").isNotNull()).distinct())
    norm = texts.select("t", normalized("t").alias("n"))
    pn = (p.join(norm.select(F.col("t").alias("song"), F.col("n").alias("ns")), "song")
          .join(norm.select(F.col("t").alias("artist"), F.col("n").alias("na")), "artist"))
    cn = (cat.join(norm.select(F.col("t").alias("title"), F.col("n").alias("ns")), "title")
          .join(norm.select(F.col("t").alias("artist_name"), F.col("n").alias("na")), "artist_name"))
    m = pn.join(cn, ["ns", "na"])
    exact = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    out = m.groupBy("session_id", "session_item", "user_id", "ts", "song_id").agg(
        F.min("artist_id").alias("artist_id"), F.max(exact).alias("exact"))
    return out.select("session_id", "session_item", "user_id", start_time("ts").alias("start_time"),
                      "song_id", "artist_id", "exact")


def recoverable_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with no exact catalogue match that normalised matching recovers, per played text.

    A play counts when it matches some catalogue song after normalisation
    and no catalogue row exactly.  Per (song, artist) as logged: plays,
    listeners, and candidates = how many song_ids such a play maps to (more
    than one means the recovery is ambiguous).
    """
    m = normalized_song_match(spark, data_dir)
    per_play = m.groupBy("session_id", "session_item").agg(
        F.max("exact").alias("_exact"), F.count_distinct("song_id").alias("candidates"))
    lost = per_play.where(~F.col("_exact")).drop("_exact")
    p = plays(spark, data_dir).select("session_id", "session_item", "user_id", "song", "artist")
    rows = p.join(lost, ["session_id", "session_item"])
    return rows.groupBy("song", "artist").agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.max("candidates").alias("candidates"))
