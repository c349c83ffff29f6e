"""Sketch-based answers that stay cheap at any scale, and repeatable sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.inputs import plays
from encore.operators.star import COPY_KEY, dedup_copies
from encore.operators.star import plays as play_rows
from encore.sources.tables import activity_log


def approx_distinct_listeners_per_song(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Per played (song, artist): exact plays and a HyperLogLog estimate of listeners.

    With 2^14 buckets the standard deviation is 0.8%, which keeps estimates well
    inside 5%.  The sketch of a song with few listeners holds just these.
    """
    p = play_rows(activity_log(spark, data_dir)).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("user_id").isNotNull())
    return p.groupBy("song", "artist").agg(
        F.count("*").alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).cast("double").alias("listeners"))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per level: exact plays with a length, and approximate p50, p90 and p99 of length."""
    p = plays(spark, data_dir).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy("level").agg(F.count("*").alias("plays"), q.alias("_q"))
    return out.select("level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str, share: float = 0.005,
                              floor: float = 0.004) -> DataFrame:
    """Songs holding at least ``share`` of all plays, never ones under ``floor``.

    A frequent-items sketch (Misra-Gries style, at most ``1 / support``
    counters per task, merged) proposes every song above the support without
    counting all songs; only those candidates are then counted, so each
    estimate is exact and the cut between ``floor`` and ``share`` is clean.
    """
    p = play_rows(activity_log(spark, data_dir)).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        F.struct("song", "artist").alias("item"))
    support = (share + floor) / 2
    sketch = p.freqItems(["item"], support=support)
    candidates = sketch.select(F.explode("item_freqItems").alias("item")).select("item.song", "item.artist")
    total = p.agg(F.count("*").alias("n"))
    # Candidates number at most 1 / support, so counting them is a small semi-join.
    counts = (p.select("item.song", "item.artist").join(F.broadcast(candidates), ["song", "artist"], "left_semi")
              .groupBy("song", "artist").agg(F.count("*").cast("double").alias("plays_estimate")))
    n = total.first()["n"]
    keep = F.col("plays_estimate") >= F.lit(support * n)
    return counts.where(keep).select("song", "artist", "plays_estimate",
                                     (F.col("plays_estimate") / F.lit(max(n, 1))).alias("share"))


def sample_plays_by_level(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Each distinct play kept independently with probability ``fraction``.

    The draw hashes the play's copy key with ``seed``, so the same seed keeps
    the same rows whatever the partitioning or row order, every level is
    sampled at the same rate, and copies of a play share one draw.  That lets
    the draw run before the dedup, so only the sample is shuffled.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in COPY_KEY])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    drawn = play_rows(activity_log(spark, data_dir)).where(u < fraction)
    return dedup_copies(drawn)
