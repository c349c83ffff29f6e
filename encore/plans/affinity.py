"""Affinity between songs and artists from shared sessions, and catalogue identity.

Pairs are counted item by item: each item meets the items of its sessions as one
array of small numbers a session, and all arrays of an item go to one task, which
counts them in turn.  So pairs are never stored or moved as rows.  The pairs of
a session grow with the square of its items, so large sessions are cut into
blocks, and each pair of blocks is joined by itself.  PageRank never materialises
artist pairs (see :func:`encore.operators.graph.pagerank_from_incidence`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.graph import connected_components, pagerank_from_incidence
from encore.operators.ids import numbered
from encore.operators.star import clean_songplay_rows
from encore.operators.star import plays as play_rows
from encore.sources.tables import activity_log, song_catalog


#: Items of a session that are paired in one piece.
BLOCK_ITEMS = 1000

#: Arrays of items that are counted at once.
COUNTED_ROWS = 2000


def paired_blocks(inc: DataFrame, items: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a self-join on (session_id, _row, _column), in which any two items of a session meet once.

    A session of n blocks has n x n cells: an item stands in all cells of its
    block's row on the left side, and of its block's column on the right.
    """
    large = (inc.groupBy("session_id").agg(F.ceil(F.count("*") / BLOCK_ITEMS).cast("int").alias("_blocks"))
             .where(F.col("_blocks") > 1))
    blocks = F.coalesce("_blocks", F.lit(1))
    placed = inc.join(large, "session_id", "left").select(
        "session_id", *items, F.pmod(F.xxhash64(*items), blocks).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    return (placed.withColumnsRenamed({"_own": "_row", "_other": "_column"}),
            placed.withColumnsRenamed({"_own": "_column", "_other": "_row"}))


def partners(inc: DataFrame, items: DataFrame, least: int = 1, best: int | None = None, once: bool = False) -> DataFrame:
    """(item, other, shared, similarity): items that share at least ``least`` sessions, and how many they share.

    ``inc`` holds each (session_id, item) once, and ``items`` each item's number
    of sessions ``n``; items are numbers, which also decide between equals.  With
    ``best``, each item keeps its so many most similar others (cosine).  With
    ``once``, a pair is given only from its smaller item.
    """
    cell = ["session_id", "_row", "_column"]
    a, b = paired_blocks(inc.join(items.select("item", "n"), "item"), ["item", "n"])
    met = b.groupBy(*cell).agg(F.collect_list(F.struct("item", "n")).alias("met"))
    wanted = F.filter("met", lambda other: other["item"] > F.col("item") if once else other["item"] != F.col("item"))
    rows = a.join(met, cell).select("item", "n", wanted.alias("met")).where(F.size("met") > 0)
    # An item's rows come one after another in one task.
    dealt = (rows.select("item", F.col("n").cast("int").alias("n"), F.col("met.item").alias("others"), F.col("met.n").cast("array<int>").alias("sizes"))
             .repartition("item").sortWithinPartitions("item"))

    def chosen(pairs: np.ndarray, shared: np.ndarray, product: np.ndarray) -> pa.RecordBatch:
        item, other, similarity = pairs >> 32, pairs & 0xFFFFFFFF, shared / np.sqrt(product)
        keep = np.flatnonzero(shared >= least)
        if best is not None:
            keep = keep[np.lexsort((other[keep], -shared[keep], -similarity[keep], item[keep]))]
            keep = keep[np.arange(len(keep)) - np.searchsorted(item[keep], item[keep]) < best]
        return pa.RecordBatch.from_arrays([pa.array(item[keep], pa.int32()), pa.array(other[keep], pa.int32()), pa.array(shared[keep], pa.int64()),
                                           pa.array(similarity[keep])], names=["item", "other", "shared", "similarity"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counted pairs of the last item seen, of which more may follow.
        pairs, shared, product = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            for at in range(0, len(batch), COUNTED_ROWS):
                item, n, others, sizes = batch.slice(at, COUNTED_ROWS).columns
                lengths = np.diff(others.offsets.to_numpy())
                item, n = item.to_numpy().astype(np.int64), n.to_numpy().astype(np.float64)
                pairs = np.append(pairs, np.repeat(item << 32, lengths) | others.flatten().to_numpy())
                shared = np.append(shared, np.ones(len(pairs) - len(shared), np.int64))
                product = np.append(product, np.repeat(n, lengths) * sizes.flatten().to_numpy())
                order = np.argsort(pairs, kind="stable")
                pairs = pairs[order]
                first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
                pairs, shared, product = pairs[first], np.add.reduceat(shared[order], first), product[order[first]]
                done = np.searchsorted(pairs, item[-1] << 32)
                yield chosen(pairs[:done], shared[:done], product[:done])
                pairs, shared, product = pairs[done:], shared[done:], product[done:]
        yield chosen(pairs, shared, product)

    return dealt.mapInArrow(count, "item int, other int, shared long, similarity double")


def _play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Incidences are sets, which absorb repeated deliveries: no separate dedup pass.
    return play_rows(activity_log(spark, data_dir))


def _artist_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_play_rows(spark, data_dir).where(F.col("artist").isNotNull())
            .select("session_id", "artist").distinct())


def co_listened_artist_pairs(spark: SparkSession, data_dir: str, min_sessions: int = 3) -> DataFrame:
    """Unordered artist pairs played in at least ``min_sessions`` common sessions."""
    inc = _artist_sessions(spark, data_dir)
    # A pair can reach the threshold only if both artists do.
    frequent = numbered(inc.groupBy("artist").agg(F.count("*").alias("n")).where(F.col("n") >= min_sessions), ["artist"], "item")
    # Artists are numbered in the order of their names, so the smaller number has the smaller name.
    pairs = partners(inc.join(frequent, "artist").select("session_id", "item"), frequent, least=min_sessions, once=True)
    return (pairs.join(frequent.select("item", F.col("artist").alias("artist_a")), "item")
            .join(frequent.select(F.col("item").alias("other"), F.col("artist").alias("artist_b")), "other")
            .select("artist_a", "artist_b", F.col("shared").alias("sessions")))


def similar_songs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each played song, its ``k`` most similar songs by shared sessions (cosine)."""
    inc = (_play_rows(spark, data_dir).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
           .select("session_id", "song", "artist").distinct())
    songs = numbered(inc.groupBy("song", "artist").agg(F.count("*").alias("n")), ["song", "artist"], "item")
    top = partners(inc.join(songs, ["song", "artist"]).select("session_id", "item"), songs, best=k)
    others = songs.select(F.col("item").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return top.join(others, "other").join(songs, "item").select(
        "song", "artist", "other_song", "other_artist", "shared", "similarity")


def artist_co_listen_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of artists in the graph weighted by shared sessions."""
    ranks = pagerank_from_incidence(_artist_sessions(spark, data_dir), "session_id", "artist", damping)
    return ranks.select("artist", F.col("groups").alias("sessions"), "rank")


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue artist with a play: plays, listeners, paying listeners and songs played.

    Counted over the cleaned fact (real plays once each, distinct catalogue rows).
    """
    fact = clean_songplay_rows(activity_log(spark, data_dir), song_catalog(spark, data_dir))
    return fact.groupBy("artist_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_listeners"),
        F.count_distinct("song_id").alias("songs"))


def artist_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids linked through identical artist names, grouped into components."""
    edges = song_catalog(spark, data_dir).where(
        F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    comp = connected_components(edges, "artist_id", "artist_name")
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select("artist_id", "component", "size")


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the plans above --
CO_LISTENED_ARTIST_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT session_id, artist FROM activity_log WHERE page = 'NextSong' AND artist IS NOT NULL)
SELECT a.artist AS artist_a, b.artist AS artist_b, COUNT(*) AS sessions
FROM i a JOIN i b ON a.session_id = b.session_id AND a.artist < b.artist
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

SIMILAR_SONGS_SQL = """
WITH i AS (SELECT DISTINCT session_id, song, artist FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT song, artist, COUNT(*) AS n FROM i GROUP BY 1, 2),
p AS (SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, COUNT(*) AS shared
      FROM i a JOIN i b ON a.session_id = b.session_id AND (a.song <> b.song OR a.artist <> b.artist)
      GROUP BY 1, 2, 3, 4),
s AS (SELECT p.*, p.shared / sqrt(n1.n * n2.n) AS similarity FROM p
      JOIN n n1 ON p.song = n1.song AND p.artist = n1.artist
      JOIN n n2 ON p.other_song = n2.song AND p.other_artist = n2.artist),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY song, artist
                                   ORDER BY similarity DESC, shared DESC, other_song, other_artist) AS rn FROM s)
SELECT song, artist, other_song, other_artist, shared, similarity FROM r WHERE rn <= 5
"""

ARTIST_REACH_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
c AS (SELECT DISTINCT * FROM song_catalog),
f AS (SELECT p.user_id, p.level, c.song_id, c.artist_id FROM p JOIN c ON p.song = c.title AND p.artist = c.artist_name)
SELECT artist_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       COUNT(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_listeners, COUNT(DISTINCT song_id) AS songs
FROM f GROUP BY artist_id
"""
