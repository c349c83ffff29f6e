"""Pairs within large sessions: joined block by block, with the same counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from encore.plans import affinity


@pytest.mark.parametrize("sql, job", [
    (affinity.CO_LISTENED_ARTIST_PAIRS_SQL, affinity.co_listened_artist_pairs),
    (affinity.SIMILAR_SONGS_SQL, affinity.similar_songs)])
def test_small_blocks_give_the_same_pairs(spark, sf001, monkeypatch, sql, job):
    monkeypatch.setattr(affinity, "BLOCK_ITEMS", 4)
    assert_same(job(spark, sf001), sf001, sql)


def test_a_large_session_is_spread_over_cells(spark):
    inc = spark.range(5000).select(F.lit(1).alias("session_id"), F.concat(F.lit("song "), "id").alias("song"))
    a, b = affinity.paired_blocks(inc, ["song"])
    cell = ["session_id", "_row", "_column"]
    sizes = a.groupBy(*cell).count().join(b.groupBy(*cell).agg(F.count("*").alias("others")), cell).collect()
    assert len(sizes) == 25 and sum(r["count"] * r.others for r in sizes) == 5000 ** 2
    assert max(r["count"] * r.others for r in sizes) < 5000 ** 2 / 20


def test_an_item_is_counted_over_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(affinity, "COUNTED_ROWS", 3)
    # Item 0 is in all 50 sessions, item 1 in every second one, the others in one each.
    inc = spark.range(50).select(F.col("id").alias("session_id"), F.explode(F.expr(
        "array_compact(array(0, if(id % 2 = 0, 1, null), cast(id + 2 as int)))")).alias("item"))
    sizes = inc.groupBy("item").agg(F.count("*").alias("n"))
    pairs = {(r.item, r.other): r.shared for r in affinity.partners(inc, sizes, once=True).collect()}
    assert len(pairs) == 1 + 50 + 25 and pairs[0, 1] == 25 and pairs[0, 7] == 1 and (1, 3) not in pairs
    best = [r for r in affinity.partners(inc, sizes, best=2).collect() if r.item == 0]
    assert [(r.other, r.shared) for r in best] == [(1, 25), (2, 1)]
