"""Segment-split sequencing equals a plain per-key ordering, including on a hot key."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.operators.timeline import SEGMENT, count_before, running_count, with_neighbor


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up events: key 1 holds about a third of all rows, segments are 10 units wide,
    # some segments are empty, order values repeat across rows and values can be NULL.
    rnd = random.Random(5)
    data = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rnd.randint(2, 40)
        t = rnd.choice([rnd.randint(0, 400), rnd.randint(900, 1000)])
        data.append((key, t, i, rnd.choice(["a", "b", None]), rnd.random() < 0.4))
    return pd.DataFrame(data, columns=["k", "t", "i", "v", "f"])


def _seg():
    return F.floor(F.col("t") / 10).cast("bigint")


def test_previous_and_next_rows(spark, rows):
    df = spark.createDataFrame(rows)
    prev = with_neighbor(df, "k", ["t", "i"], _seg(), ["v", "i"]).toPandas()
    nxt = with_neighbor(df, "k", ["t", "i"], _seg(), ["v", "i"], prefix="next_", direction="next").toPandas()
    ordered = rows.sort_values(["k", "t", "i"])
    g = ordered.groupby("k")
    want_prev = dict(zip(ordered["i"], g["i"].shift(1)))
    want_next = dict(zip(ordered["i"], g["i"].shift(-1)))
    assert {r.i: r.prev_i for r in prev.itertuples()} == pytest.approx(want_prev, nan_ok=True)
    assert {r.i: r.next_i for r in nxt.itertuples()} == pytest.approx(want_next, nan_ok=True)
    want_v = dict(zip(ordered["i"], g["v"].shift(1)))
    assert all((r.prev_v == want_v[r.i]) or (pd.isna(r.prev_v) and pd.isna(want_v[r.i]))
               for r in prev.itertuples())


def test_running_and_strict_counts(spark, rows):
    df = spark.createDataFrame(rows)
    chained = with_neighbor(df, "k", ["t", "i"], _seg(), ["i"], keep_segment=True)
    run = running_count(chained, "k", ["t", "i"], SEGMENT, F.col("f"), "run").toPandas()
    before = count_before(df, "k", "t", _seg(), F.col("f"), "before").toPandas()
    ordered = rows.sort_values(["k", "t", "i"])
    want_run = dict(zip(ordered["i"], ordered.groupby("k")["f"].cumsum()))
    assert {r.i: r.run for r in run.itertuples()} == want_run
    want_before = {}
    for r in rows.itertuples():
        same = rows[(rows.k == r.k) & (rows.t < r.t)]
        want_before[r.i] = int(same["f"].sum())
    assert {r.i: r.before for r in before.itertuples()} == want_before
