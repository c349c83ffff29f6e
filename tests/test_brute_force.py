"""Queries without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from encore.plans import affinity, approximate, matching


def _plays(data_dir, where="TRUE"):
    con = duckdb.connect()
    return con.execute(f"SELECT DISTINCT * FROM read_parquet('{data_dir}/activity_log.parquet') "
                       f"WHERE page = 'NextSong' AND {where}").df()


def test_pagerank_matches_dense_power_iteration(spark, sf0001):
    p = _plays(sf0001, "artist IS NOT NULL")
    sessions = p.groupby("session_id")["artist"].apply(lambda s: sorted(set(s)))
    artists = sorted(set(p["artist"]))
    idx = {a: i for i, a in enumerate(artists)}
    n = len(artists)
    w = np.zeros((n, n))
    for arts in sessions:
        for a in arts:
            for b in arts:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.array([(r[out > 0] / out[out > 0]) @ w[out > 0, j] for j in range(n)])
        r_new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(r_new - r).sum() < 1e-14:
            r = r_new
            break
        r = r_new
    got = {row.artist: row.rank for row in affinity.artist_co_listen_pagerank(spark, sf0001).collect()}
    assert len(got) == n
    for a, i in idx.items():
        assert math.isclose(got[a], r[i], rel_tol=1e-3)


def test_components_match_union_find(spark, sf001):
    cat = duckdb.connect().execute(
        f"SELECT DISTINCT artist_id, artist_name FROM read_parquet('{sf001}/song_catalog.parquet') "
        "WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for aid, name in cat:
        find(aid)
        by_name[name].append(aid)
    for ids in by_name.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for aid in parent:
        groups[find(aid)].append(aid)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.artist_id: (r.component, r.size) for r in affinity.artist_identity_components(spark, sf001).collect()}
    assert got == want


def test_heavy_hitters_bounds(spark, sf001):
    p = duckdb.connect().execute(
        f"SELECT song, artist FROM read_parquet('{sf001}/activity_log.parquet') "
        "WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL").fetchall()
    counts, n = Counter(p), len(p)
    got = {(r.song, r.artist): r for r in approximate.approx_heavy_hitter_songs(spark, sf001).collect()}
    for key, c in counts.items():
        if c >= 0.005 * n:
            assert key in got
        if c < 0.004 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r.plays_estimate - counts[key]) <= 0.0005 * n
        assert math.isclose(r.share, r.plays_estimate / n)


def test_distinct_listener_estimates(spark, sf001):
    p = _plays(sf001, "song IS NOT NULL AND artist IS NOT NULL AND user_id IS NOT NULL")
    exact = p.groupby(["song", "artist"])["user_id"].nunique().to_dict()
    got = approximate.approx_distinct_listeners_per_song(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.song, r.artist)]
        assert abs(r.listeners - e) <= (1 if e < 20 else 0.05 * e)


def test_quantile_rank_error(spark, sf001):
    p = _plays(sf001, "length IS NOT NULL")
    for r in approximate.approx_play_length_quantiles(spark, sf001).collect():
        vals = np.sort(p[p["level"] == r.level]["length"].to_numpy()) if r.level is not None else \
            np.sort(p[p["level"].isna()]["length"].to_numpy())
        assert r.plays == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(vals)
            assert (vals <= v).mean() >= q - 0.01 and (vals < v).mean() <= q + 0.01


def test_sample_is_seeded_and_within_bounds(spark, sf001):
    a = approximate.sample_plays_by_level(spark, sf001, seed=5)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    rows_b = sorted(map(tuple, approximate.sample_plays_by_level(spark, sf001.rstrip("/") + "/", seed=5)
                        .collect()), key=repr)
    assert rows_a == rows_b
    p = _plays(sf001)
    for level, n in p.groupby("level", dropna=False).size().items():
        k = sum(1 for r in rows_a if r[a.columns.index("level")] == level)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_normalized_match_ignores_case_blanks_and_form(spark, sf001):
    def norm(s):
        return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()

    con = duckdb.connect()
    plays = con.execute(f"SELECT DISTINCT session_id, session_item, song, artist FROM "
                        f"read_parquet('{sf001}/activity_log.parquet') WHERE page = 'NextSong'").fetchall()
    cat = con.execute(f"SELECT DISTINCT song_id, artist_id, title, artist_name FROM "
                      f"read_parquet('{sf001}/song_catalog.parquet') WHERE song_id IS NOT NULL").fetchall()
    index = defaultdict(list)
    for sid, aid, title, name in cat:
        if title is not None and name is not None:
            index[(norm(title), norm(name))].append((sid, aid, title, name))
    want = {}
    for sess, item, song, artist in plays:
        if song is None or artist is None:
            continue
        for sid, aid, title, name in index.get((norm(song), norm(artist)), []):
            key = (sess, item, sid)
            old = want.get(key, (aid, False))
            want[key] = (min(old[0], aid), old[1] or (title == song and name == artist))
    got = {(r.session_id, r.session_item, r.song_id): (r.artist_id, r.exact)
           for r in matching.normalized_song_match(spark, sf001).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    from encore.operators.graph import connected_components

    # Made up for the test: ids linked in one long chain through shared names, plus a loner.
    n = 300
    rows = [(f"A{i:04d}", f"N{i}") for i in range(n)] + [(f"A{i + 1:04d}", f"N{i}") for i in range(n - 1)]
    rows.append(("B0001", "solo"))
    got = {r["a"]: r["component"] for r in connected_components(
        spark.createDataFrame(rows, "a string, v string"), "a", "v").collect()}
    assert got == {**{f"A{i:04d}": "A0000" for i in range(n)}, "B0001": "B0001"}


def test_recoverable_plays_match_brute_force(spark, sf001):
    def norm(s):
        return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()

    con = duckdb.connect()
    plays = con.execute(f"SELECT DISTINCT session_id, session_item, user_id, song, artist FROM "
                        f"read_parquet('{sf001}/activity_log.parquet') WHERE page = 'NextSong'").fetchall()
    cat = con.execute(f"SELECT DISTINCT song_id, title, artist_name FROM read_parquet('{sf001}/song_catalog.parquet') "
                      "WHERE song_id IS NOT NULL").fetchall()
    exact = {(t, a) for _, t, a in cat}
    loose = defaultdict(set)
    for sid, t, a in cat:
        if t is not None and a is not None:
            loose[(norm(t), norm(a))].add(sid)
    want = defaultdict(lambda: [0, set(), 0])
    for _, _, user, song, artist in plays:
        if song is None or artist is None or (song, artist) in exact:
            continue
        ids = loose.get((norm(song), norm(artist)))
        if ids:
            w = want[(song, artist)]
            w[0] += 1
            if user is not None:
                w[1].add(user)
            w[2] = max(w[2], len(ids))
    got = {(r.song, r.artist): (r.plays, r.listeners, r.candidates)
           for r in matching.recoverable_plays(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}
    assert got
