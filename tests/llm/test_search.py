"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from encore.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def rank(docs, items, most) -> list[tuple]:
    read = [(i, terms_of(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in read), sum(len(t) for _, t in read)
    rows = []
    for item, text in items:
        query, scores = set(terms_of(text)), []
        weight = {q: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(q in t for _, t in read) + 1))) for q in query}
        for i, found in read:
            m = 50 + 50 * len(found) * n_docs // max(n_terms, 1)
            score = sum(weight[q] * (10**9 * tf // (1000 * tf + 20 * m)) for q in query if (tf := found.count(q)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, k, i, -score) for k, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("small_trees", [True, False])
def test_equals_scoring_every_document(spark, odd_texts, monkeypatch, small_trees):
    rng = random.Random(2)
    words = [a + b for a in "abcdefgh" for b in ("a", "é", "1", "日", "Z")]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ". "]) for _ in range(n))
    docs = [*enumerate(odd_texts), (None, text(9)), *((1000 - i // 2, text(rng.randrange(1, 40))) for i in range(700))]
    items = [(1, text(5)), (1, text(5)), (2, text(60)), (None, "the a it"), (3, None), (4, ""), (5, "nowhere-to-be-found"), (6, odd_texts[9])]
    if small_trees:  # several levels, and one block for each item
        monkeypatch.setattr(search, "TREE_DOCS", 64)
        monkeypatch.setattr(search, "LEAF_DOCS", 3)
        items = items[:-1]
        monkeypatch.setattr(search, "BLOCK_CHARS", 100)
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = search.best_documents(table, asked, most=20)
    assert sorted(map(tuple, got.collect()), key=repr) == rank(docs, items, 20)
    assert search.best_documents(table.limit(0), asked).count() == search.best_documents(table, asked.limit(0)).count() == 0


def test_bounds_leave_subtrees_out(monkeypatch):
    """Documents of different kinds lie in different balls, and a search looks into those of its kind only."""
    import numpy as np

    rng, kinds = np.random.default_rng(0), 16
    columns = np.concatenate([8 * (d % kinds) + np.arange(8) for d in range(3200)])
    tree = search.BallTree(np.arange(0, len(columns) + 1, 8), columns, rng.integers(300_000, 330_000, len(columns)), 8 * kinds)
    looked_at = []
    score = search.BallTree._score
    monkeypatch.setattr(search.BallTree, "_score", lambda self, query, docs, *rest: looked_at.extend(docs) or score(self, query, docs, *rest))
    query = np.zeros((1, 8 * kinds), bool)
    query[0, :8] = True
    best: list = [[]]
    tree.search(query, best, np.arange(3200), 50)
    assert len(best[0]) == 50 and all(-doc % kinds == 0 for _, doc in best[0])
    assert len(looked_at) < 3200 / 4
