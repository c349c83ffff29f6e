from __future__ import annotations

import random

import numpy as np
from conftest import prose
from encore.llm import decontamination as dec


def by_cells(item, words) -> int:
    """Smith-Waterman cell by cell."""
    best, above = 0, [0] * (len(words) + 1)
    for a in item:
        row = [0]
        for j, b in enumerate(words, 1):
            row.append(max(0, above[j - 1] + (1 if a == b else -1), above[j] - 1, row[-1] - 1))
        best, above = max(best, *row), row
    return best


def test_alignment_equals_cell_by_cell():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(1, 5, rng.integers(1, 12)), rng.integers(1, 5, rng.integers(0, 20))
        assert dec.align(a, b)[0] == by_cells(a.tolist(), b.tolist())


def test_copies_and_edited_copies_are_found(spark, odd_docs, monkeypatch):
    items = {i: prose(1000 + i, 40) for i in range(6)}
    edited = items[2].split()
    edited[7], edited[20] = "changed", "words"
    del edited[30]
    text = lambda inner: f"{prose(7, 80)} {inner} {prose(8, 80)}"
    docs = {1: text(items[1]), 2: text(" ".join(edited)), 3: text(items[3].upper().replace(" ", ", ")), 4: prose(9, 300),
            5: items[4] + " " + items[5], 6: None, 7: " ".join(items[0].split()[:6]) + " " + prose(10, 50)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "too short")], "item_id long, text string")
    for chars in (dec.BLOCK_CHARS, 300):  # in one pass, and in several
        monkeypatch.setattr(dec, "BLOCK_CHARS", chars)
        found = {(r.doc_id, r.item_id): r for r in dec.find_passages(table, benchmark).collect()}
        assert set(found) == {(1, 1), (2, 2), (3, 3), (5, 4), (5, 5)}
        assert found[1, 1].similarity == 1 and (found[1, 1].first_word, found[1, 1].n_words) == (80, 40)
        assert 0.7 < found[2, 2].similarity < 1
    assert {r.doc_id for r in dec.without_passages(table, benchmark).collect()} == {4, 6, 7}
    assert dec.find_passages(odd_docs, benchmark.limit(0)).count() == dec.find_passages(odd_docs.limit(0), benchmark).count() == 0
    assert dec.find_passages(odd_docs, benchmark).count() == 0


def test_copies_with_spread_edits_are_found(spark):
    # Made-up items; each edit replaces a word so that no eight words in a row stay unchanged.
    edits = {1: (20, [6, 13], 16 / 20), 2: (12, [6], 10 / 12), 3: (40, range(7, 40, 8), 31 / 40)}  # the last word, changed, is left out
    items = {i: " ".join(f"item{i}word{k}" for k in range(n)) for i, (n, _, _) in edits.items()}
    docs = []
    for i, (_, places, _) in edits.items():
        words = items[i].split()
        for k in places:
            words[k] = "changed"
        docs.append((i, f"{prose(20 + i, 60)} {' '.join(words)} {prose(30 + i, 60)}"))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    whole = [(9, " ".join(items.values()))]
    for rows in (docs, docs + whole):  # also where whole copies exist elsewhere
        found = dec.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).where("doc_id < 9").collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == {(i, i): round(s, 6) for i, (_, _, s) in edits.items()}


def test_long_passages_of_long_items_are_found(spark):
    words = [f"word{k}" for k in range(400)]  # a made-up item
    rows = [(1, f"{prose(40, 50)} {' '.join(words[100:250])} {prose(41, 50)}"), (2, f"{prose(42, 50)} {' '.join(words[100:120])} {prose(43, 50)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = dec.find_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.similarity, r.first_word, r.n_words) for r in found] == [(1, 0.375, 50, 150)]
    assert [r.doc_id for r in dec.without_passages(docs, benchmark).collect()] == [2]


def test_documents_without_an_id_are_dropped_too(spark):
    item = prose(50, 30)
    docs = spark.createDataFrame([(None, item), (None, prose(51, 30)), (1, item), (1, prose(52, 30))], "doc_id long, text string")
    kept = dec.without_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted([prose(51, 30), prose(52, 30)])


def test_edited_copies_equal_an_alignment_of_all_pairs(spark):
    """Copies with every third to ninth word changed, left out or doubled, against every item aligned with every text."""
    rng = random.Random(4)
    items = [(i, [f"w{rng.randrange(60)}" for _ in range(n)]) for i, n in enumerate((6, 9, 12, 20, 40, 40, 60))]
    texts = []
    for number, (_, words) in enumerate(items * 9):
        every, edit = 3 + number // len(items) % 7, number % 3
        copy = [x for k, w in enumerate(words) for x in ([w] if (k + 1) % every else (["changed"], [], [w, "more"])[edit])]
        around = lambda: [f"w{rng.randrange(60)}" for _ in range(rng.randrange(50))]
        texts.append((number, [*around(), *copy, *around()]))
    found = dec.find_passages(*(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
                                            for name, rows in (("doc_id", texts), ("item_id", items))))
    numbers = {w: n for n, w in enumerate(sorted({w for _, words in texts + items for w in words}), 1)}
    as_ids = lambda words: np.array([numbers[w] for w in words])
    due = {(d, i): score / len(words) for d, text in texts for i, words in items
           if (score := dec.align(as_ids(words), as_ids(text))[0]) >= max(min(len(words) / 2, 30), 5)}
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert got == due and len(due) > 25
