"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from encore.llm import spelling


def one_edit(word: str, letters: str) -> set[str]:
    """All words one edit away."""
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in letters}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}) - {word}


def variants(counts: dict[str, int]) -> list[tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {w: one_edit(w, letters) & counts.keys() for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return sorted(rows)


def test_equals_all_pairs(spark):
    rng = random.Random(1)
    counts: dict[str, int] = {}
    for letters, lengths in (("ab", range(5, 9)), ("aéÿ", range(5, 7)), ("abcdefgh", range(5, 30))):
        for _ in range(400):
            word = "".join(rng.choices(letters, k=rng.choice(lengths)))
            for variant in [word, *rng.sample(sorted(one_edit(word, letters)), 3)]:
                if len(variant) >= 5:
                    counts[variant] = rng.choice([3, 4, 6, 8, 12, 24, 100, 1 << 40])
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    due = variants(counts)
    assert sorted(map(tuple, spelling.group_variants(table).collect())) == due
    assert max(row[4] for row in due) > 5 and any(row[1] != row[2] for row in due if row[1])
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_counts_of_texts(spark, odd_docs, odd_texts, monkeypatch):
    rows = [*enumerate(odd_texts), (None, "Slipping slipping Strasse straße"), *((7, "again and again") for _ in range(3))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    due: Counter[str] = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            due[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    monkeypatch.setattr(spelling, "_WORDS_AT_ONCE", 50)
    counted = dict(map(tuple, spelling.count_words(docs).collect()))
    assert counted == {w: n for w, n in due.items() if len(w) >= 5 and n >= 3}
