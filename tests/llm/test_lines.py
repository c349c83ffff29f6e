from __future__ import annotations

from collections import defaultdict

import numpy as np

from encore.llm import lines

OUTER = "\x20\x09\x0a\x0b\x0c\x0d"
LOWER = {c: c + 32 for c in range(65, 91)}


def dropped_by_hand(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    key = lambda line: line.strip(OUTER).translate(LOWER)
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        all_lines = (text or "").split("\n")
        stay = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = len(all_lines), len(all_lines) - len(stay), "\n".join(stay)
    return out


def check(docs) -> None:
    expected = dropped_by_hand({r.doc_id: r.text for r in docs.collect()})
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in lines.drop_repeated_lines(docs).collect()}
    assert got == expected


def test_equals_a_plain_count(spark, sf001, odd_docs):
    check(odd_docs.drop("n_lines"))
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_lines_of_three_documents_go_and_the_last_keeps_them(spark):
    notice = "All rights reserved by nobody"  # made up for the test
    rows = [(1, f"{notice}\nfirst"), (2, f"second\n  {notice.upper()}\t"), (3, f"{notice}\n{notice}"), (4, "short\nalone in the world, quite alone"),
            (5, "short\ntwo documents have this line"), (6, "short\ntwo documents have this line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {**dict(rows), 1: "first", 2: "second"}


def test_null_ids_repeated_rows_clashing_columns_and_no_rows(spark, odd_docs):
    line = "one line that everybody has got"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line)], "doc_id long, text string")
    assert lines.drop_repeated_lines(docs).where("n_dropped > 0").count() == 0
    assert lines.drop_repeated_lines(odd_docs).columns.count("n_lines") == 1
    assert lines.drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_repeated_ids_with_other_texts_and_lines_outside_ascii(spark):
    shared = "Écoute, everybody says ÀÉ again"
    rows = [(1, f"a\n{shared}"), (1, f"{shared}\nb\nc"), (2, f"\x0b{shared.replace('e', 'E')} \r\nd"), (3, shared), (4, shared.lower())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect())
    # A-Z alone change case, so the last line is another one.
    assert got == [(1, "a", 1), (1, "b\nc", 1), (2, "d", 1), (3, shared, 0), (4, shared.lower(), 0)]


def test_very_common_lines_beside_rare_ones(spark):
    everywhere, sometimes = "this line stands in every document", "this line stands in three of them: "
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('{everywhere}\n{sometimes}', id div 3) AS text").repartition(7)
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {i: "\n".join([everywhere] * (i == 2999) + [f"{sometimes}{i // 3}"] * (i % 3 == 2)) for i in range(3000)}


def test_filter_never_misses_a_repeat():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    bits = np.zeros(lines.filter_bytes(10_000), np.uint8)
    lines._put(bits, hashes[:10_000])
    found = lines._holds(bits, hashes)
    assert found[:10_000].all() and found[10_000:].mean() < 0.02


def test_filter_grows_with_the_lines_up_to_its_limit():
    sizes = [lines.filter_bytes(n) for n in (0, 10**6, 10**7, 10**12)]
    assert sizes == sorted(sizes) and sizes[0] < sizes[1] < sizes[2] < sizes[3] == lines.MAX_BROADCAST_BYTES
