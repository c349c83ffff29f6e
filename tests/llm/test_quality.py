from __future__ import annotations

import re

from pyspark.sql import functions as F

from encore.llm import quality


def measured_by_hand(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times: dict[tuple[str, ...], int] = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(odd_docs, spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for docs in (odd_docs.select("doc_id", "text"), documents):
        for r in quality.measure(docs).collect():
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert got == measured_by_hand(r.text), (r.doc_id, r.text and r.text[:80])
            assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_small_hosts_move_to_the_common_rate(spark):
    rows = [("large", i < 10, 1) for i in range(100)] + [("poor", i < 90, 1) for i in range(100)] + [("tiny", True, 1)]
    measured = spark.createDataFrame(rows, "source string, base_failed boolean, n int").withColumns(
        {c: F.lit(0) for c in ("n_symbols", "n_dup_lines", "n_words", "n_lines")})
    rates = {r["__host"]: r.rate for r in quality.host_rates(measured).collect()}
    assert abs(rates["large"] - 0.1) < 0.05 and abs(rates["poor"] - 0.9) < 0.05
    assert 0.5 < rates["tiny"] < 0.9


def test_poor_hosts_get_strict_limits_and_clean_documents_stay(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    some_symbols = clean + " # # #"  # between the strict and the ordinary limit
    rows = [(i, "poor", "too short") for i in range(50)] + [(i, "good", clean + f" {i}") for i in range(50, 100)]
    rows += [(100, "poor", some_symbols), (101, "good", some_symbols), (102, "poor", clean), (103, None, clean), (104, "good", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality.judge(quality.measure(docs)).where("kept").collect()}
    assert kept == {*range(50, 100), 101, 102, 103}


def test_odd_and_empty_tables(odd_docs):
    assert quality.judge(quality.measure(odd_docs)).count() == odd_docs.count()
    assert quality.judge(quality.measure(odd_docs.limit(0))).count() == 0
