from __future__ import annotations

import re

import xxhash

from conftest_llm import components
from encore.llm import simhash


def print_by_hand(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark, sf001, odd_docs):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    for docs in (odd_docs, documents.where("n_chars < 3000")):
        prints = {r.doc_id: print_by_hand(r.text) for r in docs.collect()}
        links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
        expected = components(prints, links)
        got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
        assert got == {i: (prints[i], expected[i]) for i in prints}


def test_close_pairs_of_many_fingerprints_near_one_another(spark):
    centre = 0x0F0F_3C3C_5A5A_9696 - 2**64 * 0
    prints = {centre} | {centre ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(0, 64, 9)} | {0, 1, 2**63, 2**64 - 1}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "print long")
    for distance in (0, 1, 2, 3, 5):
        got = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.close_pairs(table, distance).collect()}
        assert got == {frozenset((a, b)) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark, odd_docs):
    rows = [(1, "a b c d e"), (2, "A b c  d e"), (3, None), (4, ""), (5, "quite another text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_per_group(docs, simhash.near_duplicates(docs))
    assert {r.doc_id for r in kept.collect()} == {1, 3, 5}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e"), (None, "A b c  d e"), (2, "quite another text here"), (2, "quite another text here"),
            (7, "one more text of its own"), (6, "one more text of its own"), (None, "one more text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.without_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 6]
