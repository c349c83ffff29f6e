from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from encore.llm import ppm, words


def trained(spark, texts):
    return ppm.train(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_probabilities_of_all_next_bytes_add_up(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 2000").limit(60).collect()]
    for trie in (trained(spark, texts), trained(spark, []), ppm.train(spark.createDataFrame([(t,) for t in texts], "text string"), max_nodes=2000)):
        for context in (b"\n\n\n\n\n", b" the ", b"qqqqq", b"e the", b"\xc3\xa9 la "[-5:]):
            head = int.from_bytes(context) << 8
            codes = np.array([head + b for b in range(256)], np.uint64)
            assert 0.98 < np.exp(trie._walk(codes)).sum() < 1.0001, context


def test_scores_follow_the_corpus(spark, odd_docs):
    trie = trained(spark, ["the cat sat on the mat"] * 20)
    seen, unseen, empty, null = trie.score(["The cat sat", "tab eht tsc", "", None])
    assert unseen < seen < 0 and empty == null
    assert ppm.score(odd_docs, trie).where("score < 0").count() == odd_docs.count()
    assert ppm.score(odd_docs.limit(0), trie).count() == 0


def test_scores_do_not_depend_on_how_much_of_the_trie_is_sent(spark, sf001, odd_docs):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 2000").limit(60).select("doc_id", "text").localCheckpoint()
    docs = documents.unionAll(odd_docs.select("doc_id", "text").where("doc_id != 9")).unionAll(spark.createDataFrame([(None, "rare"), (None, "ràre")], documents.schema))
    sent, stored = ppm.train(documents), ppm.train(documents, max_nodes=2000)
    rows = lambda trie: sorted((r.doc_id or -1, r.text or "", r.score) for r in ppm.score(docs, trie).collect())
    expected, got = rows(sent), rows(stored)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert np.allclose([r[2] for r in got], [r[2] for r in expected], rtol=1e-5)


def test_word_scores_equal_a_plain_sum(spark, sf001, odd_docs, monkeypatch):
    monkeypatch.setattr(words, "FREQUENT_WORDS", 50)
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        rows = {r.doc_id: split(r.text) for r in docs.collect()}
        known = Counter(w for i, own in rows.items() if i % 3 for w in own)
        total = sum(known.values())
        counts = words.count_words(docs.where(F.col("doc_id") % 3 != 0)).checkpoint()
        for r in words.score_words(docs, counts).collect():
            own = rows[r.doc_id]
            expected = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), total)
            assert math.isclose(r.base_score, expected, rel_tol=1e-9)


def test_each_repeated_row_is_scored_by_itself(spark):
    rows = [(1, "rare words"), (1, "rare words"), (2, None), (None, "rare"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = words.score_words(docs, words.count_words(docs).checkpoint())
    assert sorted((r.doc_id or 0, r.n_tokens) for r in scored.collect()) == [(0, 1), (0, 2), (1, 3), (1, 3), (2, 1)]
    assert words.score_words(docs.limit(0), words.count_words(docs.limit(0)).checkpoint()).count() == 0
