from __future__ import annotations

import itertools

import numpy as np

from encore.llm import language


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = (docs.doc_id % 4 == 2)
    model = language.train(docs.where(~held))
    rows = language.identify(docs.where(held & docs.lang.isNotNull()), model).collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert right / len(rows) > 0.95 and all(0 <= r.score <= 1 for r in rows)


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(1)
    model = language.Model([("a", 1, 5), ("b", 2, 5), ("c", 3, 5)])
    lengths = [0, 1, 6, 3, 0, 5]
    ends = np.cumsum(lengths)
    scores = rng.normal(0, 6, (ends[-1], 3)).astype(np.float32)
    got = model.best_path(scores, ends)
    value = lambda path, own: sum(own[i, s] for i, s in enumerate(path)) - language.SWITCH_PENALTY * sum(a != b for a, b in itertools.pairwise(path))
    for begin, end in itertools.pairwise([0, *ends]):
        own = scores[begin:end]
        best = max(value(p, own) for p in itertools.product(range(3), repeat=end - begin))
        assert abs(value(got[begin:end], own) - best) < 1e-3


def test_mixed_odd_and_unlabelled_texts(spark, odd_docs):
    # Made-up sentences.
    english, russian, french = "the weather of the day is nice and then it rains ", "погода сегодня очень хорошая и потом дождь ", "le temps de la journée est beau et puis il pleut "
    rows = [(i, t * 20, k) for i, (t, k) in enumerate([(english, "en"), (russian, "ru"), (french, "fr"), (english, None)])]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, english + french * 2), (2, "погода the день"), (3, "123 !?"), (4, None), (5, ""), (6, "3 × 4 ÷ 2")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(mixed, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "fr"] and got[1].lang_pred == "fr"
    assert got[2].lang_pred == "ru"
    assert {(got[i].lang_pred, got[i].score) for i in (3, 4, 5, 6)} == {("und", 0.0)}
    assert language.identify(odd_docs, model).count() == odd_docs.count()
    assert language.identify(odd_docs, language.train(odd_docs.limit(0))).where("lang_pred != 'und'").count() == 0
