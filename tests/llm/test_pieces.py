"""The ids and texts of marked words put together are those of the library on whole texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm import pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.read_model())


def test_equals_the_library(spark, odd_texts, library):
    rng = random.Random(5)
    signs = [" ", " ", "  ", "▁", "\n", "\t", "\x00", "<s>", "</s>", "<unk>", "<0x0A>", "a", "the", "é", "é", "﻿", "　", "ﬁ", "½", "漢", "\U0001f600", "‍"]
    texts = [*odd_texts, " ", "   ", "▁", "a ", " a", *("".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(2000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    model = pieces.read_model()
    encoded = pieces.encode(docs.repartition(3), model)
    rows = {r.doc_id: r for r in encoded.withColumn("back", pieces.decode(F.col("ids"), model, spark)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        due = library.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i].ids == due and rows[i].back == library.decode(due), text
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_words_leave_a_full_table_and_come_back(library, monkeypatch):
    monkeypatch.setattr(pieces, "_KEPT_WORDS", 3)
    table = pieces.Segments(pieces.read_model())
    for text in ("one two three four", "five two six", "one two", "", None):
        ids, ends = pieces.encode_batch([text, text], table)
        due = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids.tolist() == due * 2 and ends.tolist() == [len(due), 2 * len(due)]
