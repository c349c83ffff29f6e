from __future__ import annotations

import base64

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def peer(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_equals_the_public_encoder_and_decodes_to_the_text(spark, sf001, odd_docs, ranks, peer):
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        encoded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), ranks), ranks)
        for r in encoded.collect():
            assert r.ids == peer.encode_ordinary(r.text or ""), r.doc_id
            assert bytes(r.decoded) == (r.text or "").encode()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("a's lltre\n\t 'vé1!²　\x85\x1c") | st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=5))
def test_any_texts(texts, ranks, peer):
    ids, ends = bpe.encode_batch(texts, bpe.vocabulary_of(ranks))
    starts = [0, *ends[:-1]]
    assert [ids[a:b].tolist() for a, b in zip(starts, ends)] == [peer.encode_ordinary(t) for t in texts]


def test_no_rows_and_segments(spark, odd_docs, ranks, peer, monkeypatch):
    assert bpe.decode(bpe.encode(odd_docs.limit(0), ranks), ranks).count() == 0
    monkeypatch.setattr(bpe, "_SEGMENT", 7)
    text = "we'll  see 's what's\n\n there   "
    ids, _ = bpe.encode_batch([text], bpe.vocabulary_of(ranks))
    assert ids.tolist() == peer.encode_ordinary(text)
