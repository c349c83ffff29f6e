"""The language of a text and of its spans, learned from labelled documents.

Each word is scored in every language by its letter trigrams.  The script of a
word rules out languages that are not written in it.  The best sequence of labels
is then found by the Viterbi algorithm, in which a change of language costs a
penalty: single odd words do not switch, longer passages do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SWITCH_PENALTY = 8.0
UNKNOWN = "und"
#: Least share of a language's words in a script for the language to be considered there.
MIN_SCRIPT_SHARE = 0.001

#: Scripts by the first byte of a letter's UTF-8 form: the byte from which each range runs.
_SCRIPT_FROM = {0x00: 0, 0x41: 1, 0x5B: 0, 0x61: 1, 0x7B: 0, 0xC3: 1, 0xCD: 2, 0xD0: 3, 0xD4: 4, 0xD6: 5, 0xD8: 6,
                0xE0: 7, 0xE1: 8, 0xE2: 0, 0xE3: 9, 0xE4: 10, 0xEA: 11, 0xEE: 0}
_N_SCRIPTS = 12
_SCRIPT = np.zeros(256, np.int8)
for _first, _script in _SCRIPT_FROM.items():
    _SCRIPT[_first:] = _script
_SCRIPT[0x80:0xC2] = 0  # bytes inside a character
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts in a row: trigram buckets, where words begin, their scripts, and where each text's words end."""
    raw = [b" " + (t or "").lower().encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw) + b"  ", np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    # Each trigram stands at its middle byte, so a word's include its first and last letter's blanks.
    wide = data.astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    code[1:-1] = wide[:-2] * np.uint32(65_599 * 65_599 & 0xFFFFFFFF) + wide[1:-1] * np.uint32(65_599) + wide[2:]
    buckets = ((code * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.int32)
    buckets[blank] = BUCKETS  # a bucket without weight
    scripts = np.maximum.reduceat(_SCRIPT[data], starts) if len(starts) else np.zeros(0, np.int8)
    return buckets, starts, scripts, np.searchsorted(starts, np.cumsum([len(r) for r in raw]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) of the trigrams of each task; words by script follow the trigrams' buckets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        texts = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            buckets, _, scripts, _ = _words(texts[langs == lang].tolist())
            own = counts.setdefault(lang, np.zeros(BUCKETS + 1 + _N_SCRIPTS, np.int64))
            own[:BUCKETS + 1] += np.bincount(buckets, minlength=BUCKETS + 1)
            own[BUCKETS + 1:] += np.bincount(scripts, minlength=_N_SCRIPTS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": pa.array(used, pa.int32()), "n": pa.array(own[used], pa.int64())})


class Model:
    """Scores of every trigram bucket and script in each language."""

    def __init__(self, rows: list[tuple[str, int, int]]) -> None:
        self.langs = sorted({lang for lang, _, _ in rows})
        if not self.langs:
            return
        counts = np.zeros((BUCKETS + 1 + _N_SCRIPTS, len(self.langs)))
        for lang, bucket, n in rows:
            counts[bucket, self.langs.index(lang)] = n
        seen = counts[:BUCKETS] + 0.1
        scores = np.log(seen / seen.sum(axis=0))
        self.trigrams = np.vstack([scores - scores.max(axis=1, keepdims=True), np.zeros((1, len(self.langs)))]).astype(np.float32)
        scripts = counts[BUCKETS + 1:]
        written = scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=0)
        written[0] = True  # digits and signs tell nothing
        self.scripts = np.where(written | ~written.any(axis=1, keepdims=True), 0, -1e4).astype(np.float32)

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of every word of all texts, the words' scripts, and where each text's words end."""
        buckets, starts, scripts, ends = _words(texts)
        if not len(starts) or not self.langs:
            return np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int8), ends
        scores = np.stack([np.add.reduceat(self.trigrams[:, k][buckets], starts) for k in range(len(self.langs))], axis=1)
        return self.best_path(scores + self.scripts[scripts], ends), scripts, ends

    def best_path(self, scores: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Viterbi over the words of all texts at once: step k takes the k-th word of every text that has one."""
        begins = np.append(0, ends[:-1])
        order = np.argsort(begins - ends, kind="stable")
        begins, lengths = begins[order], (ends - np.append(0, ends[:-1]))[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts with more than k words
        switch, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
        reached = np.zeros((len(begins), scores.shape[1]), np.float32)
        for k, n in enumerate(active.tolist()):
            at, now = begins[:n] + k, reached[:n]
            best = now.argmax(axis=1)
            changed = now[np.arange(n), best] - SWITCH_PENALTY
            switch[at], source[at] = now < changed[:, None], best
            now = np.maximum(now, changed[:, None]) + scores[at]
            reached[:n] = now - now.max(axis=1, keepdims=True)
        labels, state = np.zeros(len(scores), np.int64), reached.argmax(axis=1)
        for k in range(len(active) - 1, -1, -1):
            at = begins[:active[k]] + k
            now = state[:active[k]]
            labels[at] = now
            state[:active[k]] = np.where(switch[at, now], source[at], now)
        return labels


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """A model of the languages in column ``lang``, from all labelled documents.

    Its size depends on the number of languages alone: ``BUCKETS`` scores each.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    counts = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return Model([tuple(r) for r in counts.collect()])


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans`` (first word, number of words, language).

    ``lang_pred`` is the language of most words with a letter and ``score`` their
    share of these words.  A NULL text or one without a letter is ``und`` with
    score 0 and no spans.  Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, spans: array<struct<first_word: int, n_words: int, lang: string>>>")
    def labelled(texts: pa.Array) -> pa.Array:
        own, values, out = shared.value, texts.to_pylist(), []
        labels, scripts, ends = own.label(values)
        for text, a, b in zip(values, np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
            part, lettered = labels[a:b], scripts[a:b] > 0
            if not own.langs or a == b or not any(map(str.isalpha, text)):
                out.append({"lang_pred": UNKNOWN, "score": 0.0, "spans": []})
                continue
            votes = np.bincount(part[lettered] if lettered.any() else part, minlength=len(own.langs))
            cuts = np.flatnonzero(np.diff(part)) + 1
            firsts = [0, *cuts.tolist()]
            spans = [{"first_word": i, "n_words": j - i, "lang": own.langs[part[i]]} for i, j in zip(firsts, [*firsts[1:], b - a], strict=True)]
            out.append({"lang_pred": own.langs[votes.argmax()], "score": float(votes.max() / votes.sum()), "spans": spans})
        span = pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())])
        return pa.array(out, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return (docs.withColumn("__found", labelled(text))
            .withColumns({c: F.col("__found")[c] for c in ("lang_pred", "score", "spans")}).drop("__found"))
