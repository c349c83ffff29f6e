"""Probability of texts under a model of single words, the yardstick for other models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import least_count, settled

#: Most frequent words that every executor gets; the counts of all others are joined.
FREQUENT_WORDS = 100_000
_WORDS_AT_ONCE = 400_000
_END = b"\n"  # no word has it


def tokens(text: str | None) -> list[bytes]:
    """A text's words, A-Z in lower case, and the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), _END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(tokens(text))
            if len(counts) > _WORDS_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all texts, the end mark included."""
    return docs.select(text).mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_words(docs: DataFrame, counts: DataFrame, text: str = "text", smoothing: float = 0.1) -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, train_tokens and base_score (log10, additive smoothing).

    ``counts`` is a settled result of ``count_words``.  Frequent words are scored
    where the text is read; only a document's rare words are joined with their
    counts.  Every row is scored by itself, repeated ids and NULL ids included;
    a NULL text counts as empty.  Input columns of the result's names are replaced.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = np.log10(total + smoothing * (distinct + 1))
    often = counts.where(F.col("n") >= least_count(counts, FREQUENT_WORDS))
    frequent = {bytes(r.word): float(np.log10(r.n + smoothing)) for r in often.collect()}
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    @F.arrow_udf("struct<n_tokens: long, known: long, score: double, rare: array<binary>>")
    def read(texts: pa.Array) -> pa.Array:
        get, rows = shared.value.get, []
        for text in texts.to_pylist():
            words = tokens(text)
            scores = [get(w) for w in words]
            found = [s for s in scores if s is not None]
            rows.append({"n_tokens": len(words), "known": len(found), "score": sum(found),
                         "rare": [w for w, s in zip(words, scores, strict=True) if s is None]})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("known", pa.int64()), ("score", pa.float64()), ("rare", pa.list_(pa.binary()))]))

    # Rows are numbered before they are settled, so their numbers stay the same in both later reads.
    scored = settled(docs.withColumns({"__read": read(text), "__row": F.monotonically_increasing_id()}).drop(text))
    rare = (scored.select("__row", F.explode("__read.rare").alias("word")).join(counts, "word")
            .groupBy("__row").agg(F.count(F.lit(1)).alias("__more"), F.sum(F.log10(F.col("n") + smoothing) - np.log10(smoothing)).alias("__gain")))
    unseen = float(np.log10(smoothing))
    own = F.col("__read")
    return scored.join(rare, "__row", "left").withColumns({
        "n_tokens": own["n_tokens"],
        "n_known": own["known"] + F.coalesce("__more", F.lit(0)),
        "train_tokens": F.lit(int(total)).cast("long"),
        "base_score": own["score"] + F.size(own["rare"]) * unseen + F.coalesce("__gain", F.lit(0.0)) - own["n_tokens"] * float(scale),
    }).drop("__row", "__read", "__more", "__gain")
