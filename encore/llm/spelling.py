"""Group spelling variants: words one edit apart, the rarer following the more frequent.

Near words are found by asymmetric chunks.  One edit touches only one half of a
word, so the other half, a chunk, stands unchanged in the variant, at its place
or shifted by one.  The edited half is cut again, as many words share a half: one
of its two quarters is unchanged as well.  The shorter word of a pair gives its
chunks, the longer one the grams at all places that these can reach.  What meets
is verified by its edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import settled

MIN_LENGTH, MIN_COUNT = 5, 3
#: A word follows a near one that is this many times as frequent.
MIN_RATIO = 2
#: One in so many words of the texts loses a letter, which gives the variants a known share of slips.
SLIPS = 97
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_UPPER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}
_WORDS_AT_ONCE = 400_000


def words_of(doc_id: int | None, text: str | None, slips: int = SLIPS) -> Counter[str]:
    """The words of a text with their counts, A-Z in lower case.

    A word whose CRC-32 with the document's id is a multiple of ``slips`` loses
    one letter, the same one wherever it stands in the document.
    """
    counts: Counter[str] = Counter()
    prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in Counter(_WORD.findall((text or "").translate(_UPPER))).items():
        code = zlib.crc32(word.encode(), prefix)
        if code % slips == 0:
            at = code % len(word)
            word = word[:at] + word[at + 1:]
        counts[word] += n
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts.update({word: n for word, n in words_of(doc_id, text).items() if len(word) >= MIN_LENGTH})
            if len(counts) > _WORDS_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n): words of ``MIN_LENGTH`` letters or more that occur ``MIN_COUNT`` times in all texts.

    NULL and empty texts have none; every row counts, repeated ids included.
    """
    counts = docs.select(doc_id, text).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def _without_quarters(length: Column, longer: int) -> Column:
    """For each quarter of a word of ``length``: the rest of ``word``, which is ``longer`` by a letter there or not, as a hash."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    rest = lambda a, b: F.xxhash64(F.substring("word", F.lit(1), a), F.substring("word", b + longer + 1, F.char_length("word")), length)
    return F.array(*[F.struct(F.lit(k).alias("quarter"), rest(cuts[k], cuts[k + 1]).alias("rest")) for k in range(4)])


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs (a, b) of words that differ by exactly one inserted, deleted or replaced letter, with their counts; each pair once."""
    size = F.char_length("word").cast("int")
    chunks = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(_without_quarters(size, 0)))
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("b_n"),
                          F.inline(F.concat(_without_quarters(size, 0), _without_quarters(size - 1, 1))))
    # Of two words of one length either could give the chunks; it is the one that comes first.
    ordered = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams, ["quarter", "rest"]).where(ordered & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n").distinct()  # a doubled letter can be inserted in two quarters


def group_variants(counts: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every counted word.

    ``form`` is the most frequent near word, the first by code points on ties,
    if it is ``MIN_RATIO`` times as frequent as the word; ``root`` is where
    following the forms ends, the word itself without one.  A word has NULL
    forms if no near word is frequent enough.
    """
    counts = settled(counts)
    pairs = near_words(counts)
    both = (pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
            .unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    often = -F.col("best.col1") >= MIN_RATIO * F.col("n")
    words = settled(counts.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.col1")).alias("form_n")))
    return words.join(_roots(words), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(words: DataFrame) -> DataFrame:
    """(word, root) of the words with a form.

    Each step doubles the way that is followed.  A form is at least twice as
    frequent as its word, so a way has at most log2 of the largest count steps.
    """
    largest = words.agg(F.max("n")).first()[0] or 1
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(int(log2(log2(largest) + 1)) + 1):
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots
