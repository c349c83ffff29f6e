"""Group near-duplicate documents by the distance of their SimHash fingerprints.

Documents with the same fingerprint are first counted as one.  Fingerprints
within a few bits of each other are then found by multi-index hashing: each is
cut into segments, so many that two close ones differ by at most one bit in some
segment.  All values within one bit of a segment are looked up among the same
segments of the others, and the matches' whole distance is checked.  Groups are
the connected components of these links.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import join_counted, settled
from encore.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_COUNTED_AT_ONCE = 1 << 15


def _majority(hashes: list[int]) -> int:
    """The 64 bits that more than half of the hashes have set, as a signed number."""
    counts = np.zeros(64, np.int64)
    values = np.array(hashes, np.uint64)
    for at in range(0, len(values), _COUNTED_AT_ONCE):
        part = values[at:at + _COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(values), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; A-Z count as lower case.

    Words are separated by blanks and the control characters 9 to 13.  A text
    with fewer words than a shingle has one shingle of them all; a text without
    words, or NULL, has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # on bytes, both keep to ASCII
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, hashed = [0, *ends], xxhash.xxh64_intdigest
    last = max(len(words) - shingle_words, 0)
    reach = min(shingle_words, len(words)) - 1
    return _majority([hashed(joined[a:b - 1], _SEED) for a, b in zip(starts[:last + 1], ends[reach:], strict=True)])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text, as a long."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py(), shingle_words) for t in texts), pa.int64())

    return of_texts(text)


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column ``print`` that differ by 1 to ``max_distance`` bits.

    With ``max_distance // 2 + 1`` segments, two such fingerprints differ by at
    most one bit in one of them.  Of the two, the one that has this bit set
    finds the other by clearing it, so only set bits are tried.
    """
    segments = max_distance // 2 + 1
    width = -(-64 // segments)
    cut = [F.shiftrightunsigned("print", k * width).bitwiseAND((1 << width) - 1 if width < 64 else -1) for k in range(segments)]
    index = prints.select("print", F.posexplode(F.array(*cut)).alias("segment", "value"))
    one_bit = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(width)])
    ball = F.filter(F.transform(one_bit, lambda m: F.when(
        F.col("value").bitwiseAND(m) != 0, F.col("value").bitwiseXOR(m)).otherwise(F.lit(None))), lambda v: v.isNotNull())
    probes = index.select(F.col("print").alias("a"), "segment", F.explode(F.concat(F.array("value"), ball)).alias("value"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (probes.join(index.withColumnRenamed("print", "b"), ["segment", "value"])
            .where(distance.between(1, max_distance)).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` bits, the document's own included.  Texts without words
    share the fingerprint zero and are linked like any others.  Every input row
    gives one row; rows without an id belong to the group of their fingerprint.
    """
    printed = settled(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("print")))
    classes = settled(printed.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    pairs = close_pairs(classes.select("print"), max_distance)
    both = pairs.select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
        F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("x")).select("x.a", "x.b")
    labels = connected_components(both, "a", "b").withColumnRenamed("a", "print")
    groups = classes.join(labels, "print")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "component").select("print", "smallest")
    of_print = settled(classes.join(linked, "print", "left").select("print", "n", F.coalesce("smallest", "first").alias("component_id")))
    return join_counted(printed, of_print, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` but for those that ``groups`` places with a document of a smaller id."""
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(copies, F.col(doc_id) == F.col("__copy"), "left_anti")


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies: that of the smallest id, rows without an id last.

    Rows are told apart by number, so repeated and NULL ids are no exception.
    """
    key = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"))
    numbered = settled(docs.withColumn("__key", key))  # so that the numbers stay the same in both later reads
    copies = (near_duplicates(numbered, "__key", text).where(F.col("doc_id.row") != F.col("component_id.row"))
              .select(F.col("doc_id.row").alias("__copy")))
    return numbered.join(copies, F.col("__key.row") == F.col("__copy"), "left_anti").drop("__key")
