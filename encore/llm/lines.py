"""Drop lines that many documents repeat, such as menus, notices and footers.

Lines are told apart by their digests, which are written once.  Two Bloom filters
are filled from them: one with lines seen once, one with lines seen again.  Filters
of different tasks merge bit by bit, since a bit that two tasks have set marks lines
that both may hold.  Only lines in the second filter can be repeats, so only they are
shuffled, for an exact count of the documents that hold them.

The filters grow with the number of lines up to a size that every task can hold, for
about 45 million lines.  Fuller ones let more lines through to the count, at 24 bytes
a line, but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from encore.llm.common import BLANKS, MAX_BROADCAST_BYTES, join_counted, lower_ascii, settled

MIN_CHARS = 20
MIN_DOCS = 3

_BITS_PER_LINE = 12
_PROBES = 3
_CHUNK_BYTES = 1 << 16


def line_keys(text: Column) -> Column:
    """What makes two lines equal: their text without outer blanks, with A-Z in lower case."""
    return F.transform(F.split(text, "\n"), lambda line: lower_ascii(F.btrim(line, F.lit(BLANKS))))


def filter_bytes(lines: int) -> int:
    """Size of a filter for so many lines: a power of two, of one chunk to ``MAX_BROADCAST_BYTES``."""
    wanted = 1 << (lines * _BITS_PER_LINE // 8).bit_length()
    return min(max(wanted, _CHUNK_BYTES), MAX_BROADCAST_BYTES)


def _hashes(digests: pa.Array) -> np.ndarray:
    """The first eight bytes of each digest, as a number."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::2]


def _probes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits of each hash in a filter of ``size`` bytes, one row per hash."""
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(_PROBES, dtype=np.uint64)
    return ((low[:, None] + high[:, None] * steps) % np.uint64(8 * size)).astype(np.int64)


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    probes = _probes(hashes, len(bits))
    return ((bits[probes >> 3] >> (probes & 7).astype(np.uint8)) & 1).all(axis=1)


def _put(bits: np.ndarray, hashes: np.ndarray) -> None:
    probes = _probes(hashes, len(bits)).ravel()
    np.bitwise_or.at(bits, probes >> 3, (1 << (probes & 7)).astype(np.uint8))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the chunks that came to this task from all others; keeps the second filter."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, again = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["again"], np.uint8)
            if row["chunk"] in merged:
                old_once, old_again = merged[row["chunk"]]
                once, again = old_once | once, old_again | again | (old_once & once)
            merged[row["chunk"]] = once, again
    for chunk, (_, again) in merged.items():
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "again": [again.tobytes()]})


def repeat_filter(digests: DataFrame, size: int) -> np.ndarray:
    """The filter, of ``size`` bytes, of values in several rows of ``digests``' only column, an array of digests."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The filters of one task, cut into chunks; chunks without a bit are left out."""
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            hashes, copies = np.unique(_hashes(batch.column(0).flatten()), return_counts=True)
            _put(again, hashes[(copies > 1) | _holds(once, hashes)])
            _put(once, hashes)
        once, again = once.reshape(-1, _CHUNK_BYTES), again.reshape(-1, _CHUNK_BYTES)
        for chunk in np.flatnonzero(once.any(axis=1)):
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk], pa.int32()), "once": [once[chunk].tobytes()], "again": [again[chunk].tobytes()]})

    filled = digests.mapInArrow(fill, "chunk int, once binary, again binary")
    bits = np.zeros((size // _CHUNK_BYTES, _CHUNK_BYTES), np.uint8)
    merged = filled.repartition("chunk").mapInArrow(_merge, "chunk int, again binary")
    for row in merged.toLocalIterator():  # as large as one filter, whatever the input
        bits[row["chunk"]] = np.frombuffer(row["again"], np.uint8)
    return bits.ravel()


def _suspects(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """(doc, key) of every long line that may occur in several documents; the key is its digest."""
    long_lines = F.array_distinct(F.filter(line_keys(F.col(text)), lambda k: F.char_length(k) >= min_chars))
    digests = F.transform(long_lines, lambda k: F.unhex(F.md5(k)))
    lines = settled(docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), digests.alias("keys"))
                    .where(F.size("keys") > 0))
    size = filter_bytes(lines.agg(F.sum(F.size("keys"))).first()[0] or 0)
    seen_again = docs.sparkSession.sparkContext.broadcast(repeat_filter(lines.select("keys"), size))

    @F.arrow_udf("array<binary>")
    def repeated(keys: pa.Array) -> pa.Array:
        flat = keys.flatten()
        found = _holds(seen_again.value, _hashes(flat))
        before = np.concatenate([[0], np.cumsum(found)])
        ends = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), flat.filter(pa.array(found)))

    return lines.select("doc", F.explode(repeated("keys")).alias("key"))


@F.arrow_udf(StructType().add("text", BinaryType()).add("dropped", LongType()))
def _without(texts: pa.Array, lost: pa.Array) -> pa.Array:
    """Each text without its lost lines, and how many these were; NULL where no line is lost."""
    rows = []
    for text, keys in zip(texts, lost, strict=True):
        if not keys.is_valid:
            rows.append(None)
            continue
        gone, lines = set(keys.as_py()), text.as_py().split(b"\n")
        stay = [line for line in lines if md5(line.strip().lower()).digest() not in gone]  # on bytes, both keep to ASCII
        rows.append({"text": b"\n".join(stay), "dropped": len(lines) - len(stay)})
    return pa.array(rows, pa.struct([("text", pa.binary()), ("dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents hold, but for the last of them.

    Lines are equal if their text without outer blanks is, ignoring the case of
    A-Z; shorter ones than ``min_chars`` always stay.  The document with the
    largest id keeps its copies of a repeated line.  Adds ``n_lines`` (before)
    and ``n_dropped``; columns of these names are replaced.  A NULL text has one
    line and stays NULL, a text that loses every line becomes empty, and a
    document without an id is neither counted nor changed.  Rows with the same
    id are one document.
    """
    suspects = settled(_suspects(docs, doc_id, text, min_chars))
    repeated = settled(suspects.groupBy("key").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                       .where(F.col("n") >= min_docs))
    losses = (join_counted(suspects, repeated, "key").where(F.col("doc") != F.col("keeper"))
              .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("key").alias("__lost")))
    losing = F.when(F.col("__lost").isNotNull(), F.col(text).cast("binary"))  # other texts stay where they are
    return (docs.join(losses, F.col(doc_id) == F.col("__doc"), "left")
            .withColumn("__left", _without(losing, F.col("__lost")))
            .withColumns({
                "n_lines": F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).cast("long"),
                "n_dropped": F.coalesce(F.col("__left.dropped"), F.lit(0).cast("long")),
                text: F.coalesce(F.col("__left.text").cast("string"), F.col(text))})
            .drop("__doc", "__lost", "__left"))
