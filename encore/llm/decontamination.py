"""Find passages of benchmark items inside documents, edited copies included.

Every run of three words of an item is a seed: a copy that scores enough keeps
three words in a row somewhere.  The corpus is first searched for how many
documents hold each seed.  Where a document has seeds of an item, the item is
aligned with the words around them (Smith-Waterman), from the rarest seed on,
which scores copies with changed, added and missing words.  Common phrases start
few alignments: places around rarer seeds are done by then, and words that have
too little in common with the item to reach the least score are passed over.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from encore.llm.common import settled

SEED_WORDS = 3
#: Least score of an alignment, as a share of the item's words, and in words.
MIN_SIMILARITY = 0.5
MIN_SCORE = 5
#: A score that is enough for items of any length: so many words that agree are no chance.
PASSAGE_WORDS = 30
#: Text of benchmark items that is sent to the executors at once; more takes further passes.
BLOCK_CHARS = 4 << 20

_TERMS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_MIX = np.int64(0x2545F4914F6CDD1D)


def terms(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_TERMS).split()


def _runs(ids: np.ndarray) -> np.ndarray:
    """A key for each run of ``SEED_WORDS`` word numbers."""
    n = len(ids) - SEED_WORDS + 1
    keys = np.zeros(max(n, 0), np.int64)
    for k in range(SEED_WORDS if n > 0 else 0):
        keys = (keys ^ ids[k:k + n]) * _MIX
        keys ^= keys >> 29
    return keys


class Items:
    """The benchmark items of one block, with their words numbered from 1."""

    def __init__(self, rows: list[tuple[object, str]]) -> None:
        self.names = [name for name, _ in rows]
        self.numbers: dict[bytes, int] = {}
        self.words = [np.array([self.numbers.setdefault(t, len(self.numbers) + 1) for t in terms(text)], np.int64) for _, text in rows]
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, words in enumerate(self.words):
            for k, key in enumerate(_runs(words).tolist()):
                self.seeds[key].append((item, k))
        self.keys = np.array(sorted(self.seeds), np.int64)
        self.holding: dict[int, int] = {}  # how many documents have each seed

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of all texts (0: not in the benchmark), where texts end, and hits: place and key."""
        number, ids, ends = self.numbers.get, [], []
        for text in texts:
            ids.extend([number(t, 0) for t in terms(text)])
            ids.append(0)  # no run goes from one text into the next
            ends.append(len(ids))
        ids = np.array(ids, np.int64)
        unknown = np.append(0, np.cumsum(ids == 0))
        places = np.flatnonzero(unknown[SEED_WORDS:] == unknown[:-SEED_WORDS]) if len(ids) >= SEED_WORDS else np.zeros(0, np.int64)
        keys = _runs(ids)[places]
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        found = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        return ids, np.array(ends, np.int64), places[found], keys[found]


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score (1 for a match, -1 for a change, gap or extra word) and where it ends."""
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    slope = np.arange(len(words) + 1)
    for word in item:
        stepped = np.maximum(row - 1, 0)
        stepped[1:] = np.maximum(stepped[1:], row[:-1] + np.where(words == word, 1, -1))
        row = np.maximum.accumulate(stepped + slope) - slope
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


def _passages(items: Items, ids: np.ndarray, start: int, hits: list[tuple[int, int]],
              min_similarity: float, passage_words: int) -> Iterator[tuple[int, int, int, int]]:
    """(item, score, first word, words) of the best passage of each item that a text's seeds point to, if it scores enough."""
    begins = defaultdict(dict)  # where a copy of the item would begin, from the rarest seed on
    for place, key in sorted(hits, key=lambda hit: items.holding.get(hit[1], 0)):
        for item, k in items.seeds[key]:
            begins[item].setdefault(place - k)
    for item, places in begins.items():
        words, best = items.words[item], (0, 0, 0)
        least = max(min(min_similarity * len(words), passage_words), MIN_SCORE)
        slack, covered = len(words) // 4 + 2, set()
        for at in places:
            if at // slack in covered or best[0] == len(words):
                continue  # within words that were compared, or found whole
            covered.add(at // slack)
            low, high = max(at - 2 * slack, start), at + len(words) + 3 * slack
            if at >= start and np.array_equal(ids[at:at + len(words)], words):
                best = len(words), at - start, len(words)
                continue
            near = set(ids[low:high].tolist())
            if sum(map(near.__contains__, words.tolist())) < max(least, best[0] + 1):
                continue  # no alignment scores more than the item's words that are there
            score, end = align(words, ids[low:high])
            if score > best[0]:
                length = align(words[::-1], ids[low:low + end][::-1])[1]
                best = score, low + end - length - start, length
        if best[0] >= least:
            yield item, *best


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", min_similarity: float = MIN_SIMILARITY,
                  passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words), one row per document and item it holds.

    ``similarity`` is the alignment's score over the item's number of words, so
    1.0 is a whole copy; case and ASCII punctuation don't count.  A passage is
    reported from ``min_similarity`` on, and also below it when its score reaches
    ``passage_words``, so a long part of a long item is found.  ``first_word``
    and ``n_words`` say which words of the document agree.  Items of fewer than
    five words can't be told from chance and find nothing.  NULL texts hold
    nothing; repeated documents and items give repeated rows.
    """
    rows = benchmark.where(F.col(item_text).isNotNull()).select(item_id, item_text)
    chars = rows.agg(F.sum(F.char_length(item_text))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    read = docs.select(doc_id, text)
    schema = StructType([
        StructField("doc_id", docs.schema[doc_id].dataType), StructField("item_id", benchmark.schema[item_id].dataType),
        StructField("similarity", DoubleType()), StructField("first_word", IntegerType()), StructField("n_words", IntegerType())])
    found = []
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
        items = Items([tuple(r) for r in part.collect()])  # a block of bounded size
        items.holding = _documents_with_seeds(read, items)
        found.append(_search(read, items, schema, min_similarity, passage_words))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionAll(more)
    return whole


def _documents_with_seeds(docs: DataFrame, items: Items) -> dict[int, int]:
    """How many documents hold each seed; bounded by the seeds of one block."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            _, ends, places, keys = shared.value.read(batch.column(1).to_pylist())
            counts.update(key for _, key in set(zip(np.searchsorted(ends, places, "right").tolist(), keys.tolist(), strict=True)))
        yield pa.RecordBatch.from_pydict({"key": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    return dict(map(tuple, docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect()))


def _search(docs: DataFrame, items: Items, schema: StructType, min_similarity: float, passage_words: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(items)
    fields = to_arrow_schema(schema)
    names, kinds = fields.names, fields.types

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            ids, ends, places, keys = block.read(batch.column(1).to_pylist())
            hits = defaultdict(list)
            for doc, place, key in zip(np.searchsorted(ends, places, "right").tolist(), places.tolist(), keys.tolist(), strict=True):
                hits[doc].append((place, key))
            out = []
            for doc, own in hits.items():
                start = int(ends[doc - 1]) if doc else 0
                for item, score, first, length in _passages(block, ids[:ends[doc] - 1], start, own, min_similarity, passage_words):
                    out.append((doc, block.names[item], score / len(block.words[item]), first, length))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([row[0] for row in out], pa.int64())),
                 *(pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds[1:], 1))], names=names)

    return docs.mapInArrow(search, schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` but for those that hold a passage of the benchmark."""
    # Rows are told apart by number, as ids may be NULL or repeated, and settled so that the numbers stay the same.
    numbered = settled(docs.withColumn("__row", F.monotonically_increasing_id()))
    leaks = settled(find_passages(numbered, benchmark, "__row", text).select(F.col("doc_id").alias("__leak")).distinct())
    return numbered.join(leaks, F.col("__row") == F.col("__leak"), "left_anti").drop("__row")
