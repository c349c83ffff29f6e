"""Rank all documents for each of a set of search texts, exactly.

A document is a sparse vector of what each term of the searches that it has is
worth in it.  A search is a vector of ones at its terms, and a score is the inner
product of both.  Each task arranges its documents in ball trees: a node has the
centroid of its documents and the radius around it.  No document in it can score
more than the centroid does, plus the radius times the length of the search, so
nodes are visited from the highest such bound down and left out once the bound is
below the scores already found.  Documents of the leaves that remain are scored
in whole numbers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import settled

BEST = 50
#: Documents of one tree, and of one leaf.
TREE_DOCS, LEAF_DOCS = 4096, 32
#: Searches are made in blocks of about so many characters; each block reads the documents again.
BLOCK_CHARS = 1 << 18
#: ASCII characters that are neither letters nor digits separate terms.
_SEPARATORS = bytes(0x20 if c < 0x80 and not chr(c).isalnum() else c for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: its runs of ASCII letters, digits and all other characters from U+0080 on; A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_SEPARATORS).lower().split(b" ")


class Searches:
    """A block of search texts as sparse vectors over the terms that they have."""

    def __init__(self, texts: list[str | None]) -> None:
        found = [sorted(set(terms(t)) - {b""}) for t in texts]
        self.term_ids = {term: i for i, term in enumerate(sorted(set().union(*found)))}
        self.terms = [np.array([self.term_ids[t] for t in one], np.int64) for one in found]

    def weights(self, n_docs: int, holding: dict[int, int]) -> np.ndarray:
        """What each term is worth, from how many of the documents hold it."""
        return np.array([floor(1000 * log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.term_ids))], np.int64)

    def masks(self) -> np.ndarray:
        """One row for each search, with its terms marked."""
        marked = np.zeros((len(self.terms), len(self.term_ids)), bool)
        for row, ids in zip(marked, self.terms, strict=True):
            row[ids] = True
        return marked


class BallTree:
    """Documents as sparse vectors, halved again and again into balls."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int) -> None:
        self.starts, self.columns, self.values, self.width = starts, columns, values, width
        self.squares = np.add.reduceat(values.astype(float) ** 2, starts[:-1])
        self.centroids, self.radii, self.children, self.docs = [], [], [], []
        self._grow(np.arange(len(starts) - 1))

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the documents' entries, one after the other, and where each document's begin."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - begins, sizes) + np.arange(sizes.sum()), begins

    def _grow(self, docs: np.ndarray) -> int:
        """Add the node of these documents and those below it; returns its number."""
        at, begins = self.entries(docs)
        columns, values = self.columns[at], self.values[at].astype(float)
        product = lambda vector: np.add.reduceat(values * vector[columns], begins)
        centroid = np.bincount(columns, values, self.width) / len(docs)
        distance = np.sqrt(np.maximum(self.squares[docs] - 2 * product(centroid) + centroid @ centroid, 0))
        node = len(self.radii)
        self.centroids.append(centroid)
        # Rounding in the squares can hide up to the root of their last digits.
        self.radii.append(distance.max() + 1e-6 * np.sqrt(self.squares[docs].max()))
        self.children.append(None)
        self.docs.append(docs)
        if len(docs) > LEAF_DOCS:
            # Each document goes to the nearer of two that lie far apart; equal ones and a few far ones are halved.
            pole = self._vector(docs[distance.argmax()])
            other = self._vector(docs[(self.squares[docs] - 2 * product(pole)).argmax()])
            towards = product(other - pole)
            order, cut = np.argsort(towards, kind="stable"), np.count_nonzero(2 * towards < other @ other - pole @ pole)
            if min(cut, len(docs) - cut) < len(docs) // 16 or not 0 < cut < len(docs):
                cut = len(docs) // 2
            self.children[node] = self._grow(docs[order[:cut]]), self._grow(docs[order[cut:]])
        return node

    def _vector(self, doc: int) -> np.ndarray:
        at = slice(self.starts[doc], self.starts[doc + 1])
        return np.bincount(self.columns[at], self.values[at], self.width)

    def search(self, searches: np.ndarray, best: list[list[tuple[int, int]]], doc_ids: np.ndarray, most: int) -> None:
        """Take the documents into each search's ``best``, a heap of (score, -doc_id), that are among its first ``most``."""
        lengths = np.sqrt(searches.sum(axis=1))
        bounds = np.array(self.centroids) @ searches.T.astype(float) + np.outer(self.radii, lengths)
        bounds = bounds * (1 + 1e-9) + 1  # never below the true bound
        for search, of_search, found in zip(searches, bounds.T.tolist(), best, strict=True):
            nodes = [(-of_search[0], 0)]
            while nodes:
                bound, node = heapq.heappop(nodes)
                if len(found) == most and -bound < found[0][0]:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(nodes, (-min(of_search[child], -bound), child))
                else:
                    self._score(search, self.docs[node], doc_ids, found, most)

    def _score(self, search: np.ndarray, docs: np.ndarray, doc_ids: np.ndarray, found: list[tuple[int, int]], most: int) -> None:
        at, begins = self.entries(docs)
        scores = np.add.reduceat(self.values[at] * search[self.columns[at]], begins)
        least = found[0][0] if len(found) == most else 1
        for k in np.flatnonzero(scores >= least).tolist():
            entry = int(scores[k]), -int(doc_ids[docs[k]])
            if len(found) < most:
                heapq.heappush(found, entry)
            elif entry > found[0]:
                heapq.heapreplace(found, entry)


def _term_counts(docs: DataFrame, searches: Searches, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n, terms, counts): how many terms each document has, and those of the searches among them."""
    shared = docs.sparkSession.sparkContext.broadcast(searches.term_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value
        for batch in batches:
            sizes, found = [], []
            for one in batch.column(1).to_pylist():
                every = Counter(terms(one))
                del every[b""]
                sizes.append(every.total())
                found.append([(ids[term], every[term]) for term in every.keys() & ids.keys()])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array([[t for t, _ in one] for one in found], pa.list_(pa.int32())),
                pa.array([[n for _, n in one] for one in found], pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select(doc_id, text).mapInArrow(read, "doc_id long, n long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, items: list[tuple], doc_id: str, text: str, most: int) -> DataFrame:
    """(row, doc_id, score): for each (row, text), the best of each task's documents."""
    searches = Searches([item_text for _, item_text in items])
    counted = settled(_term_counts(docs, searches, doc_id, text))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row a term
    rows = [row for row, _ in items]
    shared = docs.sparkSession.sparkContext.broadcast((rows, searches.masks(), searches.weights(n_docs, dict(map(tuple, holding)))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, masks, weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in rows]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(at, TREE_DOCS)
                ids, sizes, term_lists, count_lists = part.columns
                counts = count_lists.flatten().to_numpy()
                lengths = np.diff(term_lists.offsets.to_numpy())
                share = 50 + 50 * sizes.to_numpy() * n_docs // n_terms
                columns = term_lists.flatten().to_numpy().astype(np.int64)
                values = weights[columns] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(share, lengths)))
                tree = BallTree(np.append(0, np.cumsum(lengths)), columns, values, len(weights))
                tree.search(masks, best, ids.to_numpy(), most)
        found = [(row, -doc, score) for row, of_row in zip(rows, best, strict=True) for score, doc in of_row]
        yield pa.RecordBatch.from_pydict({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(("row", "doc_id", "score"))})

    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(find, "row long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", most: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``most`` documents of the highest score above 0.

    Equal scores are ranked by the smaller id.  Items with no term that any
    document has give no row; repeated items are ranked each by itself.
    Documents without an id cannot be named in a result but count in the
    weights; repeated ids are documents of their own.
    """
    numbered = settled(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"), F.monotonically_increasing_id().alias("row")))
    size = numbered.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):  # each holds a bounded part of the items
        part = numbered.where((F.pmod(F.xxhash64("row"), F.lit(blocks)) == block) & F.col("text").isNotNull()).select("row", "text").collect()
        of_block = _search_block(docs, list(map(tuple, part)), doc_id, text, most)
        found = of_block if found is None else found.unionByName(of_block)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(numbered.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")
