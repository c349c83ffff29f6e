"""Code length of texts by prediction by partial matching (PPM).

A trie of byte contexts, up to five bytes long, is counted over the whole training
corpus.  A byte is coded in the longest context that the trie has; if it was never
seen there, an escape is coded and the next shorter context tried, in which the
bytes that the longer one had offered are excluded.  An escape has half the weight
of each different byte's first sight.  Since excluded bytes depend on the longer
context alone, all of these costs are computed once for the trie, and texts are
scored by looking them up.

A trie of bounded size is sent to the executors.  A larger one stays a table: costs
are computed part by part for the byte runs that the texts have, the frequent ones
are sent and the others joined, so scores are the same whatever the trie's size.

A text is coded as its words with single blanks between them and an end mark, with
A-Z in lower case, so code lengths compare with those of models of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import least_count, settled

DEPTH = 5
#: Most entries of a trie, and most costs, that are sent to the executors, 12 bytes or more each.
MAX_NODES = 3_000_000
_SLOTS_LOG2 = 20
#: Characters worked on at once; their arrays take tens of times as many bytes.
_SEGMENT = 1 << 20
_END = b"\n"


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def coded(text: str | None) -> bytes:
    """What is coded for a text, after the context that it begins in."""
    return _END * DEPTH + b" ".join((text or "").encode("utf-8", "replace").lower().split()) + _END


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to code with the ``DEPTH`` bytes before it, as a number; and where each text's end."""
    parts = [coded(t) for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    codes = np.zeros(len(data), np.uint64)
    for back in range(DEPTH, -1, -1):
        codes[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    ends = np.cumsum([len(p) for p in parts])
    real = np.ones(len(data), bool)
    begins = np.append(0, ends[:-1])
    for k in range(DEPTH):
        real[begins + k] = False
    return codes[real], ends - DEPTH * np.arange(1, len(parts) + 1)


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in groups of a bounded size, or alone."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "") + DEPTH
        if size > _SEGMENT:
            yield group
            group, size = [], 0
    if group:
        yield group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _groups(batch.column(0).to_pylist()):
            codes, times = np.unique(grams(group)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": pa.array(codes.view(np.int64), pa.int64()), "n": pa.array(times, pa.int64())})


class Contexts:
    """The counted contexts with the cost of every step, for orders 0 (no context) to ``DEPTH``."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``levels[k]``: sorted numbers of k context bytes and a symbol, and their counts."""
        levels = [(codes, counts - 0.5) for codes, counts in levels]  # half of a first sight goes to the escape
        self.levels = [(codes, np.log(weights)) for codes, weights in levels]
        self.nodes = []
        for k, (codes, counts) in enumerate(levels):
            contexts, first = np.unique(codes >> np.uint64(8), return_index=True)
            kinds = np.diff(np.append(first, len(codes))) / 2
            seen = np.add.reduceat(counts, first).astype(float) if len(first) else np.zeros(0)
            node = {"contexts": contexts, "first": first, "kinds": kinds, "seen": seen}
            node["total"], node["escape"] = _steps(seen, kinds)
            if k:  # the same for the shorter context, without the bytes that this one has
                shorter, below = self.nodes[k - 1], levels[k - 1]
                parent, _ = _find(shorter["contexts"], contexts & _mask(k - 1))
                at, _ = _find(below[0], codes & _mask(k))
                excluded = np.add.reduceat(below[1][at], first).astype(float) if len(first) else np.zeros(0)
                node["total_below"], node["escape_below"] = _steps(
                    shorter["seen"][parent] - excluded, shorter["kinds"][parent] - kinds)
            self.nodes.append(node)
        # Only the costs are needed from here on.
        self.nodes = [{c: v if c == "contexts" else v.astype(np.float32) for c, v in node.items() if c not in ("first", "kinds", "seen")}
                      for node in self.nodes]
        self.levels = [(codes, costs.astype(np.float32)) for codes, costs in self.levels]
        self.new_byte = -np.log(max(256 - len(levels[0][0]), 1))

    def _walk(self, codes: np.ndarray) -> np.ndarray:
        """The natural logarithm of each last byte's probability after the bytes before it."""
        cost, open_, longer = np.zeros(len(codes)), np.arange(len(codes)), np.full(len(codes), -1)
        for k in range(DEPTH, -1, -1):
            own = codes[open_]
            node, exists = _find(self.nodes[k]["contexts"], (own >> np.uint64(8)) & _mask(k))
            at, seen = _find(self.levels[k][0], own & _mask(k + 1))
            first = longer < 0
            total, escape = self.nodes[k]["total"][node], self.nodes[k]["escape"][node]
            if k < DEPTH:
                above = np.where(first, 0, longer)
                total = np.where(first, total, self.nodes[k + 1]["total_below"][above]) if len(self.nodes[k + 1]["contexts"]) else total
                escape = np.where(first, escape, self.nodes[k + 1]["escape_below"][above]) if len(self.nodes[k + 1]["contexts"]) else escape
            cost[open_] += np.where(exists, np.where(seen, self.levels[k][1][at] - total, escape), 0)
            longer = np.where(exists, node, -1)
            open_, longer = open_[~seen], longer[~seen]
        cost[open_] += self.new_byte
        return cost


class Trie(Contexts):
    """A whole trie that scores texts."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        super().__init__(levels)
        codes, counts = levels[DEPTH]
        order = np.argsort(counts, kind="stable")  # frequent ones win a slot that several want
        slots = self._slots(codes[order])
        self.keys, self.costs = np.full(1 << _SLOTS_LOG2, ~np.uint64(0)), np.zeros(1 << _SLOTS_LOG2, np.float32)
        self.keys[slots], self.costs[slots] = codes[order], self._walk(codes)[order]

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The log10 probability of each text."""
        out = []
        for group in _groups(texts):
            codes, ends = grams(group)
            slots = self._slots(codes)
            costs = self.costs[slots].astype(float)
            missed = np.flatnonzero(self.keys[slots] != codes)
            rare, place = np.unique(codes[missed], return_inverse=True)
            costs[missed] = self._walk(rare)[place]
            out.append(np.add.reduceat(costs, np.append(0, ends[:-1])))
        return np.concatenate(out) / np.log(10) if out else np.zeros(0)


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in the sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, codes), max(len(table) - 1, 0))
    return at, table[at] == codes


def _steps(seen: np.ndarray, escapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of a context's whole weight and of the probability to escape from it."""
    whole = seen + escapes
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.log(whole), np.where(seen > 0, np.log(escapes / whole), 0.0)


def _levels(rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The (k, code, n) rows of each order, sorted; an order without rows has seen a single end mark."""
    orders, out = rows.column("k").to_numpy(), []
    all_codes, all_counts = rows.column("code").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    for order in range(DEPTH + 1):
        own = orders == order
        codes, counts = all_codes[own], all_counts[own]
        if not len(codes):
            codes, counts = np.array([int.from_bytes(_END * (order + 1))], np.uint64), np.array([1])
        by_code = np.argsort(codes)
        out.append((codes[by_code], counts[by_code]))
    return out


class StoredTrie:
    """A trie of any size, kept as a table of (k, code, n).

    It is cut into parts by the last two bytes of the contexts.  All longer
    contexts of a byte end in the same two, so with the few shorter contexts
    added, a part has all that the costs of its bytes depend on.
    """

    def __init__(self, levels: DataFrame, entries: int, max_nodes: int) -> None:
        self.levels, self.max_nodes = levels, max_nodes
        self.parts = -(-4 * entries // max_nodes)  # a part is far smaller than what is sent, as some have more than others

    def costs(self, grams: DataFrame) -> DataFrame:
        """(gram, n, cost) for the distinct ``grams`` (gram, n)."""
        short = self.levels.where(F.col("k") < 2).select("k", "code", "n").toArrow()  # at most 256 + 256 * 256 rows
        shared = grams.sparkSession.sparkContext.broadcast(short)

        def cost(rows: pa.Table) -> pa.Table:
            asked = rows.filter(pc.equal(rows.column("k"), -1))
            known = rows.filter(pc.not_equal(rows.column("k"), -1)).select(["k", "code", "n"])
            trie = Contexts(_levels(pa.concat_tables([shared.value.cast(known.schema), known])))
            costs = trie._walk(asked.column("code").to_numpy().view(np.uint64))
            return pa.table({"gram": asked.column("code"), "n": asked.column("n"), "cost": pa.array(costs, pa.float64())})

        rows = self.levels.where(F.col("k") >= 2).select("k", "code", "n").unionAll(grams.select(F.lit(-1).alias("k"), "gram", "n"))
        ending = F.shiftrightunsigned("code", 8).bitwiseAND(0xFFFF)
        return (rows.withColumn("part", F.pmod(F.xxhash64(ending), F.lit(self.parts)))
                .groupBy("part").applyInArrow(cost, "gram long, n long, cost double"))

    def _walk(self, codes: np.ndarray) -> np.ndarray:
        """The natural logarithm of each last byte's probability, for a few codes."""
        grams = self.levels.sparkSession.createDataFrame([(int(c), 1) for c in codes.view(np.int64)], "gram long, n long")
        cost = {r.gram: r.cost for r in self.costs(grams.distinct()).collect()}
        return np.array([cost[int(c)] for c in codes.view(np.int64)])

    def score(self, docs: DataFrame, text: str) -> DataFrame:
        """``docs`` with ``score``; every row is scored by itself."""
        costs = settled(self.costs(_count_grams(docs, text)))
        often = costs.where(F.col("n") >= least_count(costs, self.max_nodes)).select("gram", "cost").toArrow()
        codes, values = often.column("gram").to_numpy(), often.column("cost").to_numpy()
        by_code = np.argsort(codes)
        shared = docs.sparkSession.sparkContext.broadcast((codes[by_code], values[by_code]))

        @F.arrow_udf("struct<score: double, rare: array<struct<gram: long, times: long>>>")
        def read(texts: pa.Array) -> pa.Array:
            (frequent, cost), rows = shared.value, []
            for text in texts.to_pylist():
                own, times = np.unique(grams([text])[0].view(np.int64), return_counts=True)
                at, found = _find(frequent, own) if len(frequent) else (own, np.zeros(len(own), bool))
                rows.append({"score": float(cost[at[found]] @ times[found]),
                             "rare": [{"gram": g, "times": n} for g, n in zip(own[~found].tolist(), times[~found].tolist(), strict=True)]})
            return pa.array(rows, pa.struct([("score", pa.float64()), ("rare", pa.list_(pa.struct([("gram", pa.int64()), ("times", pa.int64())])))]))

        # Rows are numbered before they are settled, so their numbers stay the same in both later reads.
        scored = settled(docs.withColumns({"__read": read(text), "__row": F.monotonically_increasing_id()}))
        rare = (scored.select("__row", F.explode("__read.rare").alias("own")).select("__row", "own.gram", "own.times")
                .join(costs.select("gram", "cost"), "gram").groupBy("__row").agg(F.sum(F.col("times") * F.col("cost")).alias("__more")))
        whole = F.col("__read.score") + F.coalesce("__more", F.lit(0.0))
        return scored.join(rare, "__row", "left").withColumn("score", whole / float(np.log(10))).drop("__row", "__read", "__more")


def _count_grams(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(text).mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", max_nodes: int = MAX_NODES) -> Trie | StoredTrie:
    """The trie of all texts; an empty table gives one that has seen a single end mark."""
    counted = settled(_count_grams(docs, text))
    suffixes = F.array(*[F.struct(F.lit(k).alias("k"), F.col("gram").bitwiseAND(int(_mask(k + 1))).alias("code")) for k in range(DEPTH + 1)])
    levels = settled(counted.select(F.explode(suffixes).alias("x"), "n").groupBy("x.k", "x.code").agg(F.sum("n").alias("n")))
    entries = levels.count()
    if entries > max_nodes:
        return StoredTrie(levels, entries, max_nodes)
    # One order at a time, to hold little at once.
    return Trie([_levels(levels.where(F.col("k") == order).toArrow())[order] for order in range(DEPTH + 1)])


def score(docs: DataFrame, trie: Trie | StoredTrie, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the log10 probability of each text; NULL counts as empty.

    An input column named ``score`` is replaced.
    """
    if isinstance(trie, StoredTrie):
        return trie.score(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return docs.withColumn("score", scored(text))
