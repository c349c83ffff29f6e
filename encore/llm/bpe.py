"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a pattern matcher.  Every code point gets a
symbol from a class array, and a small automaton over these symbols says where a
piece begins.  Its transitions are functions of the state before a character, and
composing functions is associative: blocks of characters are composed side by
side for every state they might begin in, and then joined.  Each piece is merged
by the vocabulary's ranks once and then taken from a cache.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

VOCABULARY = "byte_bpe_50k.tiktoken"
_BLOCK = 256
_SEGMENT = 1 << 20
_CACHED_PIECES = 200_000
_LONG = 64
_NEVER = 1 << 30
#: The characters of white space: those of Unicode's White_Space property.
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols.  White space is told apart by what follows: LAST_* stands before other text.
LETTER, NUMBER, OTHER, LAST_BLANK, LAST_WHITE, WHITE, SHORT_SUFFIX, LONG_SUFFIX, BREAK = range(9)
# States: the piece that is open after a character.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each state and symbol: the next state, and whether a piece begins at the symbol."""
    after, begins = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    for symbol, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (WHITE, IN_WHITE)):
        after[:, symbol] = inside
        begins[inside, symbol] = False
        if symbol != WHITE:  # one blank belongs to the text that follows it
            begins[AFTER_BLANK, symbol] = False
    after[:, LAST_BLANK] = AFTER_BLANK
    # An apostrophe with a suffix such as 's or 'll is a piece, unless it continues one.
    after[:, SHORT_SUFFIX], after[:, LONG_SUFFIX] = ONE_MORE, TWO_MORE
    for state in (IN_OTHERS, AFTER_BLANK):
        after[state, [SHORT_SUFFIX, LONG_SUFFIX]] = IN_OTHERS
        begins[state, [SHORT_SUFFIX, LONG_SUFFIX]] = False
    after[ONE_MORE, :], after[TWO_MORE, :] = CLOSED, ONE_MORE
    begins[[ONE_MORE, TWO_MORE], :] = False
    after[:, BREAK], begins[:, BREAK] = CLOSED, True
    return after, begins


#: The automaton's tables, flat: the entry of a symbol and state is at 8 * symbol + state.
_AFTER, _BEGINS = (table.T.ravel().astype(kind) for table, kind in zip(_automaton(), (np.intp, bool), strict=True))


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or WHITE for each code point."""
    of = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((of.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[_WHITE] = WHITE
    return table


def _symbols(points: np.ndarray) -> np.ndarray:
    """Symbols of all but the last two code points, which are only looked at."""
    kinds = _classes()[points]
    symbols = kinds[:-2].copy()
    last = (symbols == WHITE) & (kinds[1:-1] != WHITE)
    symbols[last] = np.where(points[:-2][last] == 0x20, LAST_BLANK, LAST_WHITE)
    for at in np.flatnonzero(points[:-2] == ord("'")):
        one, two = chr(points[at + 1]), chr(points[at + 2])
        if one in "stmd":
            symbols[at] = SHORT_SUFFIX
        elif one + two in ("re", "ve", "ll"):
            symbols[at] = LONG_SUFFIX
    return symbols


def _scan(symbols: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """Where pieces begin among the symbols, and the state after the last one."""
    n = len(symbols)
    columns = np.full((-(-n // _BLOCK), _BLOCK), BREAK, np.uint8)
    columns.ravel()[:n] = symbols
    columns = 8 * columns.T.astype(np.intp)  # where a symbol's transitions begin
    reached = np.repeat(np.arange(8)[:, None], columns.shape[1], axis=1)
    for column in columns:
        reached = _AFTER.take(reached + column, mode="clip")
    entered = []
    for row in reached.T.tolist():
        entered.append(state)
        state = row[state]
    states, begins = np.array(entered), np.empty(columns.shape, bool)
    for k, column in enumerate(columns):
        states = states + column
        begins[k] = _BEGINS.take(states, mode="clip")
        states = _AFTER.take(states, mode="clip")
        if k == (n - 1) % _BLOCK:
            state = int(states[-1])
    return np.flatnonzero(begins.T.ravel()[:n]), state


def piece_starts(text: str, breaks: np.ndarray) -> np.ndarray:
    """Code point positions where pieces begin; ``breaks`` are positions of line feeds that separate texts."""
    found, state = [], CLOSED
    for at in range(0, len(text), _SEGMENT):
        part = text[at:at + _SEGMENT + 2]
        part += "\n" * (min(_SEGMENT, len(text) - at) + 2 - len(part))  # the end is like white space to what precedes it
        symbols = _symbols(np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32))
        symbols[breaks[np.searchsorted(breaks, at):np.searchsorted(breaks, at + len(symbols))] - at] = BREAK
        starts, state = _scan(symbols, state)
        found.append(starts + at)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class Vocabulary(dict):
    """Token ids of pieces as bytes of int32, merged on first use; also what decoding needs."""

    def __init__(self, ranks: bytes) -> None:
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        ids = array("i", self.merge(raw) if len(raw) < _LONG else self.merge_long(raw)).tobytes()
        if len(self) < _CACHED_PIECES and len(raw) < _LONG:
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of the lowest rank, the first of them on ties, until none can be."""
        rank = self.ranks.get
        if (whole := rank(piece)) is not None:
            return [whole]
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i:i + 2], _NEVER) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) != _NEVER:
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], _NEVER)
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i]:cuts[i + 2]], _NEVER)
        return [rank(piece[a:b]) for a, b in pairwise(cuts)]

    def merge_long(self, piece: bytes) -> list[int]:
        """``merge`` with a queue of the pairs, for pieces of any length."""
        ranks = self.ranks
        ends = list(range(1, len(piece) + 1))  # of the part that begins at each position
        before = list(range(-1, len(piece) - 1))
        queue = [(ranks[pair], i, i + 2) for i in range(len(piece) - 1) if (pair := piece[i:i + 2]) in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = ends[i]
            if not middle or middle == end or middle >= len(piece) or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle] = end, 0
            if end < len(piece):
                before[end] = i
                if (joined := piece[i:ends[end]]) in ranks:
                    heapq.heappush(queue, (ranks[joined], i, ends[end]))
            if (left := before[i]) >= 0 and (joined := piece[left:end]) in ranks:
                heapq.heappush(queue, (ranks[joined], left, end))
        out, i = [], 0
        while i < len(piece):
            out.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return out


@lru_cache(2)
def vocabulary_of(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once in a process."""
    return Vocabulary(ranks)


def encode_batch(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in a row, and where each text's ids end."""
    joined = "\n".join(texts) + "\n"
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(joined, breaks)
    ends = np.append(starts[1:], len(joined))
    inner = np.ones(len(starts), bool)
    inner[np.searchsorted(starts, breaks)] = False
    encoded = [vocabulary[joined[a:b]] for a, b in zip(starts[inner].tolist(), ends[inner].tolist(), strict=True)]
    sizes = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))) // 4
    pieces = np.searchsorted(starts[inner], breaks)
    return np.frombuffer(b"".join(encoded), np.int32), np.append(0, sizes)[pieces]


def list_array(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def in_parts(batches: Iterator[pa.RecordBatch], sizes: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows again in parts of about ``most`` characters or tokens, or single larger rows."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(sizes))
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        reached = np.cumsum(length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in pairwise(cuts) if b > a)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, pa.Array]:
    """The ids and offsets of each text; an offset is the byte of the text at which a token begins."""
    ids, ends = encode_batch([t or "" for t in texts.to_pylist()], vocabulary)
    reached = np.append(0, np.cumsum(vocabulary.lengths[ids]))
    begins = np.append(0, ends[:-1])
    return list_array(ids, ends), list_array(reached[:-1] - np.repeat(reached[begins], ends - begins), ends)


def _decode(ids: pa.Array, offsets: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each list of tokens, each token put at its offset."""
    out = []
    for tokens, places in zip(ids, offsets, strict=True):
        tokens, places = tokens.values.to_numpy(), places.values.to_numpy().astype(np.int64)
        lengths = vocabulary.lengths[tokens]
        size = int(places[-1] + lengths[-1]) if len(tokens) else 0
        out.append(vocabulary.bytes[np.repeat(vocabulary.begins[tokens] - places, lengths) + np.arange(size)].tobytes())
    return pa.array(out, pa.binary())


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the tokens of each text, and ``offsets``, the UTF-8 byte at which each begins.

    ``ranks`` is the content of a rank file with the GPT-2 split pattern.  Text
    that looks like a special token is ordinary text.  NULL and empty texts have
    no tokens.  Input columns named ``ids`` or ``offsets`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, about a megabyte
    read = docs.drop("ids", "offsets")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, text, _SEGMENT):
            ids, offsets = _encode(part.column(part.schema.get_field_index(text)), vocabulary_of(shared.value))
            yield pa.RecordBatch.from_arrays([*part.columns, ids, offsets], names=[*part.schema.names, "ids", "offsets"])

    numbers = ArrayType(IntegerType())
    return read.mapInArrow(encoded, StructType([*read.schema.fields, StructField("ids", numbers), StructField("offsets", numbers)]))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for, placed by ``offsets``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    read = encoded.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, "ids", _SEGMENT):
            ids, offsets = (part.column(part.schema.get_field_index(c)) for c in ("ids", "offsets"))
            yield pa.RecordBatch.from_arrays([*part.columns, _decode(ids, offsets, vocabulary_of(shared.value))], names=[*part.schema.names, "decoded"])

    return read.mapInArrow(decoded, StructType([*read.schema.fields, StructField("decoded", BinaryType())]))
