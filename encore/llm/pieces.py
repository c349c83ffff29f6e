"""SentencePiece encoding and decoding of whole texts.

No piece of the vocabulary goes on behind the mark of a blank, so a text is cut
before each run of blanks and every marked word is segmented by itself.  For each
part of the texts a table of its distinct marked words is made, each of them is
segmented once, and the ids are put back in the places of the words.  Words that
come again in later parts are taken from the worker's table.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from encore.llm.bpe import in_parts, list_array

MODEL = "piece_bpe_32k.model"
_MARK = "▁"
_MARKED_WORDS = re.compile(" +[^ ]*")
_CHARS_AT_ONCE = 1 << 20
_LISTS_AT_ONCE = 64
_KEPT_WORDS = 200_000
_LONG = 64


class Segments(dict):
    """The ids of marked words, as bytes of int32, and the model that finds them."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        if any(re.search(f"[^{_MARK}]{_MARK}", self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())):
            raise ValueError("the model has pieces that cross a blank: its words cannot be segmented by themselves")
        self.lone_mark = array("i", [self.model.piece_to_id(_MARK)]).tobytes()

    def segment(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word; a word begins with the blanks before it."""
        table = {word: self[word] for word in words & self.keys()}
        new = [word for word in words if word not in table]
        # The model puts one mark before whatever it gets, in place of the first blank.
        found = self.model.encode([word[1:] for word in new], num_threads=1) if new else []
        fresh = {word: array("i", ids).tobytes() if len(word) > 1 else self.lone_mark for word, ids in zip(new, found, strict=True)}
        if len(self) + len(fresh) > _KEPT_WORDS:
            self.clear()
        self.update((word, ids) for word, ids in fresh.items() if len(word) < _LONG)
        return table | fresh


@lru_cache(2)
def segments_of(model: bytes) -> Segments:
    """The table of a model, one in each process."""
    return Segments(model)


def encode_batch(texts: list[str | None], segments: Segments) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, begin and end marks included, and where each text's ids end."""
    words = [_MARKED_WORDS.findall(" " + text.replace(_MARK, " ")) if text else [] for text in texts]
    table = segments.segment(set(chain.from_iterable(words)))
    begin, end = (array("i", [i]).tobytes() for i in (segments.model.bos_id(), segments.model.eos_id()))
    encoded = [b"".join([begin, *map(table.__getitem__, of_text), end]) for of_text in words]
    return np.frombuffer(b"".join(encoded), np.int32), np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))) // 4


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A model file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the pieces of each text between the begin and the end id.

    NULL and empty texts have only these two.  Text that looks like a control
    symbol is ordinary text.  An input column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file, about half a megabyte
    read = docs.drop("ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, text, _CHARS_AT_ONCE):
            texts = part.column(part.schema.get_field_index(text)).to_pylist()
            ids = list_array(*encode_batch(texts, segments_of(shared.value)))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])

    return read.mapInArrow(encoded, StructType([*read.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decode(ids: Column, model: bytes, spark) -> Column:
    """The text that each list of ids stands for."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        decoded = segments_of(shared.value).model.decode
        parts = (lists[at:at + _LISTS_AT_ONCE].to_pylist() for at in range(0, len(lists), _LISTS_AT_ONCE))
        return pa.array([decoded(ids or []) for part in parts for ids in part], pa.string())

    return texts(ids)
