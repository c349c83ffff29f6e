"""From raw documents to training tokens, in stages that are each written and read again.

A stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; the
last one returns their tokens.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from encore.llm import bpe, decontamination, lines, quality, simhash
from encore.llm.common import settled
from encore.session import checkpoint_dir
from encore.sources import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their source."""
    measured = settled(quality.measure(docs))  # read twice, and costlier to measure than to write
    return quality.judge(measured).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that others repeat; ``n_chars`` follows the text."""
    return lines.drop_repeated_lines(docs).selectExpr(
        *["CAST(char_length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_passages(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document and where they begin in its text."""
    return bpe.encode(docs.select("doc_id", "text"), bpe.read_ranks()).select("doc_id", "ids", "offsets")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is kept as Parquet in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
