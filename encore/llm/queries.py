"""Each operator applied to a whole table of a data folder, with its production settings.

Every function takes ``(spark, data_dir)`` and returns one row per document or
page, or per match where it says so.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.llm import (bpe, decontamination, language, lines, pieces, ppm, privacy, quality, search, simhash, spelling,
                        urls, warc, words)
from encore.llm.common import settled
from encore.session import checkpoint_dir
from encore.sources import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with limits set by its source's failure rate."""
    docs = read_table(spark, data_dir, "documents")
    measured = settled(quality.measure(docs.select("doc_id", "source", "text")).drop("text"))
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_rate")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeats, and the digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    back = bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


@F.arrow_udf(StringType())
def _sha256_of_ids(ids: pa.Array) -> pa.Array:
    """The digest of each list of ids as little-endian 32-bit numbers."""
    return pa.array([sha256(one.values.to_numpy().astype("<u4").tobytes()).hexdigest() for one in ids], pa.string())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of every document's ids and of the text that they decode to."""
    model = pieces.read_model()
    encoded = pieces.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model, spark), 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with its more frequent spelling, and where following these leads."""
    counts = spelling.count_words(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return spelling.group_variants(counts)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return search.best_documents(docs, items).select("item_id", "rank", "doc_id", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with how alike they are and where."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, listed rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def _part(parts: int) -> Column:
    """One of ``parts`` lasting random parts of the documents, by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four parts of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_part(4) == 2).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, and its text without them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = privacy.find_personal_data(docs)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, privacy.KINDS[:4]),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), privacy.sanitised(F.col("text"), F.col("spans")).alias("sanitised"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under the byte-context model and under a model of single words.

    Both learn from nine of ten parts of the documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_part(10) == 0).alias("held_out"))
    known = docs.where(~F.col("held_out"))
    counts = settled(words.count_words(known))
    return words.score_words(ppm.score(docs, ppm.train(known)), counts).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through WARC files, in the order of the merged capture index."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives"
    archive = warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    return warc.capture_index(warc.read_captures(spark, folder, archive)).select(
        F.col("record").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to", "url_key", "captured_at")
