"""Write pages as WARC archives, and read them back through one merged capture index.

A payload that several pages share is stored once, with the largest page id; the
others are revisits that refer to it.  Reading gives each part of an archive as a
run of captures sorted by URL key and time.  The runs are dealt out by ranges of
these keys, and each task merges the runs that reach it with a loser tree, so that
its captures follow those of the task before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import settled, small_side

#: Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
_LINE = "\r\n"
_GAP = _LINE * 2
CAPTURE_ORDER = ["url_key", "captured_at", "record"]


def _opening(archive: str) -> str:
    """How every record of an archive begins.  The archive's own random id keeps it out of payloads."""
    return f"WARC/1.1{_LINE}WARC-Warcinfo-ID: <urn:uuid:{archive}>{_LINE}"


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  captured_at: Column | None = None) -> str:
    """Write one record for each page into WARC files under ``folder``; returns the archive's id.

    The payload is the page in UTF-8, empty for NULL.  Of pages with an equal
    payload of ``MIN_SHARED_BYTES`` or more, that with the largest id is a
    response and the others revisit it; repeated rows of it are all responses.
    ``captured_at`` is each page's time of capture, by default the time of writing.
    """
    archive = uuid4().hex
    body = F.coalesce(F.col(html), F.lit(""))
    hashed = pages.select(
        F.col(page_id).alias("record"), F.coalesce(F.col(url), F.lit("")).alias("target"), body.alias("payload"),
        F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"),
        F.date_format(captured_at if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    shared = settled(hashed.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy(F.col("digest").alias("shared"))
                     .agg(F.max("record").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    records = hashed.join(small_side(shared, row_bytes=100), F.col("digest") == F.col("shared"), "left")
    revisit = F.col("holder").isNotNull() & ~F.col("record").eqNullSafe(F.col("holder"))
    name = lambda record: F.concat(F.lit(f"<urn:capture:{archive}:"), F.coalesce(record.cast("string"), F.lit("")), F.lit(">"))
    field = lambda title, value: F.concat(F.lit(f"{title}: "), value, F.lit(_LINE))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_GAP))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    text = F.concat(
        F.lit(_opening(archive)), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", name(F.col("record"))),
        field("WARC-Target-URI", F.regexp_replace("target", "[\\x00-\\x20]", "%20")), field("WARC-Date", F.col("time")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", name(F.col("holder"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")), field("Content-Length", block.cast("string")),
        F.lit(_LINE), http, F.when(revisit, "").otherwise(F.col("payload")))
    records.select(text.alias("value")).write.option("lineSep", _GAP).text(f"{folder.rstrip('/')}/{archive}")
    return archive


def read_captures(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Every record of an archive: record, url, url_key, captured_at, type, refers_to, payload, its bytes and digest.

    Files are split at records, so large ones are read by several tasks.  The
    digest of a response is computed from the payload that was read; revisits
    have no payload and keep the size and digest of the one they refer to.
    """
    # The separator starts with the record, not with the blank lines before it: an empty block ends in
    # such lines too, and the reader misses a separator whose beginning stands twice where its buffer ends.
    files = spark.read.option("lineSep", _opening(archive)).text(f"{folder.rstrip('/')}/{archive}")
    read = files.where("value != ''")  # what stands before the first record of a file
    head, http = F.substring_index("value", _GAP, 1), F.substring_index("value", _GAP, 2)
    cut = read.select(F.concat(F.lit(_LINE), head, F.lit(_LINE)).alias("head"), F.concat(F.substring(http, F.char_length(head) + 5, 1 << 20), F.lit(_LINE)).alias("http"),
                      F.octet_length(http).alias("at"), F.col("value").cast("binary").alias("value"))
    field = lambda source, title: F.regexp_extract(source, f"\\r\\n{title}: ([^\\r]*)\\r", 1)
    record = lambda title: F.nullif(F.regexp_extract(field("head", title), ":([^:>]*)>$", 1), F.lit("")).cast("long")
    size = field("http", "Content-Length").cast("long")
    kind, url = field("head", "WARC-Type"), field("head", "WARC-Target-URI")
    payload = F.when(kind == "response", F.substring(F.col("value"), F.col("at") + 5, size.cast("int")))
    digest = F.coalesce(F.sha1(F.col("payload")), F.substring_index(F.col("stored_digest"), ":", -1))
    host = F.lower(F.regexp_extract(url, "^[^:/?#]*://([^/?#]*)", 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.lower(F.regexp_extract(url, "^[^:/?#]*://[^/?#]*(.*)$", 1)))
    return (cut.select(record("WARC-Record-ID").alias("record"), url.alias("url"), key.alias("url_key"), field("head", "WARC-Date").alias("captured_at"),
                       kind.alias("type"), record("WARC-Refers-To").alias("refers_to"), payload.alias("payload"), size.alias("bytes"),
                       field("head", "WARC-Payload-Digest").alias("stored_digest"))
            .withColumn("digest", digest).drop("stored_digest"))


def merged_order(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """(run, place) of every key of several sorted runs in their common order, by a loser tree.

    Each inner node keeps the run that lost there, so the next smallest key is
    found with one comparison a level.  Equal keys come in the order of the runs.
    """
    k, places = len(runs), [0] * len(runs)
    key = lambda run: (0, runs[run][places[run]], run) if places[run] < len(runs[run]) else (1, (), run)
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if key(a) < key(b) else (b, a)
    winner = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield winner, places[winner]
        places[winner] += 1
        node, best = (winner + k) // 2, key(winner)
        while node:
            if (other := key(losers[node])) < best:
                losers[node], winner, best = winner, losers[node], other
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs that one task received; a run ends where the order falls back."""
    received = [batch for batch in batches if batch.num_rows]
    if not received:
        return
    table = pa.Table.from_batches(received)
    keys = [tuple((v is not None, v) for v in row) for row in zip(*(table.column(c).to_pylist() for c in CAPTURE_ORDER), strict=True)]
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
    runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]
    yield from table.take(pa.array([starts[run] + at for run, at in merged_order(runs)])).to_batches(max_chunksize=10_000)


def capture_index(captures: DataFrame) -> DataFrame:
    """The captures in global order of URL key, time and record, without their payloads.

    Task by task and row by row, the result is one sorted history.  A URL with
    very many captures is spread over tasks by time and record.  A task holds
    its own range's entries only; raise ``spark.sql.shuffle.partitions`` for more ranges.
    """
    entries = captures.drop("payload")
    runs = entries.sortWithinPartitions(*CAPTURE_ORDER)
    return runs.repartitionByRange(*CAPTURE_ORDER).mapInArrow(_merge, entries.schema)
