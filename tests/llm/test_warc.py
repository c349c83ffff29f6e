from __future__ import annotations

import hashlib
import random

from encore.llm import warc


def test_round_trip_and_revisits(spark, scratch):
    shared = "é" * 600  # 1200 bytes
    rows = [(1, "http://b.example/x", shared), (2, "https://A.example/y?z=1", shared), (3, "http://a.example/", "short"), (4, None, "short"),
            (5, "http://a.example/two words\r\nX: y", None), (6, "no scheme", "\r\n\r\nWARC/1.1\r\n\r\n  " + "x" * 200_000), (7, "http://b.example/x", shared), (7, "http://b.example/x", shared)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archive = warc.write_archive(pages, f"{scratch}/warc")
    captures = warc.read_captures(spark, f"{scratch}/warc", archive).collect()
    assert len(captures) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for c in captures:
        assert (c.bytes, c.digest) == (len(html[c.record]), hashlib.sha1(html[c.record]).hexdigest())
        assert (c.type, c.refers_to) == (("revisit", 7) if c.record in (1, 2) else ("response", None))
        assert c.payload is None if c.type == "revisit" else bytes(c.payload) == html[c.record]


def test_index_is_in_global_order(spark, scratch, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").repartition(5)
    archive = warc.write_archive(pages, f"{scratch}/warc")
    index = warc.capture_index(warc.read_captures(spark, f"{scratch}/warc", archive)).collect()
    order = [(r.url_key, r.captured_at, r.record) for r in index]
    assert order == sorted(order) and len(order) == pages.count()
    assert warc.capture_index(warc.read_captures(spark, f"{scratch}/warc", warc.write_archive(pages.limit(0), f"{scratch}/warc"))).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(0)
    for k in range(1, 12):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(9))) for _ in range(k)]
        merged = list(warc.merged_order(runs))
        assert [runs[r][i] for r, i in merged] == sorted(x for run in runs for x in run)
        assert sorted(merged) == [(r, i) for r, run in enumerate(runs) for i in range(len(run))]


def test_no_record_is_lost_where_a_read_buffer_ends(spark, scratch):
    """Files are read 65,536 bytes at a time; a record that follows an empty page begins at each place around that border."""
    folder, buffer = f"{scratch}/warc", 65_536

    def write(lengths: list[int]) -> str:
        """One file for each length: a page of that length and two empty ones."""
        rows = [(1000 + 3 * n + k, "http://a.example/", html) for n, size in enumerate(lengths) for k, html in enumerate(("x" * size, "", None))]
        pages = spark.sparkContext.parallelize(rows, len(lengths)).toDF("page_id long, url string, html string")
        return warc.write_archive(pages, folder)

    begins = lambda archive: [bytes(f.content).rindex(b"WARC/1.1\r\n") for f in spark.read.format("binaryFile").load(f"{folder}/{archive}").collect() if f.length]
    size = 60_000 + buffer - begins(write([60_000]))[0]
    archive = write([size + k for k in range(-20, 21)])
    assert sorted(begins(archive)) == [buffer + k for k in range(-20, 21)]
    read = warc.read_captures(spark, folder, archive).select("record").collect()
    assert sorted(r.record for r in read) == list(range(1000, 1000 + 3 * 41))
