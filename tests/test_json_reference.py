"""The JSON jobs against a plain-Python reading of the same load rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from compare import rows_of
from encore.plans import etl
from encore.schemas import STAGING_EVENTS, STAGING_SONGS

RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


class Bad(Exception):
    pass


def convert(value, type_name):
    if type_name == "string":
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"))
    if value is None or value == "":
        return None
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        raise Bad
    if type_name == "double":
        try:
            return float(value)
        except ValueError:
            raise Bad
    try:
        d = Decimal(str(value).strip())
    except InvalidOperation:
        raise Bad
    lo, hi = RANGES[type_name]
    if not d.is_finite() or d != d.to_integral_value() or not lo <= d <= hi:
        raise Bad
    return int(d)


def path_key(path):
    m = re.fullmatch(r"\$\.([^.\[\]]+)|\$\['([^']*)'\]", path)
    return m.group(1) or m.group(2)


def load(text, keys, schema):
    """('blank' | 'not_json' | 'bad_value' | 'ok', row)."""
    if text is None or text.strip() == "":
        return "blank", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    try:
        return "ok", tuple(convert(obj.get(k), f.dataType.simpleString()) for k, f in zip(keys, schema.fields))
    except Bad:
        return "bad_value", None


def _table(data_dir, name, order):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet') ORDER BY {order}").fetchall()


def _log_keys(data_dir):
    return [path_key(p) for _, p in _table(data_dir, "log_json_paths", "position")]


def test_event_load_matches(spark, sf0001):
    keys = _log_keys(sf0001)
    results = [load(line, keys, STAGING_EVENTS) for _, _, line in _table(sf0001, "log_lines", "path, line_no")]
    assert all(status in ("ok", "blank") for status, _ in results)
    want = rows_of([row for status, row in results if status == "ok"])
    assert rows_of(etl.load_staging_events(spark, sf0001).collect()) == want


def test_song_load_matches(spark, sf0001):
    keys = [f.name for f in STAGING_SONGS.fields]
    results = [load(body, keys, STAGING_SONGS) for _, body in _table(sf0001, "song_files", "path")]
    assert all(status == "ok" for status, _ in results)
    assert rows_of(etl.load_staging_songs(spark, sf0001).collect()) == rows_of([r for _, r in results])


def test_quarantine_reasons_match(spark, sf001):
    keys = _log_keys(sf001)
    want = []
    for path, line_no, line in _table(sf001, "log_lines", "path, line_no"):
        status, _ = load(line, keys, STAGING_EVENTS)
        if status in ("not_json", "bad_value"):
            want.append((path, line_no, line, status))
    assert want
    assert rows_of(etl.quarantine_bad_log_lines(spark, sf001).collect()) == rows_of(want)


def test_late_event_report_matches(spark, sf001):
    counts = Counter()
    for path, _, line in _table(sf001, "log_lines", "path, line_no"):
        try:
            obj = json.loads(line)
            ts = convert(obj.get("ts"), "bigint") if isinstance(obj, dict) else None
        except (ValueError, Bad):
            continue
        if ts is None:
            continue
        delivery = dt.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})[^/]*$", path).group(1))
        event = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).date()
        counts[(delivery, event)] += 1
    want = [(d, e, n, e < d) for (d, e), n in counts.items()]
    assert rows_of(etl.late_event_report(spark, sf001).collect()) == rows_of(want)


def test_late_listening_share_matches(spark, sf001):
    rules = [("iPhone", "ios"), ("Android", "android"), ("Windows NT", "windows"), ("Macintosh", "mac"), ("Linux", "linux")]
    late = {}
    for path, _, line in _table(sf001, "log_lines", "path, line_no"):
        named = re.search(r"(\d{4}-\d{2}-\d{2})[^/]*$", path)
        try:
            obj = json.loads(line)
            ts = convert(obj.get("ts"), "bigint") if isinstance(obj, dict) and obj.get("page") == "NextSong" else None
        except (ValueError, Bad):
            continue
        if ts is None or not named:
            continue
        event = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).date()
        client = next((name for part, name in rules if part in (obj.get("userAgent") or "")), "other")
        late.setdefault((event, client), []).append((dt.date.fromisoformat(named.group(1)) - event).days)
    want = [(*k, len(d), sum(x > 0 for x in d), sum(x > 0 for x in d) / len(d), max(0, *d)) for k, d in late.items()]
    assert any(row[3] for row in want)
    assert rows_of(etl.late_listening_share(spark, sf001).collect()) == rows_of(want)


def test_schema_drift_report_matches(spark, sf001):
    log_expected = set(_log_keys(sf001))
    song_expected = {f.name for f in STAGING_SONGS.fields}
    counts = Counter()
    for source, texts in (("log", [t for _, _, t in _table(sf001, "log_lines", "path, line_no")]),
                          ("song", [t for _, t in _table(sf001, "song_files", "path")])):
        for text in texts:
            try:
                obj = json.loads(text)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                counts[(source, None)] += 1
                continue
            for k in obj:
                counts[(source, k)] += 1
    expected = {"log": log_expected, "song": song_expected}
    want = [(s, k, n, None if k is None else k in expected[s]) for (s, k), n in counts.items()]
    assert rows_of(etl.schema_drift_report(spark, sf001).collect()) == rows_of(want)


def test_quarantine_run_counts_add_up(spark, sf001):
    from pyspark.sql import functions as F

    from encore.sinks.warehouse import Warehouse

    keys = _log_keys(sf001)
    lines = [load(line, keys, STAGING_EVENTS)[0] for _, _, line in _table(sf001, "log_lines", "path, line_no")]
    songs = [load(body, [f.name for f in STAGING_SONGS.fields], STAGING_SONGS)[0]
             for _, body in _table(sf001, "song_files", "path")]
    wh = Warehouse.fresh(spark, "quarantine_counts")
    wh.reset()
    counts = {r.table_name: r.row_count for r in etl.run_etl_with_quarantine(spark, sf001, warehouse=wh).collect()}
    bad_lines = sum(s in ("not_json", "bad_value") for s in lines)
    bad_docs = sum(s in ("not_json", "bad_value") for s in songs)
    assert counts["staging_events"] == sum(s != "blank" for s in lines) - bad_lines
    assert counts["staging_songs"] == len(songs) - bad_docs
    q = wh.table("quarantine")
    rejected = q.where(~F.col("source").isin("log", "song")).count()
    assert counts["quarantine"] == bad_lines + bad_docs + rejected
    # Every rejected star row names the required column it lacks.
    assert q.where(~F.col("source").isin("log", "song") & ~F.col("reason").startswith("null_")).count() == 0
