"""Questions asked of the stored star equal those over the lazily built star."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from encore.plans import listening
from encore.plans.inputs import StoredStar
from encore.plans.layout import write_star_layout
from encore.sinks.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark, sf001):
    wh = Warehouse.fresh(spark, "stored_star", buckets=8)
    write_star_layout(spark, sf001, warehouse=wh)
    return StoredStar(wh)


def test_audience_is_asked_of_replicated_dimensions(spark, sf001, stored, monkeypatch):
    assert_same(listening.audience_by_release_decade(stored.wh), sf001, listening.AUDIENCE_BY_RELEASE_DECADE_SQL)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lambda: listening.audience_by_release_decade(stored.wh)._jdf.queryExecution().executedPlan().toString()
        assert plan().count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan()
        monkeypatch.setattr(type(stored.wh), "table_size_bytes", lambda *_: 1 << 40)  # dimensions too large to send around
        assert "BroadcastHashJoin" not in plan() and plan().count("SortMergeJoin") == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_files_are_compressed_with_zstd(stored):
    from pyarrow.parquet import read_metadata

    for name in ("songplays", "users"):
        file = stored.wh.table(name).inputFiles()[0].removeprefix("file://")
        assert read_metadata(file).row_group(0).column(0).compression == "ZSTD"
