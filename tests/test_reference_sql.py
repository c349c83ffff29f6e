"""Every exact query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from encore.plans import  catalog, quality


def _resolve(fn):
    if fn == "primary_key_audit_without_time":
        # time keys are unique by construction; the SQL lists the three other dimensions.
        return lambda spark, d: quality.primary_key_audit(spark, d).where("table_name <> 'time'")
    if isinstance(fn, str):
        import importlib

        module, name = fn.split(":")
        return getattr(importlib.import_module(module), name)
    return fn


# On the odd copy, logged-in rows without names and plays without a user make these builds
# fail on their NOT NULL checks, as specified; every other query must still match.
FAILS_ON_ODD = {"build_users", "populate_star", "write_star_layout", "rerun_etl_without_reset",
                "full_refresh_etl", "incremental_star_update", "songplays_with_calendar",
                "export_songplays_partitioned"}


def test_build_users_fails_on_null_required_name(spark, odd_dir):
    # The odd copy has logged-in rows without a last name: the write must fail whole.
    from pyspark.errors import PySparkException

    from encore.plans.star_build import build_users
    from encore.sinks.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "odd_users")
    with pytest.raises(PySparkException, match="NULL in required column users"):
        build_users(spark, odd_dir, warehouse=wh)
    assert not wh.exists("users") or wh.count("users") == 0
