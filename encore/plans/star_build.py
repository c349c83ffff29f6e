"""Build and store each star table from the staging tables.

Each job appends its table to a warehouse (a fresh one unless given) and
returns the stored table, so the result is what readers will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import star
from encore.plans.inputs import Star
from encore.sinks.warehouse import Warehouse


def _store(spark: SparkSession, name: str, rows: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark, name)
    wh.append(name, rows)
    return wh.table(name)


def build_songplays(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Play fact: every (event, catalogue row) pair with equal title and artist name.

    No page filter and no dedup: repeats on either side multiply rows.  The
    table is bucketed and sorted by ``start_time``; NULL required columns fail
    the write.
    """
    s = Star.load(spark, data_dir)
    return _store(spark, "songplays", s.songplay_rows, warehouse)


def build_songplays_clean(spark: SparkSession, data_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Play fact from real plays only, each distinct event once, against distinct catalogue rows."""
    s = Star.load(spark, data_dir)
    return _store(spark, "songplays", star.clean_songplay_rows(s.events, s.catalog), warehouse)


def build_users(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Users dimension: distinct attribute rows, one per level a user was seen at."""
    return _store(spark, "users", Star.load(spark, data_dir).users, warehouse)


def build_songs(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Songs dimension: distinct catalogue song rows, sorted by year."""
    return _store(spark, "songs", Star.load(spark, data_dir).songs, warehouse)


def build_artists(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Artists dimension: distinct artist rows, one per location spelling."""
    return _store(spark, "artists", Star.load(spark, data_dir).artists, warehouse)


def build_time(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Time dimension: one row per distinct event second with its calendar parts."""
    return _store(spark, "time", Star.load(spark, data_dir).time, warehouse)
