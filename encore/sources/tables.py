"""The project's Parquet tables, read by name from a data folder.

``activity_log`` has the staging_events shape and ``song_catalog`` the
staging_songs shape; ``log_lines``, ``song_files`` and ``log_json_paths`` are
the raw JSON deliveries.  Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_files")


def log_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_json_paths")
