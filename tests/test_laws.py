"""Laws of jobs whose output is open or parametrised."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from compare import rows_of
from encore.operators.star import songplay_rows
from encore.plans import etl, layout, matching
from encore.sources.tables import activity_log, song_catalog


def test_rewriting_a_month_replaces_only_that_month(spark, sf001, scratch):
    folder = os.path.join(scratch, "export_law")
    rows = songplay_rows(activity_log(spark, sf001), song_catalog(spark, sf001))
    layout.export_partitioned(rows, folder)
    before = {(r.year, r.month): r.n for r in spark.read.parquet(folder).groupBy("year", "month")
              .agg(F.count("*").alias("n")).collect()}
    (year, month), _ = max(before.items(), key=lambda kv: kv[1])
    in_month = (F.year("start_time") == year) & (F.month("start_time") == month)
    layout.export_partitioned(rows.where(in_month & (F.col("level") == "paid")), folder)
    after = {(r.year, r.month): r.n for r in spark.read.parquet(folder).groupBy("year", "month")
             .agg(F.count("*").alias("n")).collect()}
    paid = rows.where(in_month & (F.col("level") == "paid")).count()
    assert after == {**before, (year, month): paid}


def test_log_prefix_is_exact(spark, sf001):
    everything = etl.scan_log_prefix(spark, sf001).collect()
    october = etl.scan_log_prefix(spark, sf001, prefix="log_data/2026/10/").collect()
    assert 0 < len(october) < len(everything)
    assert all(r.path.startswith("log_data/2026/10/") for r in october)
    assert etl.scan_log_prefix(spark, sf001, prefix="LOG_DATA/").count() == 0


def test_normalized_match_ignores_case_form_and_blanks(spark, sf0001, scratch):
    folder = os.path.join(scratch, "normal_form_law")

    @F.pandas_udf("string")
    def disguise(s: pd.Series) -> pd.Series:
        # Made up for the test: the same text upper-cased, decomposed and padded.
        return s.map(lambda t: None if t is None else " " + unicodedata.normalize("NFD", t.upper()) + "\t")

    log = activity_log(spark, sf0001)
    log.withColumn("song", disguise("song")).withColumn("artist", disguise("artist")).write.mode(
        "overwrite").parquet(f"{folder}/activity_log.parquet")
    song_catalog(spark, sf0001).write.mode("overwrite").parquet(f"{folder}/song_catalog.parquet")
    plain = matching.normalized_song_match(spark, sf0001).drop("exact")
    disguised = matching.normalized_song_match(spark, folder)
    assert rows_of(disguised.drop("exact").collect()) == rows_of(plain.collect())
    assert disguised.where("exact").count() == 0
