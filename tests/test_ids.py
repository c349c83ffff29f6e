"""Dense numbers given by many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators.ids import numbered


def test_rows_are_numbered_in_order_over_many_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # so that few rows are dealt to many tasks too
    try:
        check_numbers(spark)
    finally:
        spark.conf.set(name, before)


def check_numbers(spark):
    words = spark.range(3000, numPartitions=7).select(F.sha2(F.col("id").cast("string"), 256).alias("word"))
    got = numbered(words, ["word"], "n")
    assert dict(got.dtypes)["n"] == "int" and got.rdd.getNumPartitions() > 1
    rows = sorted((r.n, r.word) for r in got.collect())
    assert [n for n, _ in rows] == list(range(3000))
    assert [w for _, w in rows] == sorted(w for _, w in rows)
    assert sorted((r.n, r.word) for r in got.collect()) == rows
    assert numbered(words.where("false"), ["word"], "n").count() == 0
