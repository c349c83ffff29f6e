"""Fewer files for tables that grow by many small appends, without changing a row.

A table divided by a column has a catalog entry for the folder of each value.
The files of a value are merged into a new folder, and then its entry is pointed
there in one update: readers see the old files or the new ones, never both and
never neither.  What a stopped run did not switch yet is merged by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir
from encore.sinks.warehouse import Warehouse

MAX_FILE_BYTES = 128 << 20

#: The list of files to merge is sent to every task up to so many files; beyond it, rows meet it by a shuffle.
MAX_LISTED_FILES = 200_000


def stored_files(table: DataFrame, part: str) -> DataFrame:
    """(part, file, bytes, n) of each file that holds rows, from the files' footers."""
    return table.groupBy(F.col(part).alias("part"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("n"))


def _sizes(files: DataFrame) -> DataFrame:
    return files.groupBy("part").agg(F.sum("n").alias("row_count"), F.count("*").alias("files"))


def compact(wh: Warehouse, name: str, part: str, sort_by: str, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Merge the files of each value of ``part`` into files of up to about ``max_file_bytes``; reports each value.

    Values that have no more files than their size needs stay untouched, as do
    rows without a value.  No other job may append to a value while its files
    are merged.  Earlier files stay on storage for readers that already planned
    against them.
    """
    checkpoint_dir(wh.spark)
    now = before = stored_files(wh.table(name), part).checkpoint()
    # Merged files can turn out smaller than the sum of their parts, so that still fewer will do.
    while _merge(wh, name, part, sort_by, now, max_file_bytes):
        now = stored_files(wh.table(name), part).checkpoint()
    after = _sizes(now).select("part", F.col("files").alias("files_after"))
    same = F.col("b.part").eqNullSafe(F.col("a.part"))
    return _sizes(before).alias("b").join(after.alias("a"), same).select(
        F.col("b.part").alias(part), "row_count", F.col("files").alias("files_before"), "files_after")


def _merge(wh: Warehouse, name: str, part: str, sort_by: str, files: DataFrame, max_file_bytes: int) -> bool:
    """Rewrite the values with more files than needed; tells whether there were any."""
    of_part = Window.partitionBy("part")
    earlier = F.sum("bytes").over(of_part.orderBy("file")) - F.col("bytes")
    needed = F.ceil(F.sum("bytes").over(of_part) / max_file_bytes)
    many = (files.where("part IS NOT NULL")
            .select("part", "file", "n", F.floor(earlier / max_file_bytes).alias("nth"), (F.count("*").over(of_part) > needed).alias("many"))
            .where("many"))
    # Whole files go to one new file each, so a repeated task writes the same rows again.
    moves = many.withColumn("target", F.dense_rank().over(Window.orderBy("part", "nth")) - 1).checkpoint()  # one row a file
    last, files_moved = moves.agg(F.max("target"), F.count("*")).first()
    if last is None:
        return False
    due = {r["part"]: r["n"] for r in moves.groupBy("part").agg(F.sum("n").alias("n")).collect()}  # one row a value
    table = wh.table(name)
    rows = table.where(F.col(part).isin(list(due))).select("*", F.col("_metadata.file_path").alias("file"))
    targets = moves.select("file", "target")
    merged = rows.join(F.broadcast(targets) if files_moved <= MAX_LISTED_FILES else targets, "file").repartitionById(last + 1, F.col("target").cast("int"))
    folder = f"{wh.location}/{name}_compacted/{uuid.uuid4().hex[:12]}"
    merged.sortWithinPartitions(part, sort_by).select(table.columns).write.partitionBy(part).parquet(folder)
    written = stored_files(wh.spark.read.schema(table.schema).parquet(folder), part)
    # Paths are taken from the written files, since storage may spell a value in its own way.
    places = written.groupBy("part").agg(F.sum("n").alias("n"), F.min("file").alias("file")).collect()
    if {r["part"]: r["n"] for r in places} != due:
        raise RuntimeError(f"the merged files of {name} do not hold the rows of the stored ones")
    for r in places:
        wh.spark.sql(f"ALTER TABLE {wh.qualified(name)} PARTITION (`{part}` = '{r['part']}') SET LOCATION '{r['file'].rpartition('/')[0]}'")
    wh.spark.catalog.refreshTable(wh.qualified(name))
    return True
