"""Versions of a whole warehouse, of which readers see one.

A release is a catalog database with an entry for each table.  A new release
begins with the tables of the current one, sharing their files, and replaces
those that change.  Which release is current is a single view in the parent
database, so publishing switches all tables at once: readers get the old tables
or the new ones, never some of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from encore.schemas import ALL_TABLES
from encore.sinks.warehouse import Warehouse


class Releases:
    """The releases of one warehouse, named by their parent database."""

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self.spark = spark
        self.name = name
        self.buckets = buckets
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "encore", **kw) -> "Releases":
        """Releases under a new, unique name."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}", **kw)

    @property
    def _pointer(self) -> str:
        return f"`{self.name}`.`current_release`"

    def current(self) -> Warehouse | None:
        """The published tables, or None before the first release."""
        if not self.spark.catalog.tableExists(self._pointer):
            return None
        database = self.spark.table(self._pointer).first()["release"]
        return Warehouse(self.spark, database, buckets=self.buckets)

    def draft(self) -> Warehouse:
        """A new release with the current tables, which no reader sees yet.

        Change its tables with :meth:`Warehouse.replace`, which writes new
        files; an append would go to files that the current release shares.
        """
        draft = Warehouse(self.spark, f"{self.name}_{uuid.uuid4().hex[:12]}", buckets=self.buckets)
        current = self.current()
        for name in ALL_TABLES if current else ():
            if current.exists(name):
                draft.adopt(name, current.files_of(name))
        return draft

    def publish(self, draft: Warehouse) -> None:
        """Make a draft the current release: one catalog update switches all its tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._pointer} AS SELECT '{draft.database}' AS release")

    def earlier(self) -> list[Warehouse]:
        """Releases and unfinished drafts other than the current one that still have tables."""
        current = self.current()
        names = [r[0] for r in self.spark.sql(f"SHOW DATABASES LIKE '{self.name}_*'").collect()]
        others = [Warehouse(self.spark, n, buckets=self.buckets) for n in names if current and n != current.database]
        return [wh for wh in others if any(map(wh.exists, ALL_TABLES))]

    def retire(self, release: Warehouse) -> list[str]:
        """Remove an earlier release with those of its files that the current one does not use.

        Only files that this process wrote are deleted.  Folders that earlier
        runs left are returned, for the storage's own clean-up; the catalog
        entries that led to them are gone.
        """
        current = self.current()
        if current is None or release.database == current.database:
            raise ValueError("the current release is in use")
        used = {current.files_of(name) for name in ALL_TABLES if current.exists(name)}
        stale = {release.files_of(name) for name in ALL_TABLES if release.exists(name)} - used
        for name in ALL_TABLES:
            release.drop(name)
        return [path for path in sorted(stale) if not release.delete_own_files(path)]
