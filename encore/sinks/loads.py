"""Tables that grow by loads, each of which appears in all of them at once.

Every load appends to its own partition of each table, and is committed by one
row in the table ``loads``.  Readers use views that show committed loads only,
so a load that stopped midway is never seen, and running it again begins anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.sinks.warehouse import Warehouse


class LoadedTables:
    """The tables of one database that are filled by loads."""

    def __init__(self, spark: SparkSession, database: str, tables: dict[str, StructType]):
        self.warehouse = Warehouse(spark, database)
        self.spark = spark
        name = self.warehouse.qualified
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name('loads')} (load STRING, source STRING, committed_at TIMESTAMP) USING parquet")
        for table, schema in tables.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name(f'{table}_by_load')} ({columns}, load STRING) USING parquet PARTITIONED BY (load)")
            spark.sql(f"CREATE VIEW IF NOT EXISTS {name(table)} AS SELECT {', '.join(f'`{c}`' for c in schema.names)} "
                      f"FROM {name(f'{table}_by_load')} WHERE load IN (SELECT load FROM {name('loads')})")

    def table(self, name: str) -> DataFrame:
        """The rows of all committed loads."""
        return self.warehouse.table(name)

    def write(self, load: str, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table under a load that is not committed yet; returns them as stored."""
        table = self.warehouse.qualified(f"{name}_by_load")
        columns = self.table(name).columns
        rows.select(*columns, F.lit(load).alias("load")).write.insertInto(table)
        return self.spark.table(table).where(F.col("load") == load).select(columns)

    def begin(self) -> str:
        return uuid.uuid4().hex

    def commit(self, load: str, source: str | None = None) -> None:
        """Show a load's rows to readers, in all tables at once; ``source`` says what it brought."""
        row = self.spark.range(1).coalesce(1).select(F.lit(load), F.lit(source).cast("string"), F.current_timestamp())
        row.write.insertInto(self.warehouse.qualified("loads"))

    def has(self, source: str) -> bool:
        """Whether a load of this source was committed."""
        return not self.table("loads").where(F.col("source") == source).isEmpty()
