"""Session settings the jobs rely on.

Jobs take the caller's ``SparkSession``; they never create one.  Two settings
matter for correctness or scale:

* ``spark.checkpoint.dir`` names the shared folder where iterative jobs cut
  lineage with ``DataFrame.checkpoint()``.  It is read from the session; only
  when it is unset is a folder under the warehouse directory (also shared
  storage on a cluster) used.
* AQE (``spark.sql.adaptive.*``) re-plans joins with measured sizes and splits
  skewed partitions; the jobs leave it on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set under the warehouse if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings for a job session: AQE with skew splitting, UTC, no UI."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
