"""Iterative graph algorithms as DataFrame loops with bounded lineage.

Each iteration is a few joins and aggregates; the small per-node vector is
checkpointed into the session's shared checkpoint folder every round, so the
plan never grows and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir


def connected_components(edges: DataFrame, node: str, via: str, max_rounds: int = 200) -> DataFrame:
    """Components of the bipartite graph ``node`` -- ``via``, labelled by their smallest node.

    Each round, every ``via`` takes the smallest label of its nodes and every
    node the smallest label of its ``via`` values; then every node also takes
    its label's own label (pointer jumping), so labels travel along long
    chains in a logarithmic number of rounds instead of one hop per round.
    Labels only decrease and always name a node of the same component, so the
    loop ends with each component labelled by its minimum.  Returns
    (node, component).
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(node, via).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    labels = e.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    for _ in range(max_rounds):
        via_min = e.join(labels, node).groupBy(via).agg(F.min("label").alias("vlabel"))
        proposed = e.join(via_min, via).groupBy(node).agg(F.min("vlabel").alias("proposed"))
        stepped = labels.join(proposed, node, "left").select(
            node, F.col("label").alias("old"), F.least("label", F.coalesce("proposed", "label")).alias("label"))
        targets = stepped.select(F.col(node).alias("_target"), F.col("label").alias("_jump"))
        jumped = (stepped.join(targets, stepped["label"] == targets["_target"], "left")
                  .select(node, "old", F.least("label", F.coalesce("_jump", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.where(F.col("label") < F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    e.unpersist()
    return labels.withColumnRenamed("label", "component")


def pagerank_from_incidence(incidence: DataFrame, group: str, node: str, damping: float = 0.85,
                            rel_error: float = 1e-4, max_rounds: int = 1000) -> DataFrame:
    """PageRank of the co-membership graph of ``node`` values sharing a ``group``.

    The edge weight w(a, b) is the number of groups holding both a and b.  The
    pair graph is never built: with x_b = rank(b) / W(b) and S_g the sum of x
    over group g, the weighted in-flow of a is sum over a's groups of S_g,
    minus groups(a) * x_a.  Each round therefore costs two aggregates over the
    incidence, which is kept partitioned by group.  Nodes with no edges spread
    their rank evenly.  Returns (node, groups, rank).

    Iteration stops when every rank is within ``rel_error`` of its fixed point:
    the L1 distance to it is at most d / (1 - d) times the last round's change,
    and no rank is below (1 - d) / N, so the stopping change shrinks with N.
    """
    spark = incidence.sparkSession
    checkpoint_dir(spark)
    inc = (incidence.select(group, node).distinct().repartition(group)
           .persist(StorageLevel.MEMORY_AND_DISK))
    sizes = inc.groupBy(group).agg(F.count("*").alias("_m"))
    deg = (inc.join(sizes, group).groupBy(node)
           .agg(F.count("*").alias("groups"), F.sum(F.col("_m") - 1).alias("_w"))).checkpoint()
    n = deg.count()
    if n == 0:
        inc.unpersist()
        return deg.select(node, "groups", F.lit(0.0).alias("rank"))
    rank = deg.select(node, "groups", "_w", F.lit(1.0 / n).alias("rank")).checkpoint()
    # Rank mass on nodes without edges, spread evenly; a scalar from the previous round.
    dangling = rank.agg(F.sum(F.when(F.col("_w") == 0, F.col("rank")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    tol = rel_error * base * (1.0 - damping) / damping
    for _ in range(max_rounds):
        x = rank.select(node, F.when(F.col("_w") > 0, F.col("rank") / F.col("_w")).otherwise(0.0).alias("_x"))
        s = inc.join(x, node).groupBy(group).agg(F.sum("_x").alias("_s"))
        inflow = inc.join(s, group).groupBy(node).agg(F.sum("_s").alias("_in"))
        new = (rank.join(inflow, node, "left").join(x, node)
               .select(node, "groups", "_w", "rank",
                       (F.lit(base) + F.lit(damping) * (
                           F.coalesce("_in", F.lit(0.0)) - F.col("groups") * F.col("_x")
                           + F.lit(dangling / n))).alias("_new"))
               .checkpoint())
        delta, dangling = new.agg(F.sum(F.abs(F.col("_new") - F.col("rank"))),
                                  F.sum(F.when(F.col("_w") == 0, F.col("_new")))).first()
        dangling = dangling or 0.0
        rank = new.select(node, "groups", "_w", F.col("_new").alias("rank"))
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
    inc.unpersist()
    return rank.select(node, "groups", "rank")
