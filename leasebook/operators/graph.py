"""Connected clusters of contracts linked by shared devices or customers."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.sources.storage import fresh_dir

K = "contract_number"
c = F.col


def _star_edges(snapshots: DataFrame, attribute: str) -> DataFrame:
    """Links every contract sharing a value of ``attribute`` to the smallest
    contract with that value: n edges per group instead of n * n."""
    members = snapshots.where(c(attribute).isNotNull()).select(attribute, K).distinct()
    hub = members.groupBy(attribute).agg(F.min(K).alias("_hub"))
    return (members.join(hub, attribute).where(c(K) != c("_hub"))
            .select(c(K).alias("src"), c("_hub").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    Rounds of min-label propagation over the undirected edges, each followed
    by one pointer-jumping step (a node adopts its label's label), which
    shortens long chains quickly.  Every round is written once as a table in
    a new folder under the cluster's checkpoint folder, together with a flag
    telling whether the node's label changed; reading it back cuts the
    lineage, and the loop stops when a round changes no label.
    """
    spark = edges.sparkSession
    root = fresh_dir(spark, "components")
    both = edges.select("src", "dst").union(edges.select(c("dst").alias("src"), c("src").alias("dst"))).distinct()
    both.write.parquet(f"{root}/edges")
    both = spark.read.parquet(f"{root}/edges")
    labels = both.select(c("src").alias("node"), c("src").alias("label")).distinct()
    for i in count():
        offered = both.join(labels, both.dst == labels.node).select(c("src").alias("node"), "label")
        best = labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = (best.alias("a").join(best.alias("b"), c("a.label") == c("b.node"), "left")
               .select(c("a.node").alias("node"),
                       F.least(c("a.label"), F.coalesce(c("b.label"), c("a.label"))).alias("label")))
        step = hop.join(labels.select("node", c("label").alias("_old")), "node", "left") \
            .withColumn("changed", ~c("label").eqNullSafe(c("_old"))).drop("_old")
        step.write.parquet(f"{root}/round-{i:03d}")
        written = spark.read.parquet(f"{root}/round-{i:03d}")
        labels = written.select("node", "label")
        if written.where(c("changed")).limit(1).count() == 0:
            break
    return labels


def device_reuse_components(snapshots: DataFrame) -> DataFrame:
    """Contracts in clusters of two or more linked through a shared device or
    customer, with the cluster's smallest contract, size, devices and clients."""
    edges = _star_edges(snapshots, "system_id").union(_star_edges(snapshots, "client_number"))
    labels = connected_components(edges).select(c("node").alias(K), c("label").alias("component"))
    devices = (snapshots.where(c("system_id").isNotNull()).select(K, "system_id").distinct().join(labels, K)
               .groupBy("component").agg(F.count_distinct("system_id").alias("devices")))
    clients = (snapshots.where(c("client_number").isNotNull()).select(K, "client_number").distinct().join(labels, K)
               .groupBy("component").agg(F.count_distinct("client_number").alias("clients")))
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(c("size") >= 2)
    stats = size.join(devices, "component", "left").join(clients, "component", "left")
    return (labels.join(stats, "component")
            .select(K, "component", "size", F.coalesce(c("devices"), F.lit(0)).alias("devices"),
                    F.coalesce(c("clients"), F.lit(0)).alias("clients")))
