"""Connected components of water systems linked through shared ZIP prefixes.

Min-label propagation on the bipartite system-prefix graph: each prefix
takes the smallest label of its systems, each system the smallest label of
its prefixes, and a pointer-jumping step lets a system adopt its label's
own label, which roughly halves the number of rounds.  No pairs of systems
are ever formed, so a prefix shared by a third of all systems costs a
partial aggregate, not a quadratic blow-up.  Each round's labels are
written to storage, which cuts the lineage and bounds recomputation after a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.session import remove_stage, stage


def connected_systems(spark: SparkSession, bridge: DataFrame) -> DataFrame:
    """Per PWSID of the bridge: ClusterID (smallest PWSID of its component) and ClusterSize."""
    edges, edges_path = stage(spark, bridge.select("PWSID", "Zip3").distinct(), "cluster_edges")
    labels, path = stage(spark, edges.select("PWSID").distinct().withColumn("label", F.col("PWSID")), "cluster_labels")
    made = [edges_path, path]
    while True:
        area_label = edges.join(labels, "PWSID").groupBy("Zip3").agg(F.min("label").alias("label"))
        spread = edges.join(area_label, "Zip3").groupBy("PWSID").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("PWSID").alias("_p"), F.col("label").alias("_pl"))
        jumped = (
            spread.join(parent, spread["label"] == parent["_p"], "left")
            .select("PWSID", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"))
        )
        new, new_path = stage(spark, jumped, "cluster_labels")
        made.append(new_path)
        moved = new.join(labels.withColumnRenamed("label", "_old"), "PWSID").filter(F.col("label") != F.col("_old"))
        changed = moved.limit(1).count()
        labels = new
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ClusterSize"))
    out, out_path = stage(spark, labels.join(sizes, "label").select(
        "PWSID", F.col("label").alias("ClusterID"), "ClusterSize"), "clusters")
    for p in made:
        remove_stage(spark, p)
    return out
