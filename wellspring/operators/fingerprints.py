"""Water systems grouped by the mix of PFAS they detect."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.compliance import compliance_value
from wellspring.operators.samples import keyed_results

UNTIL_STABLE = 2**31 - 1


def pfas_profiles(samples: DataFrame, names: list[str]) -> DataFrame:
    """Per system with any measured PFAS: TotalPFAS, TopContaminant and ``Profile``, the shares of ``names``.

    A contaminant's part is the mean of its values in µg/L, non-detects being zero.
    """
    names = sorted(names)
    value = compliance_value()
    means = (
        keyed_results(samples).filter(F.col("Contaminant").isin(*names)).withColumn("_value", value)
        .groupBy("PWSID", "Contaminant").agg(F.avg("_value").alias("_mean"))
    )
    part = [F.coalesce(F.max(F.when(F.col("Contaminant") == n, F.col("_mean"))), F.lit(0.0)) for n in names]
    total = F.aggregate("_parts", F.lit(0.0), lambda a, x: a + x)
    top = F.array_position("_parts", F.array_max("_parts")).cast("int")
    return (
        means.groupBy("PWSID").agg(F.array(*part).alias("_parts"))
        .withColumn("TotalPFAS", total).filter(F.col("TotalPFAS") > 0)
        .select("PWSID", "TotalPFAS", F.element_at(F.array(*map(F.lit, names)), top).alias("TopContaminant"),
                F.transform("_parts", lambda x: x / F.col("TotalPFAS")).alias("Profile"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 8, starts: int = 4, seed: int = 7) -> DataFrame:
    """Add ``Cluster`` (from 1) by k-means, run until no centre moves; the best of several starts is kept."""
    if profiles.isEmpty():
        return profiles.withColumn("Cluster", F.lit(None).cast("int"))
    points = profiles.withColumn("_point", array_to_vector("Profile"))
    runs = [
        KMeans(k=k, featuresCol="_point", predictionCol="_cluster", tol=1e-12, maxIter=UNTIL_STABLE, seed=seed + i)
        .fit(points) for i in range(starts)
    ]
    best = min(runs, key=lambda model: model.summary.trainingCost)
    return best.transform(points).withColumn("Cluster", F.col("_cluster") + 1).drop("_point", "_cluster")


def mean_profiles(clustered: DataFrame, names: list[str]) -> DataFrame:
    """Per cluster and contaminant, the mean share in its systems' profiles, and the cluster's size."""
    shares = clustered.select("Cluster", F.posexplode("Profile").alias("_i", "_share"))
    name = F.element_at(F.array(*map(F.lit, sorted(names))), F.col("_i") + 1)
    return shares.groupBy("Cluster", name.alias("Contaminant")).agg(
        F.avg("_share").alias("MeanShare"), F.count(F.lit(1)).alias("NumSystems"))
