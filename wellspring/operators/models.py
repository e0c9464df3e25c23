"""Detection-risk models and anomaly scores per water system.

Models are Spark ML pipelines trained on one row per system, so fitting is
distributed (L-BFGS over partitions) and scoring is a map over systems.
Features never use a system's signs or values; the label is whether the
system ever detected one of the main PFAS.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.config import MAIN_PFAS, SOURCE_COLUMNS
from wellspring.functions.columns import detected_flag, to_number
from wellspring.functions.ordered import exact_quantiles
from wellspring.operators.registry import registry_latest
from wellspring.operators.samples import keyed_results
from wellspring.session import remove_stage, stage


def detection_labels(samples: DataFrame, analytes: Sequence[str] = MAIN_PFAS) -> DataFrame:
    """Per sampled PWSID: Label 1 if any result of the listed analytes is a detection."""
    hit = F.col("Contaminant").isin(*analytes) & (detected_flag() == 1)
    return keyed_results(samples).groupBy("PWSID").agg(F.max(hit.cast("int")).alias("Label"))


def _one_hot(c: str, values: Sequence[str], prefix: str) -> list:
    return [(F.col(c) == F.lit(v)).cast("double").alias(f"{prefix}_{v}") for v in values] + [
        F.col(c).isNull().cast("double").alias(f"{prefix}_missing")
    ]


def registry_features(registry: DataFrame) -> DataFrame:
    """Per registered PWSID, numeric features of its latest registry row."""
    latest = registry_latest(registry)
    pop = to_number("POPULATION_SERVED_COUNT")
    conn = to_number("SERVICE_CONNECTIONS_COUNT")
    return latest.select(
        "PWSID",
        F.log1p(F.when(pop > 0, pop).otherwise(F.lit(0.0))).alias("log_population"),
        F.log1p(F.when(conn > 0, conn).otherwise(F.lit(0.0))).alias("log_connections"),
        *_one_hot("GW_SW_CODE", ["GW", "SW"], "source"),
        *_one_hot("PWS_TYPE_CODE", ["CWS", "NTNCWS", "TNCWS"], "type"),
        (F.col("PWS_ACTIVITY_CODE") == F.lit("A")).cast("double").alias("active"),
    )


def sampling_features(samples: DataFrame) -> DataFrame:
    """Per sampled PWSID: share of large-system rows and of each facility water type."""
    rows = samples.filter(F.col("PWSID").isNotNull())
    n = F.count(F.lit(1))
    return rows.groupBy("PWSID").agg(
        (F.sum((F.col("Size") == "L").cast("double")) / n).alias("large"),
        *[(F.sum((F.col("FacilityWaterType") == t).cast("double")) / n).alias(f"water_{t}")
          for t in ("GW", "SW", "GU", "MX")],
    )


def survey_feature_columns(features: DataFrame) -> DataFrame:
    return features.select(
        "PWSID",
        *_one_hot("PriorPFAS", ["Yes", "DK", "No"], "prior"),
        *_one_hot("KnownPFASSources", ["Yes", "DK", "No"], "known"),
        *[F.col(c).cast("double").alias(c) for c in SOURCE_COLUMNS],
        F.col("HasPFASTreatment").cast("double").alias("treated"),
        F.lit(1.0).alias("surveyed"),
    )


def _assemble(df: DataFrame, exclude: Sequence[str]) -> tuple[list[str], DataFrame]:
    cols = [c for c in df.columns if c not in exclude]
    return cols, df.fillna(0.0, subset=cols)


def risk_pipeline(cols: list[str]) -> Pipeline:
    """Assemble, standardise and fit a regularised logistic regression on ``Label``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="Label", regParam=0.01, maxIter=200),
    ])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``Score``, the fitted probability of a detection."""
    return model.transform(df).withColumn("Score", vector_to_array("probability")[1])


def risk_training_data(samples: DataFrame, features: DataFrame, registry: DataFrame) -> tuple[list[str], DataFrame]:
    """Feature column names and one labelled row per sampled system."""
    data = (
        detection_labels(samples).join(sampling_features(samples), "PWSID", "left")
        .join(survey_feature_columns(features), "PWSID", "left")
        .join(registry_features(registry), "PWSID", "left")
    )
    cols, data = _assemble(data, ["PWSID", "Label"])
    return cols, data.withColumn("Label", F.col("Label").cast("double"))


def detection_risk(samples: DataFrame, features: DataFrame, registry: DataFrame,
                   model_path: str | None = None) -> DataFrame:
    """Per sampled PWSID: Label and a fitted probability of detecting a main PFAS.

    Features: survey answers and flags, sampled size and facility water
    types, and registry population, connections, source and system type.
    The fitted pipeline is saved to ``model_path`` when given.
    """
    cols, data = risk_training_data(samples, features, registry)
    model = risk_pipeline(cols).fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    return score(model, data).select("PWSID", F.col("Label").cast("int").alias("Label"), "Score")


def unsampled_system_risk(samples: DataFrame, registry: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per registry system never sampled: a predicted detection risk from registry attributes alone.

    The model learns from sampled systems (their labels and the same
    registry features), then scores the rest; Rank orders them by risk.
    """
    feats = registry_features(registry)
    labels = detection_labels(samples)
    cols, train = _assemble(labels.join(feats, "PWSID", "inner"), ["PWSID", "Label"])
    model = risk_pipeline(cols).fit(train.withColumn("Label", F.col("Label").cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    sampled = samples.filter(F.col("PWSID").isNotNull()).select("PWSID").distinct()
    unsampled = feats.join(sampled, "PWSID", "left_anti").fillna(0.0, subset=cols)
    names = registry_latest(registry).select("PWSID", "PWS_NAME", "PRIMACY_AGENCY_CODE")
    scored = score(model, unsampled).select("PWSID", "Score").join(names, "PWSID", "left")
    return scored.select("PWSID", "PWS_NAME", "PRIMACY_AGENCY_CODE", "Score")


def system_anomaly_scores(located: DataFrame, registry: DataFrame, min_peers: int = 3,
                          floor: float = 0.1) -> DataFrame:
    """Per (PWSID, Contaminant, Zip3): how far a system's mean in µg/L sits from similar systems nearby.

    Peers have results for the same contaminant in the same ZIP prefix and the
    same water source type in the registry; systems without a type are peers
    of each other.  The score is a robust z-score of ln(MeanConcentration):
    (value - peer median) / (1.4826 * peer MAD), with the scale floored at
    ``floor`` (in natural-log units) so identical peers do not divide by
    zero.  Medians and MADs are exact and distributed.  Every row of
    ``located`` is returned; the score is null where the mean is null or not
    positive, or with fewer than ``min_peers`` peers.
    """
    keys = ["Zip3", "Contaminant", "_type"]
    reg = registry_latest(registry).select(
        "PWSID", F.col("GW_SW_CODE").alias("WaterSourceType"),
        to_number("POPULATION_SERVED_COUNT").alias("PopulationServed"))
    mean = F.col("MeanConcentration")
    rows = (
        located.join(reg, "PWSID", "left")
        .withColumn("_type", F.coalesce("WaterSourceType", F.lit("")))
        .withColumn("_log", F.when(mean > 0, F.log(mean)))
    )
    rows, path = stage(located.sparkSession, rows, "peer_means")  # results are read once
    med = exact_quantiles(rows, keys, "_log", [0.5]).select(*keys, F.col("n").alias("_n"), F.col("q")[0].alias("_med"))
    dev, _ = stage(located.sparkSession, rows.join(med, keys, "left").withColumn("_ad", F.abs(F.col("_log") - F.col("_med"))), "deviations")
    remove_stage(located.sparkSession, path)
    mad = exact_quantiles(dev, keys, "_ad", [0.5]).select(*keys, F.col("q")[0].alias("_mad"))
    scale = F.greatest(F.lit(1.4826) * F.col("_mad"), F.lit(floor))
    return dev.join(mad, keys, "left").select(
        "PWSID", "Contaminant", "Zip3", "MeanConcentration",
        F.exp("_med").alias("PeerMedian"), F.coalesce("_n", F.lit(0)).alias("NumPeers"),
        F.when(F.col("_n") >= min_peers, (F.col("_log") - F.col("_med")) / scale).alias("AnomalyScore"),
        "WaterSourceType", "PopulationServed",
    )
