"""Per-result imputation and per-system summaries of lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.config import IMPUTATION_DIVISOR, NON_DETECT_SIGN, VALID_UNITS
from wellspring.functions.aggregates import first_non_null
from wellspring.functions.columns import detected_flag, imputed_value, in_ugl, is_non_detect
from wellspring.sources.tables import ORDER


def keyed_results(samples: DataFrame) -> DataFrame:
    """Results with both a water system and a contaminant; grouping drops the rest."""
    return samples.filter(F.col("PWSID").isNotNull() & F.col("Contaminant").isNotNull())


def impute_non_detects(samples: DataFrame, marker: str = NON_DETECT_SIGN,
                       divisor: float = IMPUTATION_DIVISOR) -> DataFrame:
    """Per result: ``Value`` (a non-detect becomes MRL / divisor) and ``Detected`` (0 or 1).

    Only the sign decides: ``<`` is a non-detect whatever value was reported,
    and every other sign, null included, is a detection.
    """
    return samples.select(
        "SampleID", "PWSID", "Contaminant", "MRL", "Units", "AnalyticalResultsSign",
        imputed_value(marker=marker, divisor=divisor).alias("Value"),
        detected_flag(marker=marker).alias("Detected"),
    )


def summarize_samples(samples: DataFrame, order: str = ORDER,
                      marker: str = NON_DETECT_SIGN, divisor: float = IMPUTATION_DIVISOR) -> DataFrame:
    """One row per water system and contaminant.

    Mean and max of the imputed values (nulls skipped), the detection rate,
    result and detection counts, and the first non-null MRL, Units and State in
    input order, each chosen on its own.  Units are never converted.
    """
    rows = keyed_results(samples).select(
        "PWSID", "Contaminant", "MRL", "Units", "State", order,
        imputed_value(marker=marker, divisor=divisor).alias("_v"),
        detected_flag(marker=marker).alias("_d"),
    )
    return rows.groupBy("PWSID", "Contaminant").agg(
        F.avg("_v").alias("MeanConcentration"),
        F.max("_v").alias("MaxConcentration"),
        first_non_null("MRL", order).alias("MRL"),
        first_non_null("Units", order).alias("Units"),
        (F.sum("_d") / F.count(F.lit(1))).alias("DetectionRate"),
        F.count(F.lit(1)).alias("NumSamples"),
        F.sum("_d").cast("bigint").alias("NumDetections"),
        first_non_null("State", order).alias("State"),
    )


def harmonized_results(samples: DataFrame, marker: str = NON_DETECT_SIGN,
                       divisor: float = IMPUTATION_DIVISOR) -> DataFrame:
    """Keyed results in known units, with MRL and value converted to µg/L.

    Adds ``MRLugL``, ``ValueUgL`` (the measured value), ``ImputedUgL`` (a
    non-detect at converted MRL / divisor) and ``_d`` (the detection flag).
    Rows with unknown or null units are dropped.
    """
    mrl = in_ugl("MRL")
    value = in_ugl("AnalyticalResultValue")
    return (
        keyed_results(samples)
        .withColumn("MRLugL", mrl)
        .withColumn("ValueUgL", value)
        .filter(F.col("Units").isin(*VALID_UNITS))
        .withColumn("ImputedUgL", F.when(is_non_detect(marker=marker), F.col("MRLugL") / F.lit(divisor))
                    .otherwise(F.col("ValueUgL")))
        .withColumn("_d", detected_flag(marker=marker))
    )


def unit_harmonized_summary(samples: DataFrame) -> DataFrame:
    """Per system and contaminant, the summary in µg/L (rows in unknown units left out)."""
    return harmonized_results(samples).groupBy("PWSID", "Contaminant").agg(
        F.avg("ImputedUgL").alias("MeanConcentration"),
        F.max("ImputedUgL").alias("MaxConcentration"),
        F.count(F.lit(1)).alias("NumSamples"),
        F.sum("_d").cast("bigint").alias("NumDetections"),
        (F.sum("_d") / F.count(F.lit(1))).alias("DetectionRate"),
    )


def mean_in_ugl(samples: DataFrame) -> DataFrame:
    """Per system and contaminant, the imputed mean in µg/L; null when no result has a value in known units."""
    return keyed_results(samples).groupBy("PWSID", "Contaminant").agg(
        F.avg(in_ugl(imputed_value())).alias("MeanConcentration"))


def sample_point_summary(samples: DataFrame) -> DataFrame:
    """Per sample point and contaminant: imputed mean and max, counts and detection rate."""
    rows = keyed_results(samples).select(
        "PWSID", "FacilityID", "SamplePointID", "Contaminant",
        imputed_value().alias("_v"), detected_flag().alias("_d"),
    )
    return rows.groupBy("PWSID", "FacilityID", "SamplePointID", "Contaminant").agg(
        F.avg("_v").alias("MeanConcentration"),
        F.max("_v").alias("MaxConcentration"),
        F.count(F.lit(1)).alias("NumSamples"),
        F.sum("_d").cast("bigint").alias("NumDetections"),
        (F.sum("_d") / F.count(F.lit(1))).alias("DetectionRate"),
    )
