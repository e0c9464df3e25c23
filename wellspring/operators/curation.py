"""One current, consistently named and measured result per sample and analyte."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.config import VALID_UNITS
from wellspring.functions.columns import collection_day, detected_flag, in_ugl
from wellspring.sources.tables import ORDER

CURATED_COLUMNS = (
    "SampleID", "Contaminant", "PWSID", "FacilityID", "SamplePointID", "SampleEventCode", "CollectionDay",
    "Detected", "ValueUgL", "MRLUgL", "State", "ReportedAt",
)


def folded_name(c: str) -> F.Column:
    """A name without surrounding spaces and with A-Z in lower case; other letters stay."""
    return F.translate(F.trim(F.col(c)), string.ascii_uppercase, string.ascii_lowercase)


def checked_results(samples: DataFrame, analytes: DataFrame) -> DataFrame:
    """Results with ``Analyte``, their published name, and ``Reason``, why a row is rejected (else null).

    An exact name wins over one that differs in case or surrounding spaces;
    of several such names the smallest is taken.
    """
    names = analytes.filter(F.col("Contaminant").isNotNull())
    exact = names.select("Contaminant", F.col("Contaminant").alias("_exact")).distinct()
    folded = names.groupBy(folded_name("Contaminant").alias("_folded")).agg(F.min("Contaminant").alias("_similar"))
    named = (
        samples.withColumn("_folded", folded_name("Contaminant"))
        .join(exact, "Contaminant", "left").join(folded, "_folded", "left")
        .withColumn("Analyte", F.coalesce("_exact", "_similar"))
    )
    reason = (
        F.when(F.col("PWSID").isNull(), "missing_pwsid")
        .when(F.col("Analyte").isNull(), "unknown_contaminant")
        .when(~F.coalesce(F.col("Units").isin(*VALID_UNITS), F.lit(False)), "bad_units")
    )
    return named.select(*samples.columns, "Analyte", reason.alias("Reason"))


def curate_results(checked: DataFrame, order: str = ORDER) -> DataFrame:
    """The latest accepted row per (SampleID, analyte), in µg/L; ties go to the last in input order."""
    cleaned = {
        "CollectionDay": collection_day(),
        "Detected": detected_flag(),
        "ValueUgL": F.when(detected_flag() == 1, in_ugl("AnalyticalResultValue")),
        "MRLUgL": in_ugl("MRL"),
        "State": F.translate("State", string.ascii_lowercase, string.ascii_uppercase),
        "Contaminant": F.col("Analyte"),
    }
    rows = checked.filter(F.col("Reason").isNull()).withColumns(cleaned)
    latest = F.max_by(F.struct(*CURATED_COLUMNS), F.struct("ReportedAt", order))
    return rows.groupBy("SampleID", "Analyte").agg(latest.alias("_r")).select("_r.*")
