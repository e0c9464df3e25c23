"""Analyses over results, systems and areas.

Results are reduced per system (or per sample) before anything is joined, so
the joins and final groupings run on summarised rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.config import DEFAULT_THRESHOLDS, HAZARD_INDEX_LEVELS, LATE_AFTER_DAYS, MAXIMUM_LEVELS, SOURCE_CODES
from wellspring.functions.columns import collection_day, detected_flag, month_start, to_number, utc_date
from wellspring.functions.ordered import exact_quantiles
from wellspring.operators.geography import area_bridge
from wellspring.operators.quality import dated_results
from wellspring.operators.registry import population_or_zero, registry_latest, system_population
from wellspring.operators.samples import harmonized_results, keyed_results


def detecting_systems(samples: DataFrame) -> DataFrame:
    """Per (Contaminant, PWSID): 1 if any result is a detection, else 0."""
    return (
        keyed_results(samples)
        .groupBy("Contaminant", "PWSID")
        .agg(F.max(detected_flag()).alias("Detecting"))
    )


def population_exposed(samples: DataFrame, registry: DataFrame) -> DataFrame:
    """Per contaminant: systems with results, detecting systems and the population they serve."""
    per_system = population_or_zero(detecting_systems(samples), system_population(registry))
    return per_system.groupBy("Contaminant").agg(
        F.count(F.lit(1)).alias("NumSystems"),
        F.sum("Detecting").cast("bigint").alias("NumDetectingSystems"),
        F.sum(F.when(F.col("Detecting") == 1, F.col("Population")).otherwise(F.lit(0.0))).alias("PopulationDetecting"),
    )


def state_contaminant_summary(system: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (State, Contaminant) of the system table, each system counted once."""
    per_system = system.groupBy("State", "Contaminant", "PWSID").agg(
        F.max((F.col("NumDetections") > 0).cast("int")).alias("Detecting")
    )
    per_system = population_or_zero(per_system, system_population(registry))
    return per_system.groupBy("State", "Contaminant").agg(
        F.count(F.lit(1)).alias("NumSystems"),
        F.sum("Detecting").cast("bigint").alias("NumDetectingSystems"),
        F.sum(F.when(F.col("Detecting") == 1, F.col("Population")).otherwise(F.lit(0.0))).alias("PopulationDetecting"),
    )


def detected_values(samples: DataFrame) -> DataFrame:
    """Detections with a measured value, in µg/L (``ValueUgL``)."""
    return harmonized_results(samples).filter((F.col("_d") == 1) & F.col("ValueUgL").isNotNull())


def top_systems_by_concentration(samples: DataFrame, k: int = 10) -> DataFrame:
    """Per contaminant, the ``k`` systems with the highest measured value (ties by PWSID).

    The rank filter becomes a per-partition group limit before the shuffle,
    so each task sends at most ``k`` systems per contaminant.
    """
    per_system = detected_values(samples).groupBy("Contaminant", "PWSID").agg(F.max("ValueUgL").alias("MaxValue"))
    w = Window.partitionBy("Contaminant").orderBy(F.col("MaxValue").desc(), F.col("PWSID").asc())
    return (
        per_system.withColumn("Rank", F.row_number().over(w))
        .filter(F.col("Rank") <= k)
        .select("Contaminant", F.col("Rank").cast("int").alias("Rank"), "PWSID", "MaxValue")
    )


QUANTILES = (0.5, 0.9, 0.95, 0.99)


def concentration_quantiles(samples: DataFrame, probs: Sequence[float] = QUANTILES) -> DataFrame:
    """Per contaminant, exact interpolated quantiles of detected values in µg/L, and the maximum."""
    values = detected_values(samples).select("Contaminant", "ValueUgL")
    q = exact_quantiles(values, ["Contaminant"], "ValueUgL", probs)
    mx = values.groupBy("Contaminant").agg(F.max("ValueUgL").alias("MaxValue"))
    return q.join(mx, "Contaminant").select(
        "Contaminant", F.col("n").alias("NumValues"),
        *[F.col("q")[i].alias(f"P{round(p * 100)}") for i, p in enumerate(probs)],
        "MaxValue",
    )


def detection_rates(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Results, detections and detection rate per group; null keys form groups of their own."""
    return (
        keyed_results(samples)
        .withColumn("_d", detected_flag())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("NumResults"), F.sum("_d").cast("bigint").alias("NumDetections"))
        .withColumn("DetectionRate", F.col("NumDetections") / F.col("NumResults"))
    )


def detection_rate_by_system_type(samples: DataFrame) -> DataFrame:
    return detection_rates(samples, ["Size", "FacilityWaterType", "Contaminant"])


def detections_by_sample_event(samples: DataFrame) -> DataFrame:
    return detection_rates(samples, ["SampleEventCode", "Contaminant"])


def monthly_detection_trend(samples: DataFrame) -> DataFrame:
    """Per collection month and contaminant: results, detections and rate."""
    dated = keyed_results(samples).withColumn("_day", collection_day()).filter(F.col("_day").isNotNull())
    return detection_rates(dated.withColumn("Month", month_start("_day")), ["Month", "Contaminant"])


def source_type_association(samples: DataFrame, features: DataFrame,
                            codes: Sequence[tuple[str, str]] = SOURCE_CODES) -> DataFrame:
    """Per (source code, contaminant): detection among systems reporting the source versus not.

    One aggregation per contaminant computes all codes' counts as
    conditional sums; the unpivot then runs on one row per contaminant.
    """
    flags = [name for _, name in codes]
    per_system = detecting_systems(samples).join(features.select("PWSID", *flags), "PWSID", "inner")
    d = F.col("Detecting") == 1
    aggs = []
    for _, name in codes:
        f = F.col(name) == 1
        nf = F.col(name) == 0
        aggs += [
            F.sum(f.cast("bigint")).alias(f"{name}__ws"),
            F.sum((f & d).cast("bigint")).alias(f"{name}__wsd"),
            F.sum(nf.cast("bigint")).alias(f"{name}__wo"),
            F.sum((nf & d).cast("bigint")).alias(f"{name}__wod"),
        ]
    wide = per_system.groupBy("Contaminant").agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(code).alias("SourceCode"),
            F.col(f"{name}__ws").alias("WithSource"),
            F.col(f"{name}__wsd").alias("WithSourceDetecting"),
            F.col(f"{name}__wo").alias("WithoutSource"),
            F.col(f"{name}__wod").alias("WithoutSourceDetecting"),
        )
        for code, name in codes
    ])).alias("_s")
    long = wide.select("Contaminant", stack).select("Contaminant", "_s.*").select("SourceCode", "Contaminant", "WithSource", "WithSourceDetecting", "WithoutSource",
                       "WithoutSourceDetecting")
    with_rate = F.try_divide(F.col("WithSourceDetecting").cast("double"), F.col("WithSource").cast("double"))
    without_rate = F.try_divide(F.col("WithoutSourceDetecting").cast("double"), F.col("WithoutSource").cast("double"))
    return long.withColumn("Lift", F.try_divide(with_rate, without_rate))


def treatment_comparison(harmonized_summary: DataFrame, features: DataFrame) -> DataFrame:
    """Per (Contaminant, HasPFASTreatment): systems, mean of means and share detecting."""
    rows = harmonized_summary.join(features.select("PWSID", "HasPFASTreatment"), "PWSID", "left").withColumn(
        "HasPFASTreatment", F.coalesce(F.col("HasPFASTreatment"), F.lit(0)).cast("int")
    )
    return rows.groupBy("Contaminant", "HasPFASTreatment").agg(
        F.count(F.lit(1)).alias("NumSystems"),
        F.avg("MeanConcentration").alias("MeanOfMeans"),
        F.avg((F.col("NumDetections") > 0).cast("double")).alias("DetectingShare"),
    )


def contaminant_cooccurrence(samples: DataFrame) -> DataFrame:
    """Per pair of contaminants (A < B), the number of samples detecting both.

    Each sample is reduced to its sorted set of detected contaminants
    (bounded by the analyte list), identical sets are counted together, and
    pairs are formed once per distinct set with that count as weight.
    """
    per_sample = (
        keyed_results(samples)
        .filter(detected_flag() == 1)
        .groupBy("SampleID")
        .agg(F.array_sort(F.collect_set("Contaminant")).alias("_set"))
        .filter(F.size("_set") >= 2)
        .groupBy("_set")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("_set") - 1),
        lambda i: F.transform(F.slice("_set", i + 1, F.size("_set")),
                              lambda b: F.struct(F.element_at("_set", i).alias("a"), b.alias("b"))),
    ))
    return (
        per_sample.select(F.explode(pairs).alias("_p"), "_n")
        .groupBy(F.col("_p.a").alias("ContaminantA"), F.col("_p.b").alias("ContaminantB"))
        .agg(F.sum("_n").cast("bigint").alias("NumSamples"))
    )


def reporting_latency(samples: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC month of arrival: results, median and max lag in days, late results."""
    dated = dated_results(samples).withColumn("ReportMonth", month_start(utc_date("ReportedAt")))
    stats = dated.groupBy("ReportMonth").agg(
        F.count(F.lit(1)).alias("NumResults"),
        F.max("LagDays").alias("MaxLagDays"),
        F.sum((F.col("LagDays") > late_after).cast("bigint")).alias("NumLate"),
    )
    med = exact_quantiles(dated, ["ReportMonth"], "LagDays", [0.5]).select(
        "ReportMonth", F.col("q")[0].alias("MedianLagDays")
    )
    return stats.join(med, "ReportMonth", "left").select(
        "ReportMonth", "NumResults", "MedianLagDays", F.col("MaxLagDays").cast("int"), "NumLate"
    )


def first_detection(samples: DataFrame) -> DataFrame:
    """Per (PWSID, Contaminant): first collection day of a detection and its first arrival."""
    det = keyed_results(samples).filter(detected_flag() == 1).withColumn("_day", collection_day())
    return (
        det.groupBy("PWSID", "Contaminant")
        .agg(F.min("_day").alias("FirstDetectionDay"), F.min("ReportedAt").alias("FirstReportedAt"))
        .filter(F.col("FirstDetectionDay").isNotNull())
    )


def repeat_detections(samples: DataFrame) -> DataFrame:
    """Systems that detected a contaminant in two or more sample events."""
    return (
        keyed_results(samples)
        .filter((detected_flag() == 1) & F.col("SampleEventCode").isNotNull())
        .groupBy("PWSID", "Contaminant")
        .agg(F.array_sort(F.collect_set("SampleEventCode")).alias("Events"))
        .withColumn("NumEvents", F.size("Events").cast("bigint"))
        .filter(F.col("NumEvents") >= 2)
        .select("PWSID", "Contaminant", "NumEvents", "Events")
    )


def zip3_rank_within_state(area: DataFrame) -> DataFrame:
    """Rank ZIP prefixes within (State, Contaminant) by weighted mean concentration (1, 1, 3)."""
    w = Window.partitionBy("State", "Contaminant").orderBy(F.col("MeanConcentration").desc())
    return (
        area.filter(F.col("State").isNotNull() & F.col("MeanConcentration").isNotNull())
        .select("State", "Contaminant", "Zip3", "MeanConcentration")
        .withColumn("Rank", F.rank().over(w).cast("int"))
    )


def system_profile(samples: DataFrame, zips: DataFrame, features: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per sampled system: registry facts, ZIP reach, results, detected contaminants, answers.

    Results reduce per (PWSID, Contaminant) first, so counting distinct
    detected contaminants needs no distinct aggregate.
    """
    per_pair = (
        samples.filter(F.col("PWSID").isNotNull())
        .groupBy("PWSID", "Contaminant")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(detected_flag()).alias("_det"))
    )
    per_system = per_pair.groupBy("PWSID").agg(
        F.sum("_n").cast("bigint").alias("NumResults"),
        F.sum(F.when(F.col("Contaminant").isNotNull() & (F.col("_det") == 1), 1).otherwise(0))
        .cast("bigint").alias("NumContaminantsDetected"),
    )
    reach = area_bridge(zips).groupBy("PWSID").agg(F.count(F.lit(1)).alias("NumZip3"))
    reg = registry_latest(registry).select(
        "PWSID", "PWS_NAME", to_number("POPULATION_SERVED_COUNT").alias("PopulationServed"),
        F.col("GW_SW_CODE").alias("WaterSourceType"),
    )
    return (
        per_system.join(reg, "PWSID", "left")
        .join(reach, "PWSID", "left")
        .join(features.select("PWSID", "PriorPFAS", "HasPFASTreatment"), "PWSID", "left")
        .select(
            "PWSID", "PWS_NAME", "PopulationServed", "WaterSourceType",
            F.coalesce(F.col("NumZip3"), F.lit(0)).cast("bigint").alias("NumZip3"),
            "NumResults", "NumContaminantsDetected", "PriorPFAS",
            F.coalesce(F.col("HasPFASTreatment"), F.lit(0)).cast("int").alias("HasPFASTreatment"),
        )
    )


def total_pfas_per_sample(samples: DataFrame) -> DataFrame:
    """Per sample: PWSID, detected contaminants and the sum of their highest values in µg/L.

    Exact repeats change neither a contaminant's highest value nor the count.
    """
    rows = harmonized_results(samples)
    per_contaminant = rows.groupBy("SampleID", "Contaminant").agg(
        F.min("PWSID").alias("_pwsid"),
        F.max(F.when(F.col("_d") == 1, F.col("ValueUgL"))).alias("_max"),
    )
    return per_contaminant.groupBy("SampleID").agg(
        F.min("_pwsid").alias("PWSID"),
        F.count("_max").alias("NumDetected"),
        F.coalesce(F.sum("_max"), F.lit(0.0)).alias("TotalPFAS"),
    )


def threshold_exceedances(samples: DataFrame, thresholds: Mapping[str, float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Detections above a per-contaminant threshold in µg/L."""
    limit = None
    for name, value in thresholds.items():
        cond = F.col("Contaminant") == F.lit(name)
        limit = F.when(cond, F.lit(float(value))) if limit is None else limit.when(cond, F.lit(float(value)))
    rows = harmonized_results(samples).withColumn("Threshold", limit)
    return rows.filter(
        (F.col("_d") == 1) & F.col("Threshold").isNotNull() & (F.col("ValueUgL") > F.col("Threshold"))
    ).select("SampleID", "PWSID", "Contaminant", "ValueUgL", "Threshold", "ReportedAt")


def systems_above_limits(samples: DataFrame, registry: DataFrame,
                         limits: Mapping[str, float] = MAXIMUM_LEVELS) -> DataFrame:
    """Per regulated contaminant: systems whose mean concentration exceeds its limit, and the people they serve.

    The mean is the system's average in µg/L with non-detects counted as zero,
    as compliance averages do.  Population comes
    from the system's current registry row (0 when unknown).
    """
    limit = None
    for name, value in limits.items():
        cond = F.col("Contaminant") == F.lit(name)
        limit = F.when(cond, F.lit(float(value))) if limit is None else limit.when(cond, F.lit(float(value)))
    rows = harmonized_results(samples).withColumn("LimitUgL", limit).filter(F.col("LimitUgL").isNotNull())
    value = F.when(F.col("_d") == 1, F.col("ValueUgL")).otherwise(F.lit(0.0))
    rows = rows.groupBy("PWSID", "Contaminant").agg(F.avg(value).alias("MeanConcentration"), F.max("LimitUgL").alias("LimitUgL"))
    rows = population_or_zero(rows, system_population(registry))
    above = F.col("MeanConcentration") > F.col("LimitUgL")
    return rows.groupBy("Contaminant").agg(
        F.max("LimitUgL").alias("LimitUgL"),
        F.count(F.lit(1)).alias("NumSystems"),
        F.sum(above.cast("bigint")).alias("NumAbove"),
        F.sum(F.when(above, F.col("Population")).otherwise(F.lit(0.0))).alias("PopulationAbove"),
        F.sum("Population").alias("PopulationServed"),
    )


def hazard_index(samples: DataFrame, levels: Mapping[str, float] = HAZARD_INDEX_LEVELS) -> DataFrame:
    """Per system: the mixture Hazard Index and whether it exceeds 1.

    Each component's concentration is the system's mean in µg/L with
    non-detects counted as zero (as compliance averages treat results below
    the reporting level), divided by its health-based level; the index sums
    the components the system reported.  One row per system with results for
    any component.
    """
    level = None
    for name, value in levels.items():
        cond = F.col("Contaminant") == F.lit(name)
        level = F.when(cond, F.lit(float(value))) if level is None else level.when(cond, F.lit(float(value)))
    rows = harmonized_results(samples).withColumn("_level", level).filter(F.col("_level").isNotNull())
    value = F.when(F.col("_d") == 1, F.col("ValueUgL")).otherwise(F.lit(0.0))
    per = rows.groupBy("PWSID", "Contaminant").agg(F.avg(value).alias("_mean"), F.max("_level").alias("_level"))
    per = per.withColumn("_ratio", F.col("_mean") / F.col("_level"))
    ratios = [F.max(F.when(F.col("Contaminant") == F.lit(n), F.col("_ratio"))).alias(
        "Ratio_" + n.replace("-", "")) for n in levels]
    out = per.groupBy("PWSID").agg(
        F.count(F.lit(1)).alias("NumComponents"), *ratios, F.sum("_ratio").alias("HazardIndex"))
    return out.withColumn("Exceeds", F.coalesce((F.col("HazardIndex") > 1).cast("int"), F.lit(0)))
