"""Jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

A folder holds ``samples``, ``zips``, ``survey``, ``registry`` and
``analytes`` as parquet.  Jobs whose result is a written table write it
under the session's checkpoint folder (``spark.checkpoint.dir``), at a path
fixed by the input folder, so a rerun replaces the earlier output whole, and
return the table read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.config import MAXIMUM_LEVELS
from wellspring.operators import (
    accounting,
    analysis,
    approx,
    censored,
    compliance,
    curation,
    effects,
    exposure,
    fingerprints,
    graph,
    intervals,
    models,
    panel,
    profile,
    quality,
    smoothing,
    trends,
    unit_slips,
    zip_codes,
)
from wellspring.operators.areas import attach_registry, weighted_area_concentration
from wellspring.operators.geography import (
    area_bridge,
    area_state_lookup,
    attach_areas,
    contaminant_coverage,
    detections_by_contaminant,
    drop_unresolved,
    exclude_contaminants,
    exclude_territories,
)
from wellspring.operators.registry import registry_weights
from wellspring.operators.samples import (
    impute_non_detects,
    mean_in_ugl,
    sample_point_summary,
    summarize_samples,
    unit_harmonized_summary,
)
from wellspring.operators.survey import survey_features
from wellspring.plans import pipeline, releases
from wellspring.schemas import AREA_COLUMNS, AREA_TABLE, SAMPLE_COLUMNS, SYSTEM_TABLE
from wellspring.session import fresh_path, remove_stage, stage, work_path
from wellspring.sources import sinks
from wellspring.sources.delimited import import_files
from wellspring.sources.tables import files_mark, read_table
from wellspring.streaming import incremental, silence
from wellspring.streaming import queries as streams


def folder_tag(folder: str) -> str:
    """A stable name for an input folder, used to place its outputs."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, folder: str, name: str) -> str:
    return work_path(spark, "outputs", folder_tag(folder), name)


def samples_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "samples", with_order=True)


def survey_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey", with_order=True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def located_of(spark: SparkSession, folder: str, summary: DataFrame | None = None) -> DataFrame:
    """Summary rows per ZIP prefix with states resolved (from ``summary`` when given)."""
    summary = summarize_samples(samples_of(spark, folder)) if summary is None else summary
    return pipeline.located_summary(summary, table(spark, folder, "zips"))


def unresolved_located_of(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows per ZIP prefix without state resolution, for results that do not use State."""
    return attach_areas(summarize_samples(samples_of(spark, folder)), area_bridge(table(spark, folder, "zips")))


def staged_summary(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The summary written once, so the state lookup and the main branch share one scan of results."""
    return stage(spark, summarize_samples(samples_of(spark, folder)), "summary")


# Summaries and their building blocks

def sample_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per water system and contaminant: imputed mean and max, detection rate, counts, first MRL/Units/State."""
    return summarize_samples(samples_of(spark, folder))


def impute_non_detects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per lab result: the imputed value and the detection flag."""
    return impute_non_detects(table(spark, folder, "samples"))


def area_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (PWSID, Zip3) pairs of the ZIP file."""
    return area_bridge(table(spark, folder, "zips"))


def area_state_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP prefix, the state used to resolve numeric region codes."""
    located = attach_areas(summarize_samples(samples_of(spark, folder)), area_bridge(table(spark, folder, "zips")))
    return area_state_lookup(located).withColumnRenamed("_area_state", "State")


def located_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The summary copied per ZIP prefix with states resolved, before exclusions."""
    return located_of(spark, folder)


def survey_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row of survey features per surveyed water system."""
    return survey_features(survey_of(spark, folder))


def registry_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric population, connections and water source type per registry row."""
    return registry_weights(table(spark, folder, "registry"))


def detections_by_contaminant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contaminants ranked by detections over located rows, before exclusions."""
    return detections_by_contaminant(unresolved_located_of(spark, folder))


def contaminant_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contaminant rows per (PWSID, Zip3) and whether coverage is complete."""
    return contaminant_coverage(unresolved_located_of(spark, folder))


# System table and its variants

def system_table_rows(spark: SparkSession, folder: str, summary: DataFrame | None = None, **options) -> DataFrame:
    return pipeline.system_rows(located_of(spark, folder, summary), survey_of(spark, folder), **options)


def system_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the system table, write it in the place of earlier output and return it from storage."""
    summary, staged = staged_summary(spark, folder)
    stored = sinks.replace_table(system_table_rows(spark, folder, summary), output_path(spark, folder, "system_table"), sinks.SYSTEM_KEY)
    remove_stage(spark, staged)
    return stored


def rare_contaminant_filter_job(spark: SparkSession, folder: str, min_detections: int = 1000) -> DataFrame:
    """System table with the detection-count rule in place of the fixed exclusion list."""
    return system_table_rows(spark, folder, min_detections=min_detections)


def full_coverage_systems_job(spark: SparkSession, folder: str, n: int = 29) -> DataFrame:
    """System table restricted to (PWSID, Zip3) pairs with all ``n`` contaminants."""
    return system_table_rows(spark, folder, coverage=n)


def drop_unresolved_states_job(spark: SparkSession, folder: str) -> DataFrame:
    """System table rows whose State is known."""
    return drop_unresolved(system_table_rows(spark, folder))


# Area table, its profile and variants

def run_area_pipeline(spark: SparkSession, folder: str, out: str, system: DataFrame | None = None,
                 fmt: str = "csv", system_fmt: str = "parquet") -> DataFrame:
    """The whole job: write the system table, then the area table, then its profile.

    The system table is stored in ``system_fmt``, the area table in ``fmt``.

    Each run replaces the tables under ``out``, so a plain read of their
    folders gives the newest ones, and a rerun after a stop replaces both
    whole.  The area table is computed from the system table as stored, which
    cuts the lineage back to the raw results: the expensive summary runs once
    and a lost executor recomputes from storage, not from the raw scan.
    """
    staged, mark = None, inputs_mark(spark, folder)
    if system is None:
        summary, staged = staged_summary(spark, folder)
        system = system_table_rows(spark, folder, summary)
    registry = table(spark, folder, "registry")
    stored_system = sinks.replace_table(system, f"{out}/system_table", sinks.SYSTEM_KEY, SYSTEM_TABLE, system_fmt)
    if staged:
        remove_stage(spark, staged)
    area = sinks.replace_table(pipeline.area_table(stored_system, registry), f"{out}/area_table", sinks.AREA_KEY, AREA_TABLE, fmt)
    write_profile(area, f"{out}/profile")
    sinks.replace_table(spark.createDataFrame([(mark,)], "Mark string"), f"{out}/inputs")
    return area


def inputs_mark(spark: SparkSession, folder: str) -> str | None:
    """Tells apart the states of the input files that the area table is built from."""
    return files_mark(*[table(spark, folder, name) for name in ("samples", "zips", "survey", "registry")])


def write_profile(area: DataFrame, out: str) -> None:
    """Write shape, null counts, cardinalities and the population summary of an area table, which is read once."""
    area = area.persist()
    parts = {
        "shape": profile.table_shape(area),
        "null_counts": profile.null_counts(area),
        "cardinality": profile.cardinality(area, len(AREA_COLUMNS)),
        "population_summary": profile.describe_numeric(area, "PopulationServed"),
    }
    for name, df in parts.items():
        sinks.replace_table(df, f"{out}/{name}")
    area.unpersist()


def area_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """From raw inputs to the written system table, area table and profile; returns the area table."""
    return run_area_pipeline(spark, folder, output_path(spark, folder, "area_job"))


def area_table_from_files(spark: SparkSession, files: dict[str, str], out: str, multi_line: bool = True) -> DataFrame:
    """The whole job on the programme's delimited files; system and area table are written with a header under ``out``.

    Turn ``multi_line`` off for files without line breaks in quoted text: a
    large file is then read by many tasks instead of one.
    """
    imported = fresh_path(spark, "imported")
    import_files(spark, files, imported, multi_line=multi_line)
    area = run_area_pipeline(spark, imported, out, system_fmt="csv")
    remove_stage(spark, imported)
    return area


def area_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The area table as a lazy plan, for queries built on top of it."""
    return pipeline.area_table(system_table_rows(spark, folder), table(spark, folder, "registry"))


def area_table_preview_job(spark: SparkSession, folder: str, n: int = 50, columns: Sequence[str] | None = None) -> DataFrame:
    """The saved area table read back with its fixed schema: first ``n`` rows in key order, with all or the given ``columns``.

    The table is built first if it is missing, was left unfinished, or is older than a change to its inputs.
    """
    out = output_path(spark, folder, "area_job")
    if not sinks.is_complete(spark, f"{out}/inputs") or spark.read.parquet(f"{out}/inputs").first()[0] != inputs_mark(spark, folder):
        run_area_pipeline(spark, folder, out)
    return sinks.preview(sinks.read_area_table(spark, f"{out}/area_table"), n, columns=columns)


def documented_area_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area table from full-coverage, rule-filtered, state-resolved system rows; written and read back."""
    summary, staged = staged_summary(spark, folder)
    located = located_of(spark, folder, summary)
    system = pipeline.documented_system_rows(located, survey_of(spark, folder))
    area = run_area_pipeline(spark, folder, output_path(spark, folder, "documented_area_job"), system)
    remove_stage(spark, staged)
    return area


def area_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the area table, columns with gaps only."""
    return profile.null_counts(area_rows(spark, folder))


def area_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, distinct ZIP prefixes and contaminants of the area table."""
    return profile.cardinality(area_rows(spark, folder), len(AREA_COLUMNS))


def area_population_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of PopulationServed over area rows."""
    return profile.describe_numeric(area_rows(spark, folder), "PopulationServed")


def row_loss_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and water systems that each exclusion step of the area table removes."""
    return accounting.row_loss_report(
        summarize_samples(samples_of(spark, folder)), table(spark, folder, "zips"), table(spark, folder, "registry"))


def release_comparison_job(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """What results since ``cutoff`` (default: the newest quarter) changed in the area table."""
    return releases.release_comparison(
        spark, samples_of(spark, folder), table(spark, folder, "zips"), table(spark, folder, "registry"),
        output_path(spark, folder, "release_comparison"), cutoff)


def weighted_area_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted mean concentration per (Zip3, Contaminant), no exclusions."""
    return weighted_area_concentration(located_of(spark, folder), table(spark, folder, "registry"))



# Data-quality reports

def duplicate_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines sent more than once, with their number of copies."""
    return quality.duplicate_results(table(spark, folder, "samples"))


def correction_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Results reported in several versions, with first and last arrival."""
    return quality.correction_history(table(spark, folder, "samples"))


def unlocated_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems with results but no usable ZIP code."""
    return quality.unlocated_systems(table(spark, folder, "samples"), table(spark, folder, "zips"))


def unweighted_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems with results that cannot be weighted by population, and why."""
    return quality.unweighted_systems(table(spark, folder, "samples"), table(spark, folder, "registry"))


def zip_code_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP rows that are not plain five-digit codes, classified."""
    return quality.zip_code_validation(table(spark, folder, "zips"))


def survey_vocabulary_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Survey answers outside the expected vocabulary, counted."""
    return quality.survey_vocabulary_check(table(spark, folder, "survey"))


def registry_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems listed more than once in the registry."""
    return quality.registry_duplicates(table(spark, folder, "registry"))


def mixed_units_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """System and contaminant pairs reported in several unit spellings."""
    return quality.mixed_units_check(table(spark, folder, "samples"))


def mrl_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Results whose reporting level differs from the published level."""
    return quality.mrl_mismatch(table(spark, folder, "samples"), table(spark, folder, "analytes"))


def late_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Results reported more than 150 days after collection."""
    return quality.late_results(table(spark, folder, "samples"))


def sample_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate results: write clean rows and quarantined rows (with reason) as two tables.

    Returns every row's identifiers and reason, read back from both tables.
    """
    out = output_path(spark, folder, "quarantine")
    checked = quality.quarantine_reasons(samples_of(spark, folder), table(spark, folder, "analytes"))
    stored, staged = stage(spark, checked, "quarantine_checked")
    clean = sinks.replace_table(stored.filter(F.col("Reason").isNull()).drop("Reason"), f"{out}/clean")
    held = sinks.replace_table(stored.filter(F.col("Reason").isNotNull()), f"{out}/quarantine")
    remove_stage(spark, staged)
    clean = clean.withColumn("Reason", F.lit(None).cast("string"))
    return clean.unionByName(held).select("SampleID", "PWSID", "Contaminant", "ReportedAt", "Reason")


def curated_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one current result per sample and analyte, the rejected rows, and the count of each outcome.

    Every input row is kept, superseded by a later one or rejected.
    """
    out = output_path(spark, folder, "curated_results")
    checked, staged = stage(spark, curation.checked_results(samples_of(spark, folder), table(spark, folder, "analytes")), "checked_results")
    clean = sinks.replace_table(curation.curate_results(checked), f"{out}/clean")
    rejected = sinks.replace_table(checked.filter(F.col("Reason").isNotNull()).select(*SAMPLE_COLUMNS, "Reason"), f"{out}/rejected")
    total, kept, refused = checked.count(), clean.count(), rejected.count()
    remove_stage(spark, staged)
    counts = [("kept", kept), ("superseded", total - kept - refused), ("rejected", refused)]
    sinks.replace_table(spark.createDataFrame(counts, "Outcome string, NumRows bigint"), f"{out}/counts")
    return clean


# Analyses

def population_exposed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant: systems, detecting systems and the population they serve."""
    return analysis.population_exposed(table(spark, folder, "samples"), table(spark, folder, "registry"))


def state_contaminant_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and contaminant: systems, detecting systems and their population."""
    return analysis.state_contaminant_summary(system_table_rows(spark, folder), table(spark, folder, "registry"))


def top_systems_by_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant, the ten systems with the highest measured concentration."""
    return analysis.top_systems_by_concentration(table(spark, folder, "samples"))


def concentration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant, exact quantiles of detected concentrations in µg/L."""
    return analysis.concentration_quantiles(table(spark, folder, "samples"))


def detection_rate_by_system_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rates by system size, facility water type and contaminant."""
    return analysis.detection_rate_by_system_type(table(spark, folder, "samples"))


def detections_by_sample_event_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rates by sample event and contaminant."""
    return analysis.detections_by_sample_event(table(spark, folder, "samples"))


def source_type_association_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detection among systems near each source type versus systems without it."""
    return analysis.source_type_association(table(spark, folder, "samples"), survey_features(survey_of(spark, folder)))


def unit_harmonized_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per system and contaminant summary with every value in µg/L."""
    return unit_harmonized_summary(table(spark, folder, "samples"))


def treatment_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concentrations in systems that treat for PFAS versus those that do not."""
    return analysis.treatment_comparison(
        unit_harmonized_summary(table(spark, folder, "samples")), survey_features(survey_of(spark, folder))
    )


def contaminant_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of contaminants detected together in the same sample."""
    return analysis.contaminant_cooccurrence(table(spark, folder, "samples"))


def monthly_detection_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly detection counts and rates per contaminant."""
    return analysis.monthly_detection_trend(table(spark, folder, "samples"))


def reporting_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lag from collection to arrival per month of arrival."""
    return analysis.reporting_latency(table(spark, folder, "samples"))


def first_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each system first detected each contaminant, and when the news arrived."""
    return analysis.first_detection(table(spark, folder, "samples"))


def repeat_detections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems detecting a contaminant in two or more sample events."""
    return analysis.repeat_detections(table(spark, folder, "samples"))


def zip3_rank_within_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP prefixes ranked within each state by weighted mean concentration."""
    return analysis.zip3_rank_within_state(area_rows(spark, folder))


def system_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sampled system with registry facts, ZIP reach, answers and detections."""
    return analysis.system_profile(
        table(spark, folder, "samples"), table(spark, folder, "zips"),
        survey_features(survey_of(spark, folder)), table(spark, folder, "registry"),
    )


def sample_point_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample point and contaminant summary."""
    return sample_point_summary(table(spark, folder, "samples"))


def total_pfas_per_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of detected PFAS per sample in µg/L."""
    return analysis.total_pfas_per_sample(table(spark, folder, "samples"))


def threshold_exceedances_job(spark: SparkSession, folder: str, thresholds: dict | None = None) -> DataFrame:
    """Detections above per-contaminant thresholds (default PFOA and PFOS at 0.004 µg/L)."""
    if thresholds is None:
        return analysis.threshold_exceedances(table(spark, folder, "samples"))
    return analysis.threshold_exceedances(table(spark, folder, "samples"), thresholds)


def systems_above_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per regulated PFAS: systems whose mean exceeds the maximum contaminant level, and their population."""
    return analysis.systems_above_limits(table(spark, folder, "samples"), table(spark, folder, "registry"))


def exposure_by_area_and_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, and per ZIP prefix within it, the share of people served by systems detecting each contaminant."""
    return exposure.exposure_by_area_and_state(located_of(spark, folder), table(spark, folder, "registry"))


def national_exposure_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant, the people nationwide served by systems that would detect it, with standard errors."""
    return exposure.national_exposure_estimate(table(spark, folder, "samples"), table(spark, folder, "registry"))


def running_annual_averages_job(spark: SparkSession, folder: str, limits: dict | None = None) -> DataFrame:
    """Every sampling point's running annual average per quarter, judged against ``limits`` in µg/L."""
    return compliance.running_annual_averages(samples_of(spark, folder), limits or MAXIMUM_LEVELS)


def adjusted_source_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source type and contaminant, the odds ratio of detection adjusted for all other source types."""
    return effects.adjusted_source_effects(table(spark, folder, "samples"), survey_features(survey_of(spark, folder)))


def pfas_fingerprints_job(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Water systems grouped by their mix of PFAS; each group's mean profile is written beside them."""
    names = [r[0] for r in table(spark, folder, "analytes").select("Contaminant").dropna().distinct().collect()]
    profiles, staged = stage(spark, fingerprints.pfas_profiles(table(spark, folder, "samples"), names), "profiles")
    out = output_path(spark, folder, "pfas_fingerprints")
    clustered = sinks.replace_table(fingerprints.cluster_profiles(profiles, k), f"{out}/systems")
    remove_stage(spark, staged)
    sinks.replace_table(fingerprints.mean_profiles(clustered, names), f"{out}/mean_profiles")
    return clustered.select("PWSID", "TotalPFAS", "TopContaminant", "Cluster")


def hazard_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per system, the PFAS mixture Hazard Index and whether it exceeds 1."""
    return analysis.hazard_index(table(spark, folder, "samples"))


def curated_of(spark: SparkSession, folder: str) -> DataFrame:
    """The current result per sample and analyte, as a lazy plan for reports built on it."""
    return curation.curate_results(curation.checked_results(samples_of(spark, folder), table(spark, folder, "analytes")))


def zip_code_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per five-digit ZIP code, the contaminants that the systems serving it have detected, and how high."""
    return zip_codes.zip_code_report(curated_of(spark, folder), table(spark, folder, "zips"))


def unit_slip_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detections that look 1000 times too high or too low because units were confused."""
    curated, _ = stage(spark, curated_of(spark, folder).select("SampleID", "Contaminant", "PWSID", "Detected", "ValueUgL"), "curated_values")
    return unit_slips.unit_slip_candidates(curated)


def smoothed_detection_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rates per ZIP prefix, steadied by their state's and the nation's rates."""
    exposed, _ = stage(spark, exposure_by_area_and_state_job(spark, folder), "exposure")
    return smoothing.smoothed_detection_rates(exposed)


def concentration_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems where a contaminant rises or falls over time, judged by ranks."""
    return trends.concentration_trends(curated_of(spark, folder))


def quarterly_exposure_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each ZIP prefix's population-weighted exposure per contaminant and quarter, and return it from storage."""
    levels = panel.quarterly_exposure_panel(curated_of(spark, folder), area_bridge(table(spark, folder, "zips")), table(spark, folder, "registry"))
    return sinks.replace_table(levels, output_path(spark, folder, "quarterly_exposure_panel"), ("Zip3", "Contaminant", "Quarter"))


def area_mean_intervals_job(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """95 % confidence intervals of the area table's mean concentrations."""
    located = exclude_territories(exclude_contaminants(located_of(spark, folder)))
    return intervals.area_mean_intervals(attach_registry(located, table(spark, folder, "registry")), seed)


# Stored tables kept current batch by batch

def stream_root(spark: SparkSession, folder: str, name: str) -> str:
    return work_path(spark, "streams", folder_tag(folder), name)


def latest_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections applied: merge results quarter by quarter into a stored current-results table."""
    return incremental.merge_latest_results(spark, samples_of(spark, folder), stream_root(spark, folder, "latest_results"))


def registry_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current registry row per system, upserted quarter by quarter into a stored table."""
    return incremental.merge_registry(spark, table(spark, folder, "registry"), stream_root(spark, folder, "registry"))


def system_table_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """The system table kept current by merging each quarter of results into stored state."""
    return incremental.system_table_incremental(
        spark, samples_of(spark, folder), table(spark, folder, "zips"), survey_of(spark, folder),
        stream_root(spark, folder, "system_table_incremental"),
    )


def stream_ingest_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream results into a table of distinct rows with parsed collection days."""
    return streams.ingest_results(spark, folder, stream_root(spark, folder, "ingest"))


def stream_running_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-system summary of distinct results, kept current from the result stream."""
    return streams.running_summary(spark, folder, stream_root(spark, folder, "running_summary"))


def stream_weekly_detections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results and detections per contaminant from the result stream, very late rows set aside."""
    return streams.weekly_detections(spark, folder, stream_root(spark, folder, "weekly_detections"))


def stream_new_detections_job(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per system and contaminant at its first detection, from the result stream."""
    return streams.new_detection_alerts(spark, folder, stream_root(spark, folder, "new_detections"))


def stream_silent_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per silence of a sampling point whose monitoring is not complete, from the result stream."""
    return silence.silent_point_alerts(spark, folder, stream_root(spark, folder, "silent_points"))


def stream_area_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The area table kept current from the result stream, with static ZIP, survey and registry tables."""
    return streams.area_refresh(
        spark, folder, table(spark, folder, "zips"), survey_of(spark, folder), table(spark, folder, "registry"),
        stream_root(spark, folder, "area_refresh"),
    )


# Graphs, approximations and samples

def system_zip_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems grouped into clusters linked through shared ZIP prefixes."""
    return graph.connected_systems(spark, area_bridge(table(spark, folder, "zips")))


def approx_concentration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant, sketched quantiles of detected concentrations."""
    return approx.approx_concentration_quantiles(table(spark, folder, "samples"))


def approx_distinct_systems_per_zip3_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP prefix, the estimated number of distinct sampled systems."""
    return approx.approx_distinct_systems_per_zip3(table(spark, folder, "samples"), table(spark, folder, "zips"))


def approx_heavy_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """Systems contributing at least 1% of all result rows."""
    return approx.heavy_systems(table(spark, folder, "samples"))


def stratified_result_sample_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of results, at the same rate in every contaminant."""
    return approx.stratified_result_sample(samples_of(spark, folder), 0.01, seed)


# Censored-data estimators

def censored_lognormal_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant, a lognormal fitted with non-detects censored at their reporting level."""
    return censored.censored_lognormal_fit(table(spark, folder, "samples"))


def kaplan_meier_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per contaminant, the Kaplan-Meier mean concentration of left-censored results."""
    return censored.kaplan_meier_mean(table(spark, folder, "samples"))


def ros_imputed_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per system and contaminant, a summary with non-detects imputed by regression on order statistics."""
    return censored.ros_imputed_summary(samples_of(spark, folder))


# Models and scores

def detection_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store a detection-risk model for sampled systems; return each system's label and score."""
    return models.detection_risk(
        table(spark, folder, "samples"), survey_features(survey_of(spark, folder)), table(spark, folder, "registry"),
        work_path(spark, "models", folder_tag(folder), "detection_risk"),
    )


def unsampled_system_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted detection risk for registry systems never sampled."""
    return models.unsampled_system_risk(
        table(spark, folder, "samples"), table(spark, folder, "registry"),
        work_path(spark, "models", folder_tag(folder), "unsampled_risk"),
    )


def system_anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z-scores of each system's mean against similar systems in its ZIP prefix."""
    located = attach_areas(mean_in_ugl(table(spark, folder, "samples")), area_bridge(table(spark, folder, "zips")))
    return models.system_anomaly_scores(located, table(spark, folder, "registry"))
