"""Physical plans: built-in expressions only, no cartesian products, pruned scans, partitioned windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from wellspring.plans import jobs

LAZY = [
    "sample_summary", "impute_non_detects", "area_bridge", "area_state_lookup", "located_summary",
    "survey_features", "registry_weights", "detections_by_contaminant", "contaminant_coverage",
    "rare_contaminant_filter", "full_coverage_systems", "drop_unresolved_states", "area_null_counts",
    "area_cardinality", "area_population_summary", "weighted_area_concentration", "duplicate_results",
    "correction_history", "unlocated_systems", "unweighted_systems", "zip_code_validation",
    "survey_vocabulary_check", "registry_duplicates", "mixed_units_check", "mrl_mismatch", "late_results",
    "population_exposed", "state_contaminant_summary", "top_systems_by_concentration", "concentration_quantiles",
    "detection_rate_by_system_type", "detections_by_sample_event", "source_type_association",
    "unit_harmonized_summary", "treatment_comparison", "contaminant_cooccurrence", "monthly_detection_trend",
    "reporting_latency", "first_detection", "repeat_detections", "zip3_rank_within_state", "system_profile",
    "sample_point_summary", "total_pfas_per_sample", "threshold_exceedances", "approx_concentration_quantiles",
    "approx_distinct_systems_per_zip3", "approx_heavy_systems", "stratified_result_sample", "kaplan_meier_mean",
    "ros_imputed_summary", "systems_above_limits", "hazard_index",
]
# One row per contaminant is ranked by a global window.
GLOBAL_WINDOW_OK = {"detections_by_contaminant"}


def plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, folder, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, folder))
    assert "EvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    if name not in GLOBAL_WINDOW_OK:
        for line in text.splitlines():
            m = re.search(r"\bWindow \[.*?\], \[(.*?)\], \[", line)
            if m:
                assert m.group(1).strip(), line


def test_summary_scan_reads_only_needed_columns(spark, folder):
    text = plan(jobs.sample_summary_job(spark, folder), "formatted")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "SamplePointName" not in schema and "SampleID" not in schema and "ReportedAt" not in schema
    assert "PushedFilters: [IsNotNull(PWSID), IsNotNull(Contaminant)]" in text


def test_top_k_limits_each_partition_before_the_shuffle(spark, folder):
    assert "WindowGroupLimit" in plan(jobs.top_systems_by_concentration_job(spark, folder))
