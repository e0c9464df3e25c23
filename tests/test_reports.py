"""Exposure, compliance, curation and release reports on small made-up rows, and the fitted models' conditions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tests.tables import stamp, write
from wellspring.operators.effects import fit_ridge_logistic
from wellspring.operators.fingerprints import pfas_profiles
from wellspring.plans import jobs


def test_row_losses_follow_the_steps(spark, folder):
    write(folder, "samples", [
        {"PWSID": p, "Contaminant": c, "State": s}
        for p, c, s in [("A", "PFOA", "TX"), ("A", "PFNA", "TX"), ("B", "PFOA", "PR"), ("C", "PFOA", None), ("D", "PFOA", "TX")]
    ])
    write(folder, "zips", [{"PWSID": p, "ZIPCODE": z} for p, z in [("A", "75001"), ("A", "01001"), ("B", "00901"), ("C", "75002")]])
    write(folder, "registry", [
        {"PWSID": "A", "SUBMISSIONYEARQUARTER": q, "POPULATION_SERVED_COUNT": n} for q, n in [("2025Q1", "10"), ("2025Q2", "0")]])
    rows = [tuple(r) for r in jobs.row_loss_report_job(spark, folder).orderBy("StepNo").collect()]
    assert rows == [(1, "no_zip", 7, 1, 1), (2, "contaminant", 6, 2, 0), (3, "territory", 4, 1, 1), (4, "no_population", 5, 3, 1)]


def test_row_losses_of_empty_tables_are_zero(spark, folder):
    for name in ("samples", "zips", "registry"):
        write(folder, name, [])
    rows = jobs.row_loss_report_job(spark, folder).collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 0, 0)] * 4


def test_state_totals_count_a_system_once(spark, folder):
    write(folder, "samples", [
        {"PWSID": "A", "Contaminant": "PFOA", "State": "TX", "AnalyticalResultsSign": "="},
        {"PWSID": "B", "Contaminant": "PFOA", "State": "TX", "AnalyticalResultsSign": "<"}])
    write(folder, "zips", [{"PWSID": p, "ZIPCODE": z} for p, z in [("A", "75001"), ("A", "76001"), ("B", "75001")]])
    write(folder, "registry", [
        {"PWSID": p, "SUBMISSIONYEARQUARTER": "2025Q1", "POPULATION_SERVED_COUNT": n} for p, n in [("A", "30"), ("B", "10")]])
    rows = {r["Zip3"]: tuple(r)[3:] for r in jobs.exposure_by_area_and_state_job(spark, folder).collect()}
    assert rows == {"750": (2, 1, 40.0, 30.0, 0.75), "760": (1, 1, 30.0, 30.0, 1.0), None: (2, 1, 40.0, 30.0, 0.75)}


def test_curated_results_account_for_every_row(spark, folder):
    base = {"SampleID": "s", "PWSID": "A", "Units": "ng/L", "MRL": 4.0, "AnalyticalResultsSign": "=", "State": "tx"}
    write(folder, "analytes", [{"Contaminant": "PFOA"}, {"Contaminant": "PFOS"}])
    write(folder, "samples", [
        base | {"Contaminant": " pfoa ", "AnalyticalResultValue": 8.0, "ReportedAt": stamp(2), "CollectionDate": "02/30/2024"},
        base | {"Contaminant": "PFOA", "AnalyticalResultValue": 9.0, "ReportedAt": stamp(1)},
        base | {"Contaminant": "PFOS", "AnalyticalResultsSign": "<", "AnalyticalResultValue": 4.0, "ReportedAt": stamp(1)},
        base | {"Contaminant": "other", "ReportedAt": stamp(1)},
        base | {"Contaminant": "PFOA", "Units": None, "ReportedAt": stamp(9)},
        base | {"Contaminant": "PFOA", "PWSID": None, "ReportedAt": stamp(9)},
    ])
    rows = {r["Contaminant"]: r for r in jobs.curated_results_job(spark, folder).collect()}
    assert set(rows) == {"PFOA", "PFOS"}
    assert (rows["PFOA"]["ValueUgL"], rows["PFOA"]["CollectionDay"], rows["PFOA"]["State"]) == (0.008, None, "TX")
    assert (rows["PFOS"]["ValueUgL"], rows["PFOS"]["MRLUgL"], rows["PFOS"]["Detected"]) == (None, 0.004, 0)
    out = jobs.output_path(spark, folder, "curated_results")
    counts = dict(map(tuple, spark.read.parquet(f"{out}/counts").collect()))
    assert counts == {"kept": 2, "superseded": 1, "rejected": 3}
    reasons = {r["Reason"] for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert reasons == {"missing_pwsid", "unknown_contaminant", "bad_units"}


def test_running_average_leaves_out_quarters_without_values(spark, folder):
    days = [("a", "01/15/2023", 0.012), ("b", "2023-07-01", 0.001), ("c", "04/01/2024", 0.004)]
    write(folder, "samples", [
        {"SampleID": s, "PWSID": "A", "Contaminant": "PFOA", "Units": "µg/L", "AnalyticalResultsSign": "=",
         "AnalyticalResultValue": v, "CollectionDate": d, "ReportedAt": stamp(0)} for s, d, v in days])
    rows = jobs.running_annual_averages_job(spark, folder).orderBy("Quarter").collect()
    assert [r["Quarter"] for r in rows] == [dt.date(2023, 1, 1), dt.date(2023, 7, 1), dt.date(2024, 4, 1)]
    assert [r["NumQuarters"] for r in rows] == [1, 2, 2]
    assert np.allclose([r["RunningAverage"] for r in rows], [0.012, 0.0065, 0.0025])
    assert [r["Exceeds"] for r in rows] == [1, 1, 0]


def test_release_comparison_with_an_early_cutoff_adds_every_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    changes = jobs.release_comparison_job(spark, folder, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert {r["Change"] for r in changes.select("Change").distinct().collect()} == {"added"}
    assert changes.count() == jobs.area_rows(spark, folder).count()


def test_national_estimate_of_one_stratum(spark, folder):
    write(folder, "samples", [
        {"PWSID": "A", "Contaminant": "PFOA", "AnalyticalResultsSign": "="},
        {"PWSID": "B", "Contaminant": "PFOA", "AnalyticalResultsSign": "<"}])
    write(folder, "registry", [
        {"PWSID": p, "SUBMISSIONYEARQUARTER": "2025Q1", "POPULATION_SERVED_COUNT": n}
        for p, n in [("A", "100"), ("B", "300"), ("C", "400"), ("D", "unknown")]])
    (row,) = jobs.national_exposure_estimate_job(spark, folder).collect()
    assert tuple(row)[1:5] == (2, 200.0, 800.0, 0.25)
    # e = 100 * 0.75 and 300 * -0.25, so (800/400)^2 * (1 - 2/3) * 2 * (75^2 + 75^2)
    assert math.isclose(row["StandardError"], math.sqrt(4 / 3 * 2 * 2 * 75**2))


def test_source_weights_have_a_zero_gradient(spark):
    rng = np.random.default_rng(5)
    patterns = rng.choice(1 << 24, 400, replace=False)
    systems = rng.integers(1, 9, 400)
    hits = rng.binomial(systems, 0.02)
    columns = "Contaminant string, pattern bigint, systems bigint, hits bigint"
    rows = [(name, *map(int, row)) for name in ("A", "B") for row in zip(patterns, systems, hits if name == "A" else systems - hits)]
    rows += [("never", 1, 5, 0), ("always", 1, 5, 5)]
    weights = fit_ridge_logistic(spark.createDataFrame(rows, columns).repartition(3), 24)
    assert weights.keys() == {"A", "B"} and np.allclose(weights["A"], -weights["B"], atol=1e-7)
    w = weights["A"]
    x = np.column_stack([np.ones(400), *[(patterns >> i) & 1 for i in range(24)]])
    gradient = x.T @ (systems / (1 + np.exp(-x @ w)) - hits) + np.r_[0, w[1:]]
    assert np.abs(gradient).max() < 1e-6


def test_source_effects_of_a_separating_flag(spark, folder):
    # Every system near an airport detects PFOA and no other does; the penalty keeps the odds finite.
    write(folder, "samples", [
        {"PWSID": f"S{i}", "Contaminant": c, "AnalyticalResultsSign": "=" if i < 5 and c == "PFOA" else "<"}
        for i in range(10) for c in ("PFOA", "PFOS")])
    write(folder, "survey", [
        {"PWSID": f"S{i}", "AdditionalDataElement": "PotentialPFASSourcesDetail", "Response": "AO" if i < 5 else "none"}
        for i in range(10)])
    rows = {r["SourceCode"]: r for r in jobs.adjusted_source_effects_job(spark, folder).collect()}
    assert len(rows) == 24 and {r["Contaminant"] for r in rows.values()} == {"PFOA"}
    assert rows["AO"]["NumWithSource"] == 5 and 2 < rows["AO"]["OddsRatio"] < math.inf
    assert rows["MB"]["NumWithSource"] == 0 and rows["MB"]["OddsRatio"] == 1.0


def test_no_system_is_nearer_to_another_fingerprint(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clusters = {r["PWSID"]: r["Cluster"] for r in jobs.pfas_fingerprints_job(spark, folder).collect()}
    names = [r["Contaminant"] for r in jobs.table(spark, folder, "analytes").collect()]
    profiles = {r["PWSID"]: r["Profile"] for r in pfas_profiles(jobs.table(spark, folder, "samples"), names).collect()}
    assert set(clusters) == set(profiles)
    points, own = np.array([profiles[p] for p in clusters]), np.array(list(clusters.values()))
    labels = sorted(set(own))
    means = np.array([points[own == c].mean(axis=0) for c in labels])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    to_own = distances[np.arange(len(own)), np.searchsorted(labels, own)]
    assert (to_own - distances.min(axis=1)).max() < 1e-6
    assert (to_own**2).sum() < 0.58 * ((points - points.mean(axis=0)) ** 2).sum()
    stored = spark.read.parquet(jobs.output_path(spark, folder, "pfas_fingerprints") + "/mean_profiles")
    assert stored.count() == len(labels) * len(names)


def test_fingerprints_without_detections_are_empty(spark, folder):
    write(folder, "analytes", [{"Contaminant": "PFOA"}])
    write(folder, "samples", [{"PWSID": "A", "Contaminant": "PFOA", "AnalyticalResultsSign": "<"}])
    assert jobs.pfas_fingerprints_job(spark, folder).collect() == []
