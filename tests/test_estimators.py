"""Graph, approximate, sampled, censored and model queries against brute-force answers."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.tables import stamp, write
from tests.tables import write
from wellspring.functions.normal import normal_quantile
from wellspring.operators import approx, censored
from wellspring.operators.analysis import detected_values
from wellspring.plans import jobs


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_clusters_match_union_find(spark, sf01):
    bridge = {(r["PWSID"], r["Zip3"]) for r in jobs.area_bridge_job(spark, sf01).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, z in bridge:
        a, b = find(("s", p)), find(("z", z))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for p, _ in bridge:
        members[find(("s", p))].append(p)
    expected = {}
    for ps in members.values():
        ps = sorted(set(ps))
        for p in ps:
            expected[p] = (ps[0], len(ps))
    got = {r["PWSID"]: (r["ClusterID"], r["ClusterSize"]) for r in jobs.system_zip_clusters_job(spark, sf01).collect()}
    assert got == expected


def test_clusters_on_a_chain(spark):
    # A made-up chain of systems, each sharing one prefix with the next.
    rows = [(f"P{i:02d}", f"{i:03d}") for i in range(12)] + [(f"P{i:02d}", f"{i - 1:03d}") for i in range(1, 12)]
    bridge = spark.createDataFrame(rows, "PWSID string, Zip3 string")
    from wellspring.operators.graph import connected_systems

    got = {r["PWSID"]: (r["ClusterID"], r["ClusterSize"]) for r in connected_systems(spark, bridge).collect()}
    assert set(got.values()) == {("P00", 12)}


def test_approx_quantiles_within_rank_error(spark, sf01):
    samples = jobs.table(spark, sf01, "samples")
    values = defaultdict(list)
    for r in detected_values(samples).select("Contaminant", "ValueUgL").collect():
        values[r[0]].append(r[1])
    for r in approx.approx_concentration_quantiles(samples).collect():
        vs = sorted(values[r["Contaminant"]])
        n = len(vs)
        assert r["NumValues"] == n and r["MaxValue"] == vs[-1]
        for p in (0.5, 0.9, 0.95, 0.99):
            v = r[f"P{round(p * 100)}"]
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approx_distinct_and_heavy_systems(spark, sf01):
    exact = {
        r["Zip3"]: r["n"]
        for r in jobs.area_bridge_job(spark, sf01)
        .join(jobs.table(spark, sf01, "samples").select("PWSID").distinct(), "PWSID", "left_semi")
        .groupBy("Zip3").agg(F.count("*").alias("n")).collect()
    }
    got = {r["Zip3"]: r["NumSystems"] for r in jobs.approx_distinct_systems_per_zip3_job(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for z, n in exact.items():
        assert abs(got[z] - n) <= (1 if n < 20 else 0.05 * n)
    counts = {r["PWSID"]: r["count"] for r in jobs.table(spark, sf01, "samples").filter("PWSID is not null")
              .groupBy("PWSID").count().collect()}
    total = sum(counts.values())
    heavy = {r["PWSID"]: r["ApproxResults"] for r in jobs.approx_heavy_systems_job(spark, sf01).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= heavy.keys()
    assert all(counts[p] >= 0.005 * total and abs(heavy[p] - counts[p]) <= 0.005 * total for p in heavy)


def test_stratified_sample_rate_and_seed(spark, data_root):
    folder = f"{data_root}/sf0.1"
    a = jobs.stratified_result_sample_job(spark, folder, seed=7)
    b = jobs.stratified_result_sample_job(spark, folder, seed=7)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    kept = {r["Contaminant"]: r["count"] for r in a.groupBy("Contaminant").count().collect()}
    rows = {r["Contaminant"]: r["count"] for r in jobs.table(spark, folder, "samples").groupBy("Contaminant").count().collect()}
    for c, n in rows.items():
        if n >= 20_000:
            assert 0.007 * n <= kept.get(c, 0) <= 0.013 * n


def test_normal_quantile(spark):
    ps = [1e-10, 0.001, 0.02, 0.3, 0.5, 0.77, 0.98, 0.9999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert math.isclose(z, statistics.NormalDist().inv_cdf(p), rel_tol=1e-8, abs_tol=1e-9)


def _censored_folder(folder):
    # Made-up results: detections and non-detects at several reporting levels.
    rows, i = [], 0
    spec = [("A", "<", None, 0.004), ("A", "=", 0.01, 0.004), ("A", "=", 0.003, 0.002), ("B", "<", None, 0.002),
            ("B", "<", None, 0.002), ("B", "=", 0.02, 0.002), ("C", "=", 0.005, 0.004), ("C", "<", None, 0.004),
            ("D", "=", 0.005, 0.004), ("D", "=", 0.0015, 0.001), ("E", "<", None, 0.001), ("E", "=", 0.05, 0.001)]
    for pwsid, sign, value, mrl in spec:
        rows.append({"SampleID": f"S{i}", "PWSID": pwsid, "Contaminant": "PFOA", "MRL": mrl, "Units": "ug/L",
                     "AnalyticalResultsSign": sign, "AnalyticalResultValue": value, "ReportedAt": stamp(i)})
        i += 1
    write(folder, "samples", rows)
    return spec


def _km_mean(obs):
    xs = sorted({x for x, _ in obs})
    cdf_above = 1.0
    masses = {}
    for x in reversed(xs):
        d = sum(1 for v, o in obs if v == x and o)
        if d == 0:
            continue
        risk = sum(1 for v, _ in obs if v <= x)
        masses[x] = cdf_above * d / risk
        cdf_above *= 1 - d / risk
    lowest = min(masses)
    return sum(x * m for x, m in masses.items()) + lowest * cdf_above


def test_kaplan_meier_mean_matches_direct_computation(spark, folder):
    spec = _censored_folder(folder)
    obs = [(v if s == "=" else m, s == "=") for _, s, v, m in spec]
    (row,) = jobs.kaplan_meier_mean_job(spark, folder).collect()
    assert math.isclose(row["KMMean"], _km_mean(obs), rel_tol=1e-12)
    assert row["NumDetected"] == sum(o for _, o in obs)


def test_lognormal_fit_is_a_likelihood_maximum(spark, folder):
    spec = _censored_folder(folder)
    (row,) = jobs.censored_lognormal_fit_job(spark, folder).collect()
    y = np.log([v for _, s, v, _ in spec if s == "="])
    c = np.log([m for _, s, _, m in spec if s == "<"])
    nd = statistics.NormalDist()

    def ll(mu, sigma):
        return (sum(math.log(nd.pdf((v - mu) / sigma) / sigma) for v in y)
                + sum(math.log(nd.cdf((x - mu) / sigma)) for x in c))

    best = ll(row["Mu"], row["Sigma"])
    for dm, ds in [(1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3), (1e-2, 1e-2)]:
        assert ll(row["Mu"] + dm, row["Sigma"] + ds) <= best + 1e-9
    assert math.isclose(row["EstimatedMean"], math.exp(row["Mu"] + row["Sigma"] ** 2 / 2))


def test_lognormal_without_censoring_is_closed_form(spark):
    mu, sigma = censored.fit_censored_normal(4, 10.0, 30.0, np.array([]), np.array([]))
    assert math.isclose(mu, 2.5, rel_tol=1e-9)
    assert math.isclose(sigma, math.sqrt(30.0 / 4 - 2.5 ** 2), rel_tol=1e-6)


def test_ros_matches_direct_computation(spark, folder):
    spec = _censored_folder(folder)
    rows = {r["PWSID"]: r for r in jobs.ros_imputed_summary_job(spark, folder).collect()}
    det = sorted(v for _, s, v, _ in spec if s == "=")
    nds = [m for _, s, _, m in spec if s == "<"]
    dls = sorted(set(nds))
    bounds = dls + [math.inf]
    a = [sum(1 for x in det if x < dls[0])] + [sum(1 for x in det if bounds[j] <= x < bounds[j + 1])
                                               for j in range(len(dls))]
    b = [0] + [sum(1 for x in det if x < dls[j]) + sum(1 for m in nds if m <= dls[j]) for j in range(len(dls))]
    pe = [0.0] * (len(dls) + 2)
    for j in range(len(dls), 0, -1):
        pe[j] = pe[j + 1] + a[j] / (a[j] + b[j]) * (1 - pe[j + 1])
    pe[0] = 1.0
    nd = statistics.NormalDist()
    zs, ys = [], []
    for j in range(len(dls) + 1):
        region = sorted(x for x in det if (x >= dls[j - 1] if j else True) and x < bounds[j])
        for x in region:
            # Tied values share the mid-rank of their block.
            i = statistics.mean(k for k, v in enumerate(region, start=1) if v == x)
            zs.append(nd.inv_cdf(1 - pe[j] + (pe[j] - pe[j + 1]) * i / (a[j] + 1)))
            ys.append(math.log(x))
    slope, intercept = np.polyfit(zs, ys, 1)
    imputed = defaultdict(list)
    for j, level in enumerate(dls, start=1):
        count = sum(1 for m in nds if m == level)
        for i in range(1, count + 1):
            imputed[level].append(math.exp(intercept + slope * nd.inv_cdf((1 - pe[j]) * i / (count + 1))))
    for pwsid in ("B", "E"):
        values = [v for p, s, v, _ in spec if p == pwsid and s == "="]
        levels = [m for p, s, _, m in spec if p == pwsid and s == "<"]
        values += [v for level in set(levels) for v in imputed[level]]
        assert math.isclose(rows[pwsid]["MeanConcentration"], sum(values) / len(values), rel_tol=1e-7)


def test_detection_risk_model_auc(spark, sf01):
    scored = jobs.detection_risk_model_job(spark, sf01)
    auc = BinaryClassificationEvaluator(rawPredictionCol="Score", labelCol="Label").evaluate(
        scored.selectExpr("Score", "cast(Label as double) AS Label"))
    assert auc >= 0.65
    assert scored.filter("Score < 0 or Score > 1").count() == 0


def test_anomaly_scores_and_unsampled_risk(spark, sf01):
    scores = jobs.system_anomaly_scores_job(spark, sf01)
    assert scores.count() == jobs.located_summary_job(spark, sf01).count()
    risk = jobs.unsampled_system_risk_job(spark, sf01)
    sampled = jobs.table(spark, sf01, "samples").select("PWSID").distinct()
    assert risk.join(sampled, "PWSID", "left_semi").count() == 0
    assert risk.filter("Score < 0 or Score > 1").count() == 0


def test_detection_risk_holds_up_on_held_out_systems(spark, data_root):
    from wellspring.operators import models
    from wellspring.operators.survey import survey_features

    folder = f"{data_root}/sf0.1"
    cols, data = models.risk_training_data(jobs.table(spark, folder, "samples"),
                                           survey_features(jobs.survey_of(spark, folder)),
                                           jobs.table(spark, folder, "registry"))
    fold = F.pmod(F.xxhash64("PWSID"), F.lit(4))
    model = models.risk_pipeline(cols).fit(data.filter(fold != 0))
    held_out = models.score(model, data.filter(fold == 0))
    auc = BinaryClassificationEvaluator(rawPredictionCol="Score", labelCol="Label").evaluate(held_out)
    assert auc >= 0.6


def test_anomaly_scores_match_direct_robust_z(spark, sf01):
    rows = jobs.system_anomaly_scores_job(spark, sf01).collect()
    groups = defaultdict(list)
    for r in rows:
        if (r["MeanConcentration"] or 0) > 0:
            groups[(r["Zip3"], r["Contaminant"], r["WaterSourceType"])].append(math.log(r["MeanConcentration"]))
    checked = 0
    for r in rows:
        peers = groups[(r["Zip3"], r["Contaminant"], r["WaterSourceType"])]
        assert r["NumPeers"] == len(peers)
        if len(peers) < 3 or not (r["MeanConcentration"] or 0) > 0:
            assert r["AnomalyScore"] is None
            continue
        med = statistics.median(peers)
        mad = statistics.median(abs(x - med) for x in peers)
        expected = (math.log(r["MeanConcentration"]) - med) / max(1.4826 * mad, 0.1)
        assert math.isclose(r["AnomalyScore"], expected, rel_tol=1e-9, abs_tol=1e-9)
        checked += 1
    assert checked > 100


def test_anomaly_scores_compare_like_with_like(spark, folder):
    """The same level in ng/L is not unusual, and surface water is no peer of ground water."""
    levels = {"A": (0.01, "µg/L", "GW"), "B": (10.0, "ng/L", "GW"), "C": (0.01, "ug/L", "GW"),
              "D": (0.1, "µg/L", "GW"), "S": (5.0, "µg/L", "SW"), "N": (1.0, "drops", "GW")}
    write(folder, "samples", [
        {"PWSID": p, "Contaminant": "PFOA", "AnalyticalResultsSign": "=", "AnalyticalResultValue": v, "Units": u}
        for p, (v, u, _) in levels.items()])
    write(folder, "zips", [{"PWSID": p, "ZIPCODE": "01001"} for p in levels])
    write(folder, "registry", [{"PWSID": p, "GW_SW_CODE": t, "SUBMISSIONYEARQUARTER": "2025Q1"}
                               for p, (_, _, t) in levels.items()])
    rows = {r["PWSID"]: r for r in jobs.system_anomaly_scores_job(spark, folder).collect()}
    assert set(rows) == set(levels)
    assert {rows[p]["NumPeers"] for p in "ABCDN"} == {4} and rows["S"]["NumPeers"] == 1
    for p in "ABC":
        assert abs(rows[p]["AnomalyScore"]) < 1e-9
    assert math.isclose(rows["D"]["AnomalyScore"], math.log(10) / 0.1, rel_tol=1e-9)
    assert rows["S"]["AnomalyScore"] is None and rows["N"]["AnomalyScore"] is None
