"""Estimators for left-censored concentrations (non-detects known only to lie below the MRL).

Instead of imputing MRL/√2, these treat a non-detect as "somewhere below its
reporting level".  All work on collapsed data: detected values and
reporting levels become (value, count) rows first, so a contaminant with a
third of all results still reaches each task as at most one row per
distinct value; ordered steps use the bucketed running sums of
``functions.ordered``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.normal import normal_quantile
from wellspring.functions.ordered import exclusive_prefix_sums
from wellspring.operators.samples import harmonized_results
from wellspring.sources.tables import ORDER


def censored_observations(samples: DataFrame) -> DataFrame:
    """Harmonized results as ``x`` (µg/L) with ``observed`` 1 (detection, value > 0) or 0 (non-detect, MRL > 0)."""
    h = harmonized_results(samples)
    obs = h.filter((F.col("_d") == 1) & (F.col("ValueUgL") > 0)).select(
        "PWSID", "Contaminant", F.col("ValueUgL").alias("x"), F.lit(1).alias("observed"), *([ORDER] if ORDER in h.columns else []))
    cens = h.filter((F.col("_d") == 0) & (F.col("MRLugL") > 0)).select(
        "PWSID", "Contaminant", F.col("MRLugL").alias("x"), F.lit(0).alias("observed"), *([ORDER] if ORDER in h.columns else []))
    return obs.unionByName(cens)


# Lognormal maximum likelihood

_FIT_SCHEMA = ("Contaminant string, NumObserved bigint, NumCensored bigint, Mu double, Sigma double, "
               "EstimatedMean double")


def _log_cdf(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    for i, v in enumerate(z):
        if v > -30:
            out[i] = math.log(0.5 * math.erfc(-v / math.sqrt(2.0)))
        else:
            out[i] = -0.5 * v * v - math.log(-v) - 0.5 * math.log(2 * math.pi)
    return out


def _mills(z: np.ndarray) -> np.ndarray:
    """phi(z) / Phi(z), stable far into the lower tail."""
    out = np.empty_like(z)
    for i, v in enumerate(z):
        if v > -30:
            out[i] = math.exp(-0.5 * v * v) / math.sqrt(2 * math.pi) / (0.5 * math.erfc(-v / math.sqrt(2.0)))
        else:
            out[i] = -v
    return out


def _loglik(mu, log_s, n, sy, syy, c, k):
    if not (-50.0 < log_s < 50.0) or not math.isfinite(mu):
        return -math.inf
    s = math.exp(log_s)
    obs = -n * log_s - (syy - 2 * mu * sy + n * mu * mu) / (2 * s * s)
    return obs + float(np.sum(k * _log_cdf((c - mu) / s)))


def _gradient(mu, log_s, n, sy, syy, c, k):
    s = math.exp(log_s)
    z = (c - mu) / s
    lam = _mills(z)
    g_mu = (sy - n * mu) / (s * s) - float(np.sum(k * lam)) / s
    g_ls = -n + (syy - 2 * mu * sy + n * mu * mu) / (s * s) - float(np.sum(k * lam * z))
    return np.array([g_mu, g_ls])


def fit_censored_normal(n: float, sy: float, syy: float, c: np.ndarray, k: np.ndarray) -> tuple[float, float]:
    """Maximise the censored normal log likelihood over (mu, log sigma) by damped Newton steps."""
    mu = sy / n
    var = max(syy / n - mu * mu, 1e-12)
    x = np.array([mu, 0.5 * math.log(var)])
    args = (n, sy, syy, c, k)
    f = _loglik(x[0], x[1], *args)
    for _ in range(200):
        g = _gradient(x[0], x[1], *args)
        h = np.empty((2, 2))
        eps = 1e-6
        for j in range(2):
            d = np.zeros(2)
            d[j] = eps
            h[:, j] = (_gradient(*(x + d), *args) - _gradient(*(x - d), *args)) / (2 * eps)
        try:
            step = -np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = g
        if not np.all(np.isfinite(step)) or g @ step <= 0:
            step = g
        step = step * min(1.0, 5.0 / max(float(np.max(np.abs(step))), 1e-300))
        t = 1.0
        while t > 1e-12:
            cand = x + t * step
            fc = _loglik(cand[0], cand[1], *args)
            if math.isfinite(fc) and fc >= f - 1e-12:
                break
            t *= 0.5
        moved = np.max(np.abs(cand - x))
        x, f = cand, fc
        if moved < 1e-12:
            break
    return float(x[0]), float(math.exp(x[1]))


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    name = pdf["Contaminant"].iloc[0]
    stats = pdf[pdf["kind"] == 1]
    cens = pdf[pdf["kind"] == 0]
    n = float(stats["n"].sum()) if len(stats) else 0.0
    k = cens["n"].to_numpy(dtype=float)
    c = cens["a"].to_numpy(dtype=float)
    mu = sigma = mean = None
    if len(stats) and n >= 2 and stats["lo"].iloc[0] < stats["hi"].iloc[0]:
        mu, sigma = fit_censored_normal(n, float(stats["a"].iloc[0]), float(stats["b"].iloc[0]), c, k)
        mean = math.exp(mu + sigma * sigma / 2)
    return pd.DataFrame([{
        "Contaminant": name, "NumObserved": int(n), "NumCensored": int(k.sum()),
        "Mu": mu, "Sigma": sigma, "EstimatedMean": mean,
    }])


def censored_lognormal_fit(samples: DataFrame) -> DataFrame:
    """Per contaminant, Mu and Sigma of a lognormal fitted with non-detects censored at their MRL.

    Observed values reduce to count, sum and sum of squares of ln(value);
    censored values to one row per distinct ln(MRL).  Each contaminant's
    maximisation then runs in one small pandas group.  Null when fewer than
    two distinct observed values exist.
    """
    rows = censored_observations(samples).withColumn("y", F.log("x"))
    observed = rows.filter(F.col("observed") == 1).groupBy("Contaminant").agg(
        F.lit(1).alias("kind"), F.count(F.lit(1)).alias("n"), F.sum("y").alias("a"),
        F.sum(F.col("y") * F.col("y")).alias("b"), F.min("y").alias("lo"), F.max("y").alias("hi"),
    )
    censored = rows.filter(F.col("observed") == 0).groupBy("Contaminant", F.col("y").alias("a")).agg(
        F.lit(0).alias("kind"), F.count(F.lit(1)).alias("n"),
    ).select("Contaminant", "kind", "n", "a", F.lit(None).cast("double").alias("b"),
             F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))
    both = observed.select("Contaminant", "kind", "n", "a", "b", "lo", "hi").unionByName(censored)
    return both.groupBy("Contaminant").applyInPandas(_fit_group, _FIT_SCHEMA)


# Kaplan-Meier mean

def kaplan_meier_mean(samples: DataFrame) -> DataFrame:
    """Per contaminant, the Kaplan-Meier mean of left-censored µg/L results.

    The survival curve of the flipped data: at each detected value x, the
    risk set is every result known to be at or below x (detections up to x
    and non-detects with MRL up to x), and the CDF below x is the product of
    (1 - detections / risk set) over larger detected values.  The mean sums
    each detected value times its probability mass; mass left below the
    smallest detection is placed on it (the usual restricted mean).  A
    contaminant without any detection has a null mean.
    """
    rows = censored_observations(samples)
    comp = rows.groupBy("Contaminant", "x").agg(
        F.sum("observed").cast("double").alias("d"), F.count(F.lit(1)).cast("double").alias("m")
    )
    ranked = exclusive_prefix_sums(comp, ["Contaminant"], "x", ["m"])
    ranked = ranked.withColumn("risk", F.col("m_before") + F.col("m"))
    ranked = ranked.withColumn("factor", F.when(F.col("d") > 0, F.lit(1.0) - F.col("d") / F.col("risk")))
    ranked = (
        ranked.withColumn("logf", F.when(F.col("factor") > 0, F.log("factor")).otherwise(F.lit(0.0)))
        .withColumn("zero", F.when(F.col("factor") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    )
    ranked = exclusive_prefix_sums(ranked.drop("m_before"), ["Contaminant"], "x", ["logf", "zero"])
    totals = ranked.groupBy("Contaminant").agg(
        F.sum("logf").alias("_tl"), F.sum("zero").alias("_tz"),
        F.sum("d").alias("NumDetected"), F.sum(F.col("m") - F.col("d")).alias("NumCensored"),
        F.min(F.when(F.col("d") > 0, F.col("x"))).alias("MinDetected"),
    )
    jumps = ranked.join(totals, "Contaminant").filter(F.col("d") > 0)
    above_log = F.col("_tl") - F.col("logf_before") - F.col("logf")
    above_zero = F.col("_tz") - F.col("zero_before") - F.col("zero")
    cdf_at = F.when(above_zero > 0, F.lit(0.0)).otherwise(F.exp(above_log))
    jumps = jumps.withColumn("cdf", cdf_at).withColumn("mass", F.col("cdf") * F.col("d") / F.col("risk")).withColumn(
        "below", F.when(F.col("x") == F.col("MinDetected"), F.col("cdf") * F.col("factor")).otherwise(F.lit(0.0)))
    means = jumps.groupBy("Contaminant").agg(
        (F.sum(F.col("x") * F.col("mass")) + F.max("MinDetected") * F.sum("below")).alias("KMMean")
    )
    return totals.join(means, "Contaminant", "left").select(
        "Contaminant", F.col("NumDetected").cast("bigint").alias("NumDetected"),
        F.col("NumCensored").cast("bigint").alias("NumCensored"), "MinDetected", "KMMean",
    )


# Regression on order statistics

def ros_imputed_summary(samples: DataFrame) -> DataFrame:
    """Impute non-detects by robust regression on order statistics, then summarise per system.

    Per contaminant, exceedance probabilities at each reporting level give
    plotting positions; ln(detected value) is regressed on the normal
    quantile of its position, and each non-detect is imputed from the fitted
    line at its own position below its reporting level.  Non-detects at one
    level are placed in a fixed pseudo-random order (a hash of their input
    position), so the result does not depend on partitioning.  Tied detected
    values share their mid-rank position.
    """
    rows = censored_observations(samples)
    keys = ["Contaminant"]
    limits = rows.filter(F.col("observed") == 0).groupBy("Contaminant", F.col("x").alias("L")).agg(
        F.count(F.lit(1)).alias("C"))
    dl_sorted = limits.groupBy("Contaminant").agg(F.array_sort(F.collect_list("L")).alias("dls"))
    det = rows.filter(F.col("observed") == 1).groupBy("Contaminant", "x").agg(F.count(F.lit(1)).alias("c"))
    det = det.join(dl_sorted, "Contaminant", "left").withColumn(
        "region", F.coalesce(F.size(F.filter(F.coalesce("dls", F.array().cast("array<double>")), lambda l: l <= F.col("x"))), F.lit(0)))
    # Per region j (0 = below the lowest limit): A_j detections in [L_j, L_{j+1}).
    regions = det.groupBy("Contaminant", "region").agg(F.sum("c").alias("A"))
    lim = limits.join(dl_sorted, "Contaminant").withColumn(
        "region", F.array_position("dls", F.col("L")).cast("int"))
    w_asc = Window.partitionBy("Contaminant").orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
    table = (
        lim.select("Contaminant", "region", "L", "C")
        .join(regions, ["Contaminant", "region"], "full")
        .withColumn("A", F.coalesce("A", F.lit(0)).cast("double"))
        .withColumn("C", F.coalesce("C", F.lit(0)).cast("double"))
        .withColumn("B", F.coalesce(F.sum(F.col("A")).over(w_asc), F.lit(0.0)) + F.sum("C").over(
            Window.partitionBy("Contaminant").orderBy("region").rowsBetween(Window.unboundedPreceding, 0)))
    )
    # Exceedance probabilities from the top level down: Pe_j = Pe_{j+1} + A_j/(A_j+B_j) (1 - Pe_{j+1}).
    w_desc = Window.partitionBy("Contaminant").orderBy(F.col("region").desc()).rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumn(
        "_keep", F.when(F.col("region") == 0, F.lit(0.0)).otherwise(
            F.when(F.col("A") + F.col("B") > 0, F.col("B") / (F.col("A") + F.col("B"))).otherwise(F.lit(1.0)))
    ).withColumn("_logkeep", F.when(F.col("_keep") > 0, F.log("_keep")).otherwise(F.lit(-1e300)))
    table = table.withColumn("_above", F.coalesce(F.sum("_logkeep").over(w_desc), F.lit(0.0))).withColumn(
        "Pe", F.lit(1.0) - F.exp(F.col("_above") + F.col("_logkeep"))).withColumn(
        "PeNext", F.lit(1.0) - F.exp(F.col("_above")))
    # Detected plotting positions and the regression.
    ranked = exclusive_prefix_sums(det, ["Contaminant", "region"], "x", ["c"]).join(
        table.select("Contaminant", "region", "A", "Pe", "PeNext"), ["Contaminant", "region"])
    mid = F.col("c_before") + (F.col("c") + F.lit(1.0)) / F.lit(2.0)
    ranked = ranked.withColumn("z", normal_quantile(
        F.lit(1.0) - F.col("Pe") + (F.col("Pe") - F.col("PeNext")) * mid / (F.col("A") + F.lit(1.0))
    )).withColumn("y", F.log("x"))
    fit = ranked.groupBy("Contaminant").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("z")).alias("sz"), F.sum(F.col("c") * F.col("y")).alias("sy"),
        F.sum(F.col("c") * F.col("z") * F.col("z")).alias("szz"), F.sum(F.col("c") * F.col("z") * F.col("y")).alias("szy"),
    )
    denom = F.col("n") * F.col("szz") - F.col("sz") * F.col("sz")
    fit = fit.withColumn("slope", F.when(denom > 0, (F.col("n") * F.col("szy") - F.col("sz") * F.col("sy")) / denom)) \
        .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sz")) / F.col("n"))
    # Each non-detect at level L_j gets position (1 - Pe_j) * i / (C_j + 1).
    nd = rows.filter(F.col("observed") == 0).withColumn(
        "_h", F.xxhash64(F.col(f"{ORDER}.path"), F.col(f"{ORDER}.pos")).cast("double")).withColumn("_one", F.lit(1))
    nd = exclusive_prefix_sums(nd, ["Contaminant", "x"], "_h", ["_one"])
    nd = nd.join(table.select("Contaminant", F.col("L").alias("x"), "C", "Pe"), ["Contaminant", "x"]).join(
        fit.select("Contaminant", "slope", "intercept"), "Contaminant", "left")
    p_nd = (F.lit(1.0) - F.col("Pe")) * (F.col("_one_before") + F.lit(1.0)) / (F.col("C") + F.lit(1.0))
    nd = nd.withColumn("value", F.exp(F.col("intercept") + F.col("slope") * normal_quantile(p_nd)))
    values = rows.filter(F.col("observed") == 1).select("PWSID", "Contaminant", F.col("x").alias("value"),
                                                        F.lit(1).alias("observed")).unionByName(
        nd.select("PWSID", "Contaminant", "value", F.lit(0).alias("observed")))
    return values.groupBy("PWSID", "Contaminant").agg(
        F.avg("value").alias("MeanConcentration"), F.max("value").alias("MaxConcentration"),
        F.count(F.lit(1)).alias("NumSamples"), F.sum("observed").cast("bigint").alias("NumDetections"),
        F.sum(1 - F.col("observed")).cast("bigint").alias("NumImputed"),
    )
