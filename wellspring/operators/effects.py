"""Adjusted odds of detection near each type of PFAS source."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.config import SOURCE_CODES
from wellspring.operators.analysis import detecting_systems
from wellspring.session import remove_stage, stage

def source_patterns(samples: DataFrame, features: DataFrame,
                    codes: Sequence[tuple[str, str]] = SOURCE_CODES) -> DataFrame:
    """Per contaminant and combination of source flags (one bit each): systems, and systems detecting it."""
    bits = sum((F.col(name).cast("bigint") * (1 << i) for i, (_, name) in enumerate(codes)), F.lit(0))
    return (
        detecting_systems(samples).join(features.select("PWSID", bits.alias("pattern")), "PWSID")
        .groupBy("Contaminant", "pattern")
        .agg(F.count(F.lit(1)).alias("systems"), F.sum("Detecting").alias("hits"))
    )


def loss_parts(patterns: np.ndarray, systems: np.ndarray, hits: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The logistic loss at ``w`` over these combinations, its gradient and its Hessian, one after the other."""
    flags = (patterns[:, None] >> np.arange(len(w) - 1)) & 1
    x = np.hstack([np.ones((len(flags), 1)), flags])
    z = x @ w
    p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    loss = (systems * np.logaddexp(0, z) - hits * z).sum()
    hessian = x.T @ (x * (systems * p * (1 - p))[:, None])
    return np.concatenate([[loss], x.T @ (systems * p - hits), hessian.ravel()])


def summed_parts(rows: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``loss_parts`` of each contaminant in ``weights``, added up in tasks and then in Spark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, own in batch.groupby("Contaminant"):
                found = loss_parts(*(own[c].to_numpy() for c in ("pattern", "systems", "hits")), weights[name])
                total[name] = total.get(name, 0) + found
        yield pd.DataFrame({"Contaminant": pd.Series(list(total), dtype=object), "parts": pd.Series([own.tolist() for own in total.values()], dtype=object)})

    parts = rows.filter(F.col("Contaminant").isin(list(weights))).mapInPandas(run, "Contaminant string, parts array<double>")
    sums = parts.select("Contaminant", F.posexplode("parts")).groupBy("Contaminant", "pos").agg(F.sum("col").alias("total"))
    found: dict[str, np.ndarray] = {name: np.zeros(1 + len(w) + len(w) ** 2) for name, w in weights.items()}
    for row in sums.collect():  # a few hundred numbers per contaminant
        found[row["Contaminant"]][row["pos"]] = row["total"]
    return found


def fit_ridge_logistic(rows: DataFrame, width: int, tolerance: float = 1e-8) -> dict[str, np.ndarray]:
    """Per contaminant, the intercept and flag weights that minimise the logistic loss plus half the squared weights.

    ``rows`` stay in Spark: each Newton step sums loss, gradient and Hessian of
    all contaminants in one pass, and is halved while it does not lower the
    objective.  That is strictly convex where both outcomes occur, so the
    minimum is unique; other contaminants have no fit.
    """
    penalty, size = np.r_[0.0, np.ones(width)], width + 1
    totals = rows.groupBy("Contaminant").agg(F.sum("hits").alias("hits"), F.sum("systems").alias("systems"))
    weights = {r["Contaminant"]: np.r_[np.log(r["hits"] / (r["systems"] - r["hits"])), np.zeros(width)]
               for r in totals.filter("hits > 0 AND hits < systems").collect()}
    best, steps, tried = dict.fromkeys(weights, np.inf), {name: np.zeros(size) for name in weights}, dict(weights)
    while tried:
        for name, parts in summed_parts(rows, tried).items():
            w = tried.pop(name)
            objective = parts[0] + 0.5 * (penalty * w * w).sum()
            # sums of another order differ in the last digits
            if objective > best[name] * (1 + 1e-12) and np.abs(steps[name]).max() > tolerance:
                steps[name] = steps[name] / 2
            else:
                if best[name] < np.inf and np.abs(steps[name]).max() <= tolerance:
                    continue
                weights[name], best[name] = w, objective
                steps[name] = np.linalg.solve(parts[1 + size :].reshape(size, size) + np.diag(penalty), parts[1 : 1 + size] + penalty * w)
            tried[name] = weights[name] - steps[name]
    return weights


def adjusted_source_effects(samples: DataFrame, features: DataFrame,
                            codes: Sequence[tuple[str, str]] = SOURCE_CODES) -> DataFrame:
    """Per (source code, contaminant): the odds ratio of detection, adjusted for all other sources.

    One ridge logistic regression per contaminant that some systems detect and
    others do not.  Systems are counted per combination of flags before the
    fit, so its input has at most one row for each of the 2^24 combinations,
    however many systems report.
    """
    spark, width = samples.sparkSession, len(codes)
    rows, path = stage(spark, source_patterns(samples, features, codes), "source_patterns")
    weights = fit_ridge_logistic(rows, width)
    having = [F.sum(F.when(F.col("pattern").bitwiseAND(1 << i) != 0, F.col("systems")).otherwise(0)).alias(str(i)) for i in range(width)]
    near = {r["Contaminant"]: r for r in rows.groupBy("Contaminant").agg(*having).collect()}
    remove_stage(spark, path)
    found = [
        (code, name, near[name][str(i)], float(np.exp(w[i + 1])) if near[name][str(i)] else 1.0)
        for name, w in sorted(weights.items()) for i, (code, _) in enumerate(codes)
    ]
    return spark.createDataFrame(found, "SourceCode string, Contaminant string, NumWithSource bigint, OddsRatio double")
