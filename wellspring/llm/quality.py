"""Quality scores learned from preference pairs (a Bradley-Terry model on the shape and the n-grams of texts)."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.ordered import exact_quantiles
from wellspring.llm.samples import sampled_ids
from wellspring.llm.texts import scan_texts
from wellspring.session import remove_stage, stage

WORD = re.compile(r"\w+")
#: Buckets for each kind of n-gram: four bytes in a row, single words, and pairs of words.
BUCKETS = 1024
KINDS = 3
#: Scores from here on mean good quality.
GOOD = 0.7


def text_shape(text: str | None) -> list[float]:
    """Shares that tell prose from shouting, repetition, symbol noise and table debris."""
    words = (text or "").split()
    count, size = max(1, len(words)), max(1, sum(map(len, words)))
    return [
        sum(word.isupper() and len(word) > 1 for word in words) / count,
        sum(map(str.__eq__, words, words[1:])) / count,
        len(set(words)) / count**0.8,
        1 - sum(map(len, WORD.findall(text or ""))) / size if words else 0.0,
        sum(len(word) == 1 and not word.isalnum() for word in words) / count,
        min(1.0, count / 5),
    ]


def buckets(numbers: np.ndarray) -> np.ndarray:
    """A bucket for each 32-bit number, by its product with an odd constant."""
    return (numbers.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def ngram_shares(text: str | None) -> np.ndarray:
    """Square roots of the share that each bucket has among the n-grams of its kind, so that each kind has length 1."""
    whole = (text or "").lower().encode("utf-8", "replace")
    letters = np.frombuffer(whole, np.uint8).astype(np.uint32)
    fours = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24 if len(letters) > 3 else letters[:0]
    words = np.fromiter(map(crc32, whole.split()), np.uint32)
    found = [np.bincount(buckets(own), minlength=BUCKETS) for own in (fours, words, words[:-1] * np.uint32(31) + words[1:])]
    return np.concatenate([np.sqrt(own / max(1, own.sum())) for own in found])


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row per text: its shape, then its n-grams."""
    rows = np.empty((len(texts), 6 + KINDS * BUCKETS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[:6], row[6:] = text_shape(text), ngram_shares(text)
    return rows


@dataclass
class PreferenceModel:
    """Linear scores; ``threshold`` is the score quantile that separates the labelled rows."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    threshold: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (((features - self.centre) / self.scale) @ self.weights).astype(np.float64)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, and GOOD exactly at the threshold."""
        away = self.strengths(features) - self.threshold + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(away, -500, 500)))


def train_preferences(features: np.ndarray, labels: np.ndarray, pairs: int = 40_000, steps: int = 300) -> PreferenceModel:
    """Logistic loss on the feature differences of random (better, worse) pairs; the threshold is still open.

    The shape is brought to one scale; n-gram shares are on one already.
    """
    centre, scale = np.zeros(features.shape[1], np.float32), np.ones(features.shape[1], np.float32)
    centre[:6], scale[:6] = features[:, :6].mean(axis=0), features[:, :6].std(axis=0) + 1e-6
    better, worse = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    chance, weights = np.random.default_rng(5), np.zeros(features.shape[1], np.float32)
    if len(better) and len(worse):
        scaled = (features - centre) / scale
        better, worse = chance.choice(better, pairs), chance.choice(worse, pairs)
        for _ in range(steps):
            strengths = scaled @ weights
            miss = 1 / (1 + np.exp(np.clip(strengths[better] - strengths[worse], -500, 500)))
            # a pair's feature difference counts once for its better and once against its worse text
            share = (np.bincount(better, miss, len(scaled)) - np.bincount(worse, miss, len(scaled))) / pairs
            weights += 1.0 * (share.astype(np.float32) @ scaled - 0.001 * weights)
    return PreferenceModel(weights, centre, scale, np.inf)


def separating_strength(documents: DataFrame, labels: DataFrame, model: PreferenceModel) -> float:
    """The strength below which as many labelled documents lie as have label 0; infinite without any of label 1.

    It is taken over all labelled documents, since a sample with a bound for
    each label has other shares of them.
    """

    def make():
        return lambda texts: [model.strengths(text_features(texts))]

    label_of = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    spark = documents.sparkSession
    # stored before the join, which may read its sides more than once
    scored, path = stage(spark, scan_texts(documents.where(F.col("doc_id").isNotNull()), {"strength": "double"}, make), "strengths")
    strengths, staged = stage(spark, scored.join(label_of, "doc_id").select("strength", "quality"), "labelled_strengths")
    good = strengths.agg(F.avg("quality")).first()[0]
    threshold = exact_quantiles(strengths, [], "strength", [1 - good]).first()["q"][0] if good else np.inf
    for own in (path, staged):
        remove_stage(spark, own)
    return threshold


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> PreferenceModel | None:
    """A model for ``labels.quality``; None without any labelled document.

    Weights are trained on at most ``per_label`` documents with each label, the
    threshold is taken from all labelled ones.
    """
    wanted = sampled_ids(labels.where(F.col("quality").isin(0, 1)), "quality", per_label)
    if not wanted:
        return None
    rows = documents.where(F.col("doc_id").isin(list(wanted)))
    found = scan_texts(rows, {"features": "binary"}, lambda: lambda texts: [[row.tobytes() for row in text_features(texts)]])
    rows = sorted(found.collect(), key=lambda row: (row["doc_id"], row["features"]))
    if not rows:
        return None
    qualities, features = np.array([wanted[row["doc_id"]] for row in rows]), np.stack([np.frombuffer(row["features"], np.float32) for row in rows])
    del rows  # as large as the features
    model = train_preferences(features, qualities)
    model.threshold = separating_strength(documents, labels, model)
    return model


def score_quality(documents: DataFrame, model: PreferenceModel | None, carry=("doc_id",)) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) of every whole text.

    Null and empty texts are scored as texts without words, long ones in full.
    Without a model every text scores 0.  Of the other columns those in
    ``carry`` are kept.
    """

    def make():
        def work(texts: list) -> list:
            scores = model.scores(text_features(texts)) if model else np.zeros(len(texts))
            return [scores, (scores >= GOOD).astype(np.int32)]

        return work

    return scan_texts(documents, {"score": "double", "predicted": "int"}, make, carry)
