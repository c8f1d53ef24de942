"""A quality classifier learnt from trusted texts and unlabelled ones.

Labels name good texts, but nobody labels all bad ones, so the classifier is
learnt from positives and unlabelled text only (PU learning).  With the share of
good texts in the corpus, the class prior, the risk of calling bad text good
follows from unlabelled text minus what its good part would add:

    risk = prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

The maximum keeps the estimate non-negative, which stops a model from fitting
single unlabelled texts.  The model is logistic, over the characters a text is
made of and how its words repeat.

The fit uses at most ``POSITIVES`` trusted and ``UNLABELLED`` other texts, chosen
by a hash of their ids, one for each id; their features are all that reaches the driver.  Scores
cover every text in whole.

Defined cases: a null text scores as an empty one; ids labelled both good and
bad aren't trusted; without trusted texts every score is 0.5; an empty table
gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table, split_words

POSITIVES = 10_000
UNLABELLED = 20_000

_STEPS = 400
_RATE = 0.1
_SHRINK = 1e-4

_LETTERS = [range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), range(128, 256)]
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_features(text: str | None) -> np.ndarray:
    """What a text is made of: shares of characters and of repeated words."""
    words = split_words(text)
    raw = np.frombuffer(b" ".join(words), np.uint8)
    counts = np.bincount(raw, minlength=256)
    shares = [counts[kind.start : kind.stop].sum() for kind in _LETTERS] + [counts[b] for b in _MARKS]
    n = max(len(words), 1)
    pairs = sum(map(bytes.__eq__, words, words[1:]))
    distinct = len(set(words))
    # Logarithms keep a text full of one mark from outweighing all others.
    return np.concatenate([
        np.log1p(100.0 * np.array(shares) / max(len(raw), 1)),
        [np.log1p(100.0 * pairs / n), distinct / n**0.8, np.log1p(len(words)), np.log1p(len(raw) / n)],
    ])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised text features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely a text is good, from 0 to 1."""
        return float(_sigmoid(self.standardised(text_features(text)) @ self.weights + self.bias))

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -6, 6)


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(x / 2))


def fit_pu_model(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative PU risk of the logistic loss by gradient steps."""
    width = len(text_features(""))
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, np.zeros(width), 0.0)
    good = np.c_[model.standardised(positives), np.ones(len(positives))]
    mixed = np.c_[model.standardised(unlabelled), np.ones(len(unlabelled))]
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, _STEPS + 1):
        good_score, mixed_score = good @ weights, mixed @ weights
        as_bad = prior * np.logaddexp(0, good_score).mean()
        bad_risk = np.logaddexp(0, mixed_score).mean() - as_bad
        bad_slope = _sigmoid(mixed_score) @ mixed / len(mixed) - prior * (_sigmoid(good_score) @ good) / len(good)
        if bad_risk >= 0:
            slope = bad_slope - prior * (_sigmoid(-good_score) @ good) / len(good)
        else:
            slope = -bad_slope
        slope = slope + _SHRINK * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights = weights - _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.mean, model.spread, weights[:-1], float(weights[-1]))


def is_held_out(doc_id: Column) -> Column:
    """Every third id by checksum; its labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _some(ids: DataFrame, most: int, count: int) -> DataFrame:
    """At most ``most`` of about ``count`` distinct ids: those with the smallest hashes.

    Hashes that are surely too large go first, so tasks have few ids to sort.
    """
    share, chance = (1.5 * most + 100) / max(count, 1), F.xxhash64("doc_id")
    if share < 1:
        ids = ids.where(chance < int(share * 2**64) - 2**63)
    return ids.orderBy(chance, "doc_id").limit(most)


def learn_quality(documents: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> QualityModel:
    """Fit a model to ``documents`` (doc_id, text) and ``labels`` (doc_id, quality)."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where("least = most")
    )
    # Labels are given to texts at random, so their share of good ones is the prior.
    prior, trusted_ids = known.agg(F.avg("most"), F.sum("most")).first()
    if prior is None:
        return fit_pu_model(np.empty((0, 0)), np.empty((0, 0)), 0.5)
    others = documents.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id")
    other_ids = others.agg(F.approx_count_distinct("doc_id")).first()[0]
    chosen = _some(known.where("most = 1").select("doc_id"), positives, trusted_ids).withColumn("trusted", F.lit(True)).unionByName(
        _some(others.distinct(), unlabelled, other_ids).withColumn("trusted", F.lit(False))
    )

    @F.pandas_udf("array<float>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).astype(np.float32) for t in text], dtype=object)

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "trusted", features("text").alias("features"))
        .groupBy("doc_id", "trusted").agg(F.min("features").alias("features"))
        .toPandas()
    )
    width = len(text_features(""))
    table = np.array(rows["features"].tolist(), float).reshape(-1, width)
    trusted = rows["trusted"].to_numpy(bool)
    return fit_pu_model(table[trusted], table[~trusted], float(prior))


def score_texts(text: Column, model: QualityModel) -> Column:
    """The quality score of every text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def keep_good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the texts that are more likely bad than good."""
    return documents.where(score_texts(F.col("text"), learn_quality(documents, labels)) >= 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score and the class that follows."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(documents, read_table(spark, tables_dir, "labels"))
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score_texts(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
