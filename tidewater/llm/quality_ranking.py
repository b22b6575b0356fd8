"""Document quality learned from preference pairs (Bradley-Terry).

Each pair holds a document labelled good and one labelled poor. The chance that the good one
is preferred is the logistic function of the difference of their scores, and a score is a
weighted sum of text measurements. So the weights come from logistic regression without
intercept on the differences of measurements. A quantile of the labelled documents' scores
is then the threshold of acceptance.

Every good document is paired with every poor one. The pairs are never listed: documents are
summed up by narrow ranges of their scores, and each range of good ones meets each range of poor
ones. The threshold comes from all labelled documents too; every document is scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import measures as m
from tidewater.llm.texts import free_name, keep_where
from tidewater.plans.session import written

# Width of the score ranges. Documents of one range are compared by their mean score, which
# changes a pair's chance by less than 0.0001.
RANGE_WIDTH = 1 / 16
# Ranges become wider where the weights allow scores to spread over more than this many.
MOST_RANGES = 2_000
PENALTY = 1e-3
MOST_STEPS = 50
ACCEPTED = 0.7
QUANTILES = 1_000


def text_features(words: Column, text: Column) -> Column:
    """Measurements from 0 to about 1 that tell prose from lists, markup, shouting and spam."""
    n = F.greatest(F.size(words), F.lit(1))
    letters = F.greatest(F.char_length(F.coalesce(text, F.lit(""))), F.lit(1))
    share = lambda count, of: F.least(count / of, F.lit(1.0))
    repeats = F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))
    return F.array(
        share(m.count_of(text, r"[#*$%&|<>@^~=+_{}\[\]\\]"), n),
        share(m.count_of(text, "!"), n),
        share(m.count_of(text, r"\p{Lu}"), letters),
        share(repeats, n),
        share(m.count_of(text, r"\d"), letters),
        share(letters - n, n * 20),
        F.least(F.log1p(F.size(words).cast("double")) / 10, F.lit(1.0)),
    )


def with_features(docs: DataFrame, name: str, text_col: str) -> DataFrame:
    words = free_name(docs, f"{name}_words")
    docs = docs.withColumn(words, m.words_of(F.col(text_col)))
    return docs.withColumn(name, text_features(F.col(words), F.col(text_col))).drop(words)


def weighted_sum(features: Column, weights: tuple[float, ...]) -> Column:
    total = F.lit(0.0)
    for i, weight in enumerate(weights):
        total = total + features[i] * weight
    return total


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measurements, and the raw score that is mapped to 0.7."""

    weights: tuple[float, ...] = ()
    threshold: float = 0.0
    spread: float = 1.0

    def score(self, features: Column) -> Column:
        """0 to 1, rising with the chance of being preferred; 0.7 at the threshold."""
        steps = (weighted_sum(features, self.weights) - self.threshold) / self.spread + math.log(ACCEPTED / (1 - ACCEPTED))
        return F.when(F.lit(bool(self.weights)), 1 / (1 + F.exp(-steps))).otherwise(F.lit(ACCEPTED))


def _sums_by_range(labelled: DataFrame, weights: np.ndarray) -> list[np.ndarray]:
    """For poor and good documents one row per range of scores: their number, and the sums of
    their measurements and of the products of each two measurements."""
    width = max(RANGE_WIDTH, float(np.abs(weights).sum()) / MOST_RANGES)
    place = F.floor(weighted_sum(F.col("features"), tuple(weights.tolist())) / width)
    x = [F.col("features")[i] for i in range(len(weights))]
    sums = [F.count(F.lit(1)), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in zip(*np.triu_indices(len(x))))]
    rows = labelled.groupBy("label", place.alias("place")).agg(*(total.alias(f"s{i}") for i, total in enumerate(sums))).collect()
    return [np.array([row[2:] for row in rows if row.label == label], "f8") for label in (0, 1)]


def _pair_loss(sums: list[np.ndarray], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a poor document, its gradient and its curvature."""
    size = len(weights)
    upper = np.triu_indices(size)
    (n_poor, poor), (n_good, good) = ((part[:, 0], part[:, 1 : size + 1] / part[:, :1]) for part in sums)
    ahead = (good @ weights)[:, None] - (poor @ weights)[None, :]
    share = np.outer(n_good / n_good.sum(), n_poor / n_poor.sum())
    wrong = np.exp(-np.logaddexp(0, ahead))
    loss = float((share * np.logaddexp(0, -ahead)).sum())
    pull = share * wrong
    gradient = pull.sum(axis=0) @ poor - pull.sum(axis=1) @ good
    bend = pull * (1 - wrong)
    crossed = good.T @ bend @ poor
    curvature = -crossed - crossed.T
    for part, total in zip(sums, (bend.sum(axis=0), bend.sum(axis=1)), strict=True):
        squares = np.zeros((size, size))
        squares[upper] = (total / part[:, 0]) @ part[:, size + 1 :]
        curvature += squares + np.triu(squares, 1).T
    return loss, gradient, curvature


def _fit_weights(labelled: DataFrame, size: int) -> np.ndarray:
    """Newton's method on the loss over all pairs, with a small penalty on large weights."""
    weights, step, best, penalty = np.zeros(size), np.zeros(size), math.inf, None
    for _ in range(MOST_STEPS):
        tried = weights + step
        loss, gradient, curvature = _pair_loss(_sums_by_range(labelled, tried), tried)
        if penalty is None:  # without weights the curvature is a quarter of the mean squared difference
            penalty = PENALTY * 4 * np.diag(curvature)
        loss += penalty @ tried**2 / 2
        if loss > best + 1e-6:
            step = step / 2
            continue
        weights, best = tried, loss
        step = -np.linalg.lstsq(curvature + np.diag(penalty), gradient + penalty * weights, rcond=1e-12)[0]
        if np.abs(step).max() <= 1e-3 * max(1.0, np.abs(weights).max()):
            break
    return weights


def _best_threshold(scored: DataFrame) -> float:
    """The score that parts the classes best; the middle one of equally good ones.

    Quantiles of each class are tried, and each is judged by all rows of ``scored``. The
    threshold lies halfway between the best one and the next lower score.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = scored.groupBy("label").agg(F.percentile_approx("raw", shares, 10 * QUANTILES).alias("cuts")).collect()
    cuts = sorted({cut for row in found for cut in row.cuts})
    search = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="raw", outputCol="range")
    counts = np.zeros((2, len(cuts) + 1))
    for row in search.transform(scored).groupBy("label", "range").count().collect():
        counts[row.label, int(row.range)] = row["count"]
    poor, good = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)[:, :-1]
    right = poor + 1 - good
    best = np.flatnonzero(right >= right.max() - 1e-12)
    cut = cuts[best[len(best) // 2]]
    lower = scored.where(F.col("raw") < cut).agg(F.max("raw")).first()[0]
    return cut if lower is None else (cut + lower) / 2


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Fit on all documents of ``labels`` (1 good, 0 poor, null unknown).

    Ids labelled both ways count for both classes. Without documents of both classes the model
    accepts everything.
    """
    label = F.col(label_col).cast("int")
    known = labels.where(label.isin(0, 1)).select(F.col(id_col).alias("id"), label.alias("label")).dropna().distinct()
    # only the measurements are joined with the labels, not the texts
    measured = with_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "features", "text")
    labelled = written(measured.select("id", "features").join(known, "id"), "labelled")
    if labelled.select("label").distinct().count() < 2:
        return QualityModel()
    weights = tuple(_fit_weights(labelled, len(labelled.first().features)).tolist())
    scored = labelled.select("label", weighted_sum(F.col("features"), weights).alias("raw"))
    spread = scored.agg(F.stddev_pop("raw")).first()[0]
    return QualityModel(weights, _best_threshold(scored), spread / 2 or 1.0)


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``score`` from 0 to 1, and ``predicted``: 1 from a score of 0.7 on.

    Null texts are scored as empty ones; repeated rows get equal scores.
    """
    scored = with_features(docs.select(id_col, text_col), "measured_features", text_col)
    scored = scored.select(id_col, model.score(F.col("measured_features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_preferred(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches 0.7, with their columns."""
    features = free_name(docs, "features")
    scored = with_features(docs, features, text_col)
    return keep_where(scored, model.score(F.col(features)) >= ACCEPTED).select(docs.columns)
