"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; the rest of the web text is
unlabelled and holds good and bad documents alike. With the share of good
documents (the class prior, estimated from the labels), the risk of a
classifier is known without a single negative example:

    prior * loss(positives as good) + max(0, loss(unlabelled as bad) - prior * loss(positives as bad))

The second part estimates the loss on the bad documents, which can't be less
than nothing; where the estimate drops below zero the model has begun to fit
noise, and that part is left out of the step. The model is a logistic one over a dozen measures of
each whole text, so its score is the estimated chance that a text is good.

It is fitted on at most ``sample_rows`` positives and as many unlabelled rows,
chosen by hash; every document is scored. NULL and empty texts are scored like any other text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.hashing import in_slices, joined_bytes, word_bounds, word_hashes
from wagewise.sources.workbooks import ship_code_with_tasks

SAMPLE_ROWS = 20_000
# Documents that score at least this much are kept.
KEEP_SCORE = 0.3
STEPS, STEP_SIZE, DECAY = 2000, 0.05, 1e-4


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: shares of kinds of characters and words, repetition and length."""
    data, bounds = joined_bytes(texts)
    starts, ends, first = word_bounds(data, bounds)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])

    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, other = (data >= 48) & (data <= 57), data >= 128
    space = (data == 32) | ((data >= 9) & (data <= 13))
    stops = (data == 44) | (data == 46)
    marks = ~(upper | lower | digit | other | space | stops)
    visible = np.maximum(per_text(~space, bounds), 1)
    words = np.diff(first)
    some = np.maximum(words, 1)
    hashes = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(words)), words)
    follows = np.zeros(len(hashes), dtype=bool)
    follows[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    # Distinct words of each text: neighbours differ once a text's hashes are sorted.
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])
    alone = ends - starts == 1
    letterless = per_text(upper | lower | other, np.append(starts, len(data))) == 0 if len(starts) else np.zeros(0, bool)
    distinct = per_text(fresh, first)
    return np.column_stack([
        per_text(marks, bounds) / visible, per_text(upper, bounds) / visible, per_text(digit, bounds) / visible,
        per_text(stops, bounds) / visible, per_text(data == 10, bounds) / some, per_text(follows, first) / some,
        per_text(alone, first) / some, per_text(letterless, first) / some, distinct / some, distinct / np.sqrt(some),
        np.minimum(visible / some, 40) / 10, np.log1p(words), words == 0,
    ]).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised text features; small whatever the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        values = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk by gradient steps (Adam) from a model that knows only the prior."""
    if not len(positives) or not len(unlabelled):
        width = positives.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))), prior)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    good, web = (np.clip((x - mean) / scale, -8, 8) for x in (positives, unlabelled))
    good, web = (np.column_stack([x, np.ones(len(x))]) for x in (good, web))
    w = np.zeros(good.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p_good, p_web = (1 / (1 + np.exp(-np.clip(x @ w, -40, 40))) for x in (good, web))
        bad_risk = -np.log1p(-np.minimum(p_web, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        slope = prior * (good.T @ (p_good - 1)) / len(good)
        if bad_risk >= 0:
            slope = slope + web.T @ p_web / len(web) - prior * (good.T @ p_good) / len(good)
        slope[:-1] += DECAY * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def feature_column(text: Column) -> Column:
    def lists(texts: pa.Array) -> pa.Array:
        rows = text_features(texts)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return in_slices(lists, texts)
    return features(text)


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``documents`` (doc_id, text).

    Labels of 0 serve the estimate of the prior alone. Labelled ids without a document are of no use and do no harm.
    """
    ship_code_with_tasks()
    known = labels.where(F.col("quality").isNotNull())
    share = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = min(0.99, max(0.01, share if share is not None else 0.5))
    trusted = known.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = max(1, documents.count())
    picked = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("web")), F.lit(1 << 30)) < int(min(1.0, sample_rows / rows) * (1 << 30))
    marked = (documents.join(F.broadcast(trusted.withColumn("good", F.lit(True))), "doc_id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce(picked, F.lit(False)).alias("web")))
    sample = marked.where("good or web").select("good", "web", feature_column(F.col("text")).alias("features")).toArrow()
    width = text_features(pa.array([""])).shape[1]
    features = np.array(sample["features"].to_pylist(), dtype=float).reshape(-1, width)
    good, web = (np.array(sample[c].to_pylist(), dtype=bool) for c in ("good", "web"))
    return fit(features[good], features[web], prior)


def score_column(model: QualityModel, text: Column) -> Column:
    """The model's chance that a text is good, from 0 to 1."""
    ship_code_with_tasks()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(lambda some: pa.array(model.score(text_features(some))), texts)
    return score(text)
