"""Toxicity scores from a linear classifier on character n-grams.

The features are the n-grams of four to six characters that a text holds, spaces at word
ends included. Each is scaled by its naive Bayes log-count ratio, the log of how much more
often toxic texts hold it than others, and a logistic regression weighs the scaled features.

Null and empty texts hold no feature and get the score of the intercept alone. So does every
text when the labelled texts are all of one class; the intercept is then their share of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.characters import letters
from sensorium.llm.sampling import bounded_sample

SIZES = (4, 5, 6)
TABLE_BITS = 22
FEATURES = 5000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by feature number, zero for features that say nothing, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_features(text: str | None) -> np.ndarray:
    """Numbers of the text's n-grams below ``2 ** TABLE_BITS``, repeats included."""
    codes, found = letters(text), []
    hashed = np.zeros(len(codes), dtype=np.uint32)
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            break
        hashed = (hashed[: len(codes) - size + 1] ^ codes[size - 1 :]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if size in SIZES:
            found.append(hashed >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Weights and intercept for a sparse matrix, by Nesterov's gradient method with a small ridge."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights, intercept = np.zeros(width), float(np.log(share / (1 - share)))
    ahead, ahead_intercept, ridge = weights, intercept, 1e-4
    norms = np.bincount(rows, values**2, minlength=len(labels))
    step = 4 / (norms.mean() + 1)
    for turn in range(300):
        logits = np.bincount(rows, values * ahead[columns], minlength=len(labels)) + ahead_intercept
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        new = ahead - step * (np.bincount(columns, values * error[rows], minlength=width) + ridge * ahead)
        new_intercept = ahead_intercept - step * error.sum()
        pace = turn / (turn + 3)
        ahead, ahead_intercept = new + pace * (new - weights), new_intercept + pace * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return weights, float(intercept)


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", max_documents: int = 8000
) -> ToxicityModel:
    """Fit on about ``max_documents`` labelled documents at most.

    The sample of labels is broadcast to the documents. Only the ``FEATURES`` n-grams that tell
    the classes apart best reach the driver.
    """
    known = labels.select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    sample = F.broadcast(bounded_sample(known, max_documents))
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(sample, "doc_id").select("text", "label")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 1 << TABLE_BITS), dtype=np.int32)
        for batch in batches:
            for content, toxic in zip(batch["text"], batch["label"], strict=True):
                held[int(toxic > 0), np.unique(ngram_features(content))] += 1
        seen = np.flatnonzero(held.any(axis=0))
        yield pd.DataFrame({"feature": seen, "clean": held[0, seen], "toxic": held[1, seen]})

    counted = texts.mapInPandas(count, "feature int, clean long, toxic long")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = {row["label"] > 0: row["count"] for row in texts.groupBy((F.col("label") > 0).alias("label")).count().collect()}
    toxic_rate = (F.col("toxic") + 1) / (sizes.get(True, 0) + 2)
    clean_rate = (F.col("clean") + 1) / (sizes.get(False, 0) + 2)
    told = F.abs(toxic_rate - clean_rate) / F.sqrt(toxic_rate + clean_rate)
    best = counted.select("feature", F.log(toxic_rate / clean_rate).alias("ratio"), told.alias("told"))
    best = best.orderBy(F.desc("told"), "feature").limit(FEATURES).toPandas().sort_values("feature")
    features, ratios = best["feature"].to_numpy(), best["ratio"].to_numpy()

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.flatnonzero(np.isin(features, ngram_features(content))) for content in batch["text"]]
            yield pd.DataFrame({"label": (batch["label"] > 0).astype("int32"), "held": held})

    chosen = texts.mapInPandas(select, "label int, held array<int>").toPandas()
    truth = chosen["label"].to_numpy(dtype=float)
    if len(set(truth)) < 2:
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        return ToxicityModel(features[:0], ratios[:0], float(np.log(share / (1 - share))))
    rows = np.repeat(np.arange(len(chosen)), chosen["held"].str.len())
    columns = np.concatenate(chosen["held"].tolist()).astype(int)
    weights, intercept = fit_logistic(rows, columns, ratios[columns], truth, len(features))
    return ToxicityModel(features, weights * ratios, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, the probability that a text is toxic."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << TABLE_BITS, dtype=np.float32)
        table[model.features] = model.weights
        for batch in batches:
            scores = []
            for content in batch:
                found = ngram_features(content)
                logit = model.intercept + float(table[np.unique(found[table[found] != 0])].sum())
                scores.append(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
            yield pd.Series(scores, dtype="float64")

    return documents.withColumn("toxicity", toxicity(F.col(text)))
