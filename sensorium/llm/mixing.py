"""Mixing documents so that each domain gets its share of the tokens.

Only some documents have a known domain. A naive Bayes classifier learns from them which words
tell the domains apart and gives every document a probability for each domain. A document so
adds its tokens to several domains in part. Projected gradient descent then finds a rate for
each document, how often it should occur in the mix, with which the expected tokens of every
domain meet the target.

Everything over documents is DataFrame expressions and sums; only sums by domain reach the
driver. Tokens are counted as words. A null text has none and keeps rate 1. Without labelled
documents or tokens there is nothing to balance, and every rate is 1.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.quality_rules import let, words
from sensorium.llm.sampling import bounded_sample
from sensorium.llm.storage import stored

log = logging.getLogger(__name__)

STEPS = 25
#: Part of its goal by which a domain's tokens may miss it.
CLOSE_ENOUGH = 1e-3
#: Rates this near to 1 count as 1, so that what the fit moves them by neither drops nor repeats a document.
SAME_RATE = 1e-2
CHANCES = 1 << 40


@dataclass(frozen=True)
class DomainModel:
    """``bases`` holds a log score by domain, ``weights`` what each telling word adds to it."""

    domains: list[str]
    bases: list[float]
    weights: dict[str, list[float]]


def learn_domains(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: int = 400, max_documents: int = 8000
) -> DomainModel:
    """Learn from ``labels`` (``key`` and ``domain``), about ``max_documents`` rows of it at most.

    The model keeps the ``vocabulary`` words, alike for each domain, whose presence tells most.
    """
    known = labels.select(F.col(key).alias("doc_id"), "domain").dropna().dropDuplicates(["doc_id"])
    sample = F.broadcast(bounded_sample(known, max_documents))
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(sample, "doc_id")
    held = stored(texts.select("domain", F.array_distinct(words(F.col("text"))).alias("words")), "labelled_words")
    sizes = {row["domain"]: row["count"] for row in held.groupBy("domain").count().orderBy("domain").collect()}
    if not sizes:
        return DomainModel([], [], {})
    counts = held.select("domain", F.explode("words").alias("word")).groupBy("word").pivot("domain", list(sizes)).count().fillna(0)
    shares = {name: (F.col(f"`{name}`") + 0.1) / (size + 0.2) for name, size in sizes.items()}
    everywhere = sum(F.col(f"`{name}`") for name in sizes) / sum(sizes.values()) + 1e-6
    told = [F.abs(share - everywhere) / F.sqrt(everywhere) for share in shares.values()]
    scored = counts.select("word", F.array(*shares.values()).alias("shares"), F.posexplode(F.array(*told)).alias("domain", "told"))
    best = Window.partitionBy("domain").orderBy(F.desc("told"), "word")
    chosen = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= max(1, vocabulary // len(sizes)))
    rows = {row["word"]: np.array(row["shares"]) for row in chosen.select("word", "shares").collect()}
    bases = np.log(np.array(list(sizes.values())) / sum(sizes.values())) + sum(np.log1p(-share) for share in rows.values())
    return DomainModel(list(sizes), bases.tolist(), {word: np.log(share / (1 - share)).tolist() for word, share in rows.items()})


def domain_posteriors(word_list: Column, model: DomainModel) -> Column:
    """Array of the probability of each of the model's domains."""
    if not model.domains:
        return F.array().cast("array<double>")
    known = F.array(*map(F.lit, model.weights)).cast("array<string>")
    weights = F.array(*(F.array(*map(F.lit, weight)) for weight in model.weights.values()))
    start = F.array(*map(F.lit, model.bases))
    scores = F.aggregate(
        F.array_intersect(word_list, known),
        start,
        lambda sums, word: F.zip_with(sums, F.get(weights, (F.array_position(known, word) - 1).cast("int")), lambda a, b: a + b),
    )
    odds = F.transform(F.array(scores), lambda s: F.transform(s, lambda one: F.exp(one - F.array_max(s))))[0]
    return F.transform(F.array(odds), lambda o: F.transform(o, lambda one: one / F.aggregate(o, F.lit(0.0), lambda a, b: a + b)))[0]


def rate(posteriors: Column, steps: list[float]) -> Column:
    """Rate of a document: 1, less the step of each domain it belongs to, and never negative.

    A domain that is to grow has a negative step.
    """
    return F.greatest(F.lit(0.0), reduce(lambda r, k: r - F.lit(steps[k]) * F.get(posteriors, F.lit(k)), range(len(steps)), F.lit(1.0)))


def weighed(documents: DataFrame, model: DomainModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``tokens`` and ``posteriors`` of every document, stored."""
    split = documents.select(F.col(key).alias("doc_id"), words(F.col(text)).alias("words"))
    posteriors = domain_posteriors(F.col("words"), model).alias("posteriors")
    return stored(split.select("doc_id", F.size("words").cast("long").alias("tokens"), posteriors), "posteriors")


def fit_steps(documents: DataFrame, model: DomainModel, targets: dict[str, float]) -> list[float]:
    """Steps by domain with which the rates of ``documents`` (from ``weighed``) meet the targets.

    ``targets`` weighs the domains; one that it doesn't name gets nothing. The domain with the
    largest target sets the size of the mix and keeps all it has, once. Documents of a domain that
    is scarcer than its target are repeated, so that it never costs documents of another.
    Every pass descends along the gradient until each domain is close to its own goal; a step that
    leads uphill is halved. A document's part of the gradient depends on its probabilities alone, so
    the sum of all steps so far gives its rate, and no pass has to store one.
    """
    width = range(len(model.domains))
    steps = np.zeros(len(model.domains))
    p = [F.get("posteriors", F.lit(k)) for k in width]

    def totals(*values: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in documents.agg(*(F.sum(F.col("tokens") * value) for value in values)).first()])

    if not model.domains or (present := totals(*p)).sum() == 0:
        return steps.tolist()
    weights = np.array([max(0.0, targets.get(name, 0.0)) for name in model.domains])
    weights[present == 0] = 0.0
    largest = max(width, key=lambda k: (weights[k], present[k]))
    goal = present[largest] / (weights[largest] or 1.0) * weights
    allowed = CLOSE_ENOUGH * np.where(goal > 0, goal, present.sum())
    lowest, move, ridge = np.inf, np.zeros(len(steps)), None
    for _ in range(STEPS):
        now = rate(F.col("posteriors"), (steps + move).tolist())
        # The overlap of the domains' documents scales the gradient, so that one domain's step spares the others.
        counted = F.when(now > 0, 1.0).otherwise(0.0)
        height, *sums = totals(now * now / 2, *(now * p[k] for k in width), *(counted * p[j] * p[k] for j in width for k in width))
        height += goal @ (steps + move)
        if height > lowest + 1e-12 * present.sum():
            move = move / 2
            continue
        steps, lowest = steps + move, height
        missed, overlap = np.array(sums[: len(width)]) - goal, np.array(sums[len(width) :]).reshape(len(width), -1)
        if (np.abs(missed) <= allowed).all():
            break
        ridge = np.diag(1e-6 * np.diag(overlap) + 1e-9) if ridge is None else ridge
        move = np.linalg.solve(overlap + ridge, missed)
    else:
        log.warning("after %d passes the domains miss their tokens by %s", STEPS, dict(zip(model.domains, missed.tolist(), strict=True)))
    return steps.tolist()


def document_rates(documents: DataFrame, model: DomainModel, targets: dict[str, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``tokens``, ``domains`` (a probability by name) and ``rate`` of every document."""
    known = weighed(documents, model, text, key)
    steps = fit_steps(known, model, targets)
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    domains = F.map_from_arrays(names, "posteriors").alias("domains")
    return known.select("doc_id", "tokens", domains, rate(F.col("posteriors"), steps).alias("rate"))


def mix_documents(documents: DataFrame, model: DomainModel, targets: dict[str, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents``, with all their columns, each as often as its rate says.

    A hash of key and text decides on the fraction of a rate.
    """
    steps = fit_steps(weighed(documents, model, text, key), model, targets)
    split = documents.select(F.struct("*").alias("document"), words(F.col(text)).alias("words"))
    exact = rate(domain_posteriors(F.col("words"), model), steps)
    drawn = let(exact, lambda r: F.when(F.abs(r - 1) <= SAME_RATE, 1.0).otherwise(r))
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col("document")[key], F.col("document")[text]), F.lit(CHANCES)) / CHANCES
    copies = split.select("document", F.floor(drawn + chance).cast("int").alias("copies")).where("copies > 0")
    return copies.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")
