"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, most frequent
first; so does a document's. The distance adds up how far each of the document's n-grams is
from its place in the language's list, and the nearest language wins. Ties go to the first
language in alphabetical order.

A null text, or one without letters, is ``und`` with score 0. The same holds for every text
when there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.characters import letters
from sensorium.llm.sampling import bounded_sample

PROFILE_LENGTH = 300
CODE_BITS = 21


def ngram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, each packed into one number, and their counts."""
    one = codes.astype(np.int64)
    two = one[:-1] << CODE_BITS | one[1:]
    return np.unique(np.concatenate([one, two, two[:-1] << CODE_BITS | one[2:]]), return_counts=True)


def ranked(ngrams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams, equal counts in order of their number."""
    if len(ngrams) > length:
        enough = counts >= np.partition(counts, len(counts) - length)[len(counts) - length]
        ngrams, counts = ngrams[enough], counts[enough]
    return ngrams[np.lexsort((ngrams, -counts))][:length]


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_documents: int = 20_000
) -> dict[str, list[int]]:
    """Profile of each language in ``labelled``, from about ``max_documents`` of its rows at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("lang"):
                codes = [found for found in map(letters, group["text"]) if len(found)]
                if codes:
                    ngrams, counts = ngram_counts(np.concatenate(codes))
                    yield pd.DataFrame({"lang": name, "ngram": ngrams, "n": counts})

    known = labelled.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counted = bounded_sample(known, max_documents).select("text", "lang").mapInPandas(count, "lang string, ngram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    profiles: dict[str, list[int]] = {}
    for row in top.where(F.col("rank") <= PROFILE_LENGTH).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``documents`` with a struct ``language`` of ``lang`` and ``score``.

    The score is 1 for a document whose profile equals the language's and 0 for one that shares
    no n-gram with it.
    """
    names = list(profiles)
    orders = [np.argsort(profile) for profile in profiles.values()]
    sorted_ngrams = [np.array(profile)[order] for profile, order in zip(profiles.values(), orders, strict=True)]

    def nearest(content: str | None) -> tuple[str, float]:
        codes = letters(content)
        if not len(codes) or not names:
            return "und", 0.0
        top = ranked(*ngram_counts(codes), PROFILE_LENGTH)
        distances = []
        for ngrams, order in zip(sorted_ngrams, orders, strict=True):
            at = np.minimum(np.searchsorted(ngrams, top), len(ngrams) - 1)
            moved = np.abs(order[at] - np.arange(len(top)))
            distances.append(np.where(ngrams[at] == top, moved, PROFILE_LENGTH).sum())
        best = int(np.argmin(distances))
        return names[best], 1 - float(distances[best]) / (PROFILE_LENGTH * len(top))

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([nearest(content) for content in batch], columns=["lang", "score"])

    return documents.withColumn("language", language(F.col(text)))
