"""Ranked lexical search of many queries at once, by dual-tree search.

Documents are scored by their words: a query's words count by their rarity, and by how often the
document holds them for its length (BM25 in whole numbers, see :func:`word_weight` and
:func:`occurrence_weight`). A document and a query are vectors over the queries' vocabulary, and
a score is their product.

Queries form a tree, and so do the documents of each batch. A tree node holds the largest value of
every coordinate below it, so the product of two nodes bounds every score between them. A pair
whose bound is under the weakest of the ``k`` best scores that each of its queries has so far is
left out with all its documents and queries; the others are split, level by level, until single
documents are scored. Bounds never cut a document that belongs in the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.storage import stored

#: ASCII characters that end a word, as a table that also lower-cases A to Z.
SEPARATED = bytes(code + 32 if chr(code).isupper() else code if chr(code).isalnum() or code > 127 else 32 for code in range(256))
#: Words of the queries that are searched in one pass.
WORDS_PER_PASS = 1 << 14
#: Cells of the largest matrix in a task.
CELLS = 1 << 23
#: Documents that are searched first to learn which scores are worth keeping.
FIRST_DOCUMENTS = 20_000
BRANCHES = 4
NO_KEY = 2**63 - 1


def terms(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode().translate(SEPARATED).split()


def word_weight(documents: int, holding: int) -> int:
    """Rarity of a word that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def occurrence_weight(times: np.ndarray, length: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What ``times`` occurrences count in documents of ``length`` words, of all ``words`` in the corpus."""
    relative = 25 + 75 * length * documents // words
    return 1_000_000_000 * times // (1000 * times + 8 * relative)


def highest(rows: np.ndarray) -> np.ndarray:
    """The largest values of every ``BRANCHES`` rows together."""
    together = rows[::BRANCHES].copy()
    for start in range(1, BRANCHES):
        others = rows[start::BRANCHES]
        np.maximum(together[: len(others)], others, out=together[: len(others)])
    return together


def tree(rows: np.ndarray) -> list[np.ndarray]:
    """Levels of a tree over ``rows``, which are the first: the largest values of ``BRANCHES`` nodes below each node."""
    levels = [rows]
    while len(levels[-1]) > BRANCHES:
        levels.append(highest(levels[-1]))
    return levels


class Best:
    """The ``k`` best documents of each query so far, equal scores by key; ``least`` is what a new one must reach."""

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.least, self.k = least.copy(), k
        self.scores = [np.zeros(0, dtype=np.int64) for _ in least]
        self.keys = [np.zeros(0, dtype=np.int64) for _ in least]

    def add(self, query: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.concatenate([self.scores[query], scores]), np.concatenate([self.keys[query], keys])
        order = np.lexsort((keys, -scores))[: self.k]
        self.scores[query], self.keys[query] = scores[order], keys[order]
        if len(order) == self.k:
            self.least[query] = max(self.least[query], self.scores[query][-1])


def search_trees(documents: np.ndarray, keys: np.ndarray, queries: list[np.ndarray], best: Best) -> None:
    """Adds to ``best`` every document that can be among a query's best; ``queries`` is their tree."""
    # Documents that suit the same queries about equally well share a node, which keeps bounds close.
    suited = documents @ queries[-1].T
    order = np.lexsort((suited.max(axis=1), suited.argmax(axis=1)))
    levels, keys = tree(documents[order]), keys[order]
    least = [best.least]
    for _ in queries[1:]:
        least.append(-highest(-least[-1]))

    left, right = len(levels) - 1, len(queries) - 1
    open_pairs = np.ones((len(levels[left]), len(queries[right])), dtype=bool)
    while True:
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        bounds = levels[left][rows] @ queries[right][columns].T
        closed = ~open_pairs[np.ix_(rows, columns)] | (bounds < least[right][columns])
        if not left and not right:
            break
        open_pairs[np.ix_(rows, columns)] = ~closed
        if left:
            left -= 1
            open_pairs = open_pairs.repeat(BRANCHES, axis=0)[: len(levels[left])]
        if right:
            right -= 1
            open_pairs = open_pairs.repeat(BRANCHES, axis=1)[:, : len(queries[right])]
    # Without nodes above them, the bounds are the scores.
    for column in np.flatnonzero(~closed.all(axis=0)):
        found = ~closed[:, column]
        best.add(columns[column], bounds[found, column].astype(np.int64), keys[rows[found]])


class Queries(NamedTuple):
    """Queries searched together: their numbers, the tree of their vectors and what a score must reach."""

    numbers: np.ndarray
    levels: list[np.ndarray]
    least: np.ndarray


def word_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in words, and ``words`` (places in the vocabulary) with their ``times``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("length long, words array<int>, times array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = terms(text)
                known = Counter(map(shared.value.get, found))
                known.pop(None, None)
                rows.append((len(found), list(known), list(known.values())))
            yield pd.DataFrame(rows, columns=["length", "words", "times"])

    return documents.select("doc_id", count.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")


def best_of(vectors: DataFrame, queries: Queries, documents: int, words: int, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the ``k`` best documents of each query."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)
    width = queries.levels[0].shape[1]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        best = Best(asked.least, k)
        for batch in batches:
            for start in range(0, len(batch), max(1, CELLS // width)):
                part = batch.iloc[start : start + max(1, CELLS // width)]
                sizes = part["words"].map(len).to_numpy()
                row, place = np.repeat(np.arange(len(part)), sizes), np.concatenate(part["words"].to_list())
                times = np.concatenate(part["times"].to_list()).astype(np.int64)
                cells = np.zeros((len(part), width), dtype=asked.levels[0].dtype)
                cells[row, place] = occurrence_weight(times, part["length"].to_numpy()[row], documents, words)
                search_trees(cells, part["doc_id"].to_numpy(), asked.levels, best)
        for number, keys, scores in zip(asked.numbers, best.keys, best.scores, strict=True):
            yield pd.DataFrame({"query": number, "doc_id": keys, "score": scores})

    found = vectors.mapInPandas(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(documents: DataFrame, block: list, k: int) -> DataFrame:
    counts = [Counter(terms(row["text"])) for row in block]
    vocabulary = {word: place for place, word in enumerate(sorted(set().union(*counts)))}
    vectors = stored(word_vectors(documents, vocabulary), "word_vectors")
    total = vectors.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("words")).first()
    # At most one row for each word of the queries.
    holding = dict(vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect())

    weights = np.array([word_weight(total["documents"], holding.get(place, 0)) for place in range(len(vocabulary))])
    cells = np.zeros((len(block), len(vocabulary)), dtype=np.int64)
    for row, words in zip(cells, counts, strict=True):
        for word, times in words.items():
            row[vocabulary[word]] = times * weights[vocabulary[word]]
    # Floating point is faster and exact while no sum can pass 2 ** 53.
    cells = cells.astype(np.float64 if cells.sum(axis=1).max() * 1_000_000 < 2**53 else np.int64)
    # Queries whose heaviest word is the same lie together.
    order = np.argsort(cells.argmax(axis=1), kind="stable")
    numbers = np.array([row["query"] for row in block])[order]
    queries = Queries(numbers, tree(cells[order]), np.ones(len(block), dtype=np.int64))

    matching = vectors.where(F.size("words") > 0)
    first = matching.where(F.rand(seed=1) < FIRST_DOCUMENTS / max(1, total["documents"]))
    reached = {
        row["query"]: row["score"]
        for row in best_of(first, queries, *total, k).where(F.col("rank") == k).select("query", "score").collect()
    }
    least = np.array([reached.get(number, 1) for number in numbers.tolist()], dtype=np.int64)
    return best_of(matching, queries._replace(least=least), *total, k)


def best_documents(
    queries: DataFrame, documents: DataFrame, k: int = 10, query_key: Column | str = "item_id", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each query.

    Only scores above 0 count, so a query gets fewer documents if fewer hold one of its words, and
    none if it is empty or null. Equal scores are ranked by key, documents without a key last.
    Repeated rows of ``queries`` count once; repeated documents count each.

    Queries are searched in blocks of about ``WORDS_PER_PASS`` words, each in one pass over all
    documents. A block, its vocabulary and its word counts are all that reaches the driver.
    """
    spark = documents.sparkSession
    size = F.size(F.split(F.col("text"), "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"))
    asked = queries.select(F.col(query_key).alias("item_id") if isinstance(query_key, str) else query_key, F.col(text).alias("text"))
    asked = asked.where(F.col("text").isNotNull()).distinct()
    asked = stored(asked.select("*", F.monotonically_increasing_id().alias("query"), size.alias("words")), "queries")
    blocks = -(-(asked.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_PASS)
    documents = documents.select(F.coalesce(F.col(key), F.lit(NO_KEY)).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = spark.createDataFrame([], "query long, doc_id long, score long, rank int")
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).collect()
        if any(terms(row["text"]) for row in block):
            found = found.unionByName(stored(_search_block(documents, block, k), "found"))
    return found.join(asked.select("query", "item_id"), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_KEY)).alias("doc_id"), "score"
    )
