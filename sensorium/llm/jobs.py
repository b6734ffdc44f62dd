"""Corpus jobs: each takes a Spark session and the folder that holds the input tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` says of some documents
whether they are of good quality and whether they are toxic. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import (
    digests,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    ranked_search,
    simhash,
    surrogates,
    token_counts,
    toxicity,
)
from sensorium.llm.sampling import held_out
from sensorium.sources.tables import read_table

#: Shares of the training mix by domain.
DOMAIN_TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
#: Session setting with the secret key of surrogates for personal data.
SURROGATE_KEY = "spark.sensorium.surrogateKey"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The session's key for surrogates; without one, a new key that is forgotten after the run.

    Runs that should give an entity the same surrogate need the same key.
    """
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def domain() -> Column:
    """A labelled document's domain; toxic texts count as such whatever their quality."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its site; a source's texts in one language count as a path."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_classifier.learn_quality(documents, labels)
    return quality_classifier.score_quality(documents, model, F.col("source"), F.col("lang"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens, with the CRC-32 of its ids to check them by."""
    pieces = packing.tokenized_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document, compared with an edited copy and with the next document."""
    return digests.compare_with_edits(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(documents.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), surrogate_key(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicate_classes(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word shingles and class of every document, linked where 85 % of two documents' shingles agree."""
    return jaccard_join.similar_document_classes(read_table(spark, folder, "documents"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item, where its text may have leaked from or to."""
    return ranked_search.best_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur for the domains to meet their target shares."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = mixing.learn_domains(documents, labels.select("doc_id", domain().alias("domain")))
    return mixing.document_rates(documents, model, DOMAIN_TARGETS)
