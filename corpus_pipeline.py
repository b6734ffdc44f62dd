"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote. The first four return documents with
unchanged columns; the last one returns the training sequences and which documents lie in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.llm import jobs, mixing, packing, quality_rules, simhash, surrogates
from sensorium.llm.storage import stored
from sensorium.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return simhash.keep_one_per_class(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return surrogates.replace_personal_data(docs, jobs.surrogate_key(spark))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target shares of good, poor and toxic text ask for."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", jobs.domain().alias("domain"))
    return mixing.mix_documents(docs, mixing.learn_domains(docs, labels), jobs.DOMAIN_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return packing.training_sequences(packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("domain mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
