"""Reports over the message log: counts, offset coverage, key skew and compaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.sources.message_log import publish, read_log
from sensorium.sources.topic import key_text

log = logging.getLogger(__name__)

DEFAULT_TOPICS = ("sensores", "test_topic")
KEYED_TOPIC = "test_topic"


def _per_position(records: DataFrame, *extra: str) -> DataFrame:
    """One row per (topic, partition, offset) with its delivery count.

    Positions are spread evenly over tasks, so a hot topic or key is harmless here;
    the per-group rollups that follow are partially aggregated before their shuffle.
    """
    return records.groupBy("topic", "partition", "offset", *extra).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("timestamp").alias("timestamp"),
    )


def topic_message_count(
    spark: SparkSession, records: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS
) -> DataFrame:
    """Messages, deliveries and deletion markers per listed topic; absent topics count zero."""
    wanted = list(dict.fromkeys(topics))
    pos = _per_position(records.where(F.col("topic").isin(wanted)))
    counts = pos.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("null_value").cast("long").alias("null_values"),
    )
    listed = spark.createDataFrame([(t,) for t in wanted], T.StructType([T.StructField("topic", T.StringType())]))
    # The listed topics are a parameter of a handful of names; Spark broadcasts them.
    return listed.join(counts, "topic", "left").select(
        "topic",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
    )


def topic_partition_offsets(records: DataFrame) -> DataFrame:
    """Offset coverage and redelivery per topic partition."""
    pos = _per_position(records)
    return pos.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("deliveries").alias("deliveries"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def message_count_by_key(records: DataFrame) -> DataFrame:
    """Messages and deliveries per (topic, key); a missing key is one group."""
    pos = records.groupBy("topic", "partition", "offset").agg(
        F.first("key").alias("key"), F.count(F.lit(1)).alias("deliveries")
    )
    return pos.groupBy("topic", key_text(F.col("key")).alias("key")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("deliveries").alias("deliveries")
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """The latest record of each key (greatest timestamp, then partition, then offset).

    Deletion markers (NULL values) are kept so that merging batches in any order
    still lets a later deletion win; :func:`latest_message_per_key` drops them.
    The ``max`` over a struct is folded on the map side, so a very hot key costs
    one row per task in the shuffle.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", F.col("value").cast("string").alias("value")))
    return (
        records.groupBy(key_text(F.col("key")).alias("key"))
        .agg(latest.alias("m"))
        .select("key", "m.value", "m.partition", "m.offset", "m.timestamp")
    )


def latest_message_per_key(records: DataFrame, topic: str = KEYED_TOPIC) -> DataFrame:
    """Compacted view of a keyed topic: the latest message per key, deletions applied."""
    return latest_per_key(records.where(F.col("topic") == F.lit(topic))).where(F.col("value").isNotNull())


def generate_keyed_messages(spark: SparkSession, n: int, key_format: str = "mensaje_%d") -> DataFrame:
    """``n`` keyed messages: key ``mensaje_<i>`` and a one-field JSON value, built in parallel."""
    i = F.col("id")
    return spark.range(n).select(
        F.format_string(key_format, i).alias("key"),
        F.to_json(F.struct(F.format_string("Mensaje número %d", i).alias("mensaje"))).alias("value"),
    )


def message_count(records: DataFrame) -> int:
    """Number of records; 0 for an empty log."""
    return records.count()


def keyed_message_flow(spark: SparkSession, records: DataFrame, log_root: str) -> DataFrame:
    """Publish the messages of the keyed topic to an empty log, then count the messages of each key and value there."""
    messages = records.where(F.col("topic") == KEYED_TOPIC).dropDuplicates(["partition", "offset"]).select("key", "value")
    publish(spark, log_root, KEYED_TOPIC, messages)
    published = read_log(spark, log_root, KEYED_TOPIC)
    log.info("%s holds %d messages", KEYED_TOPIC, message_count(published))
    return published.groupBy("key", "value").agg(F.count("*").alias("messages"))
