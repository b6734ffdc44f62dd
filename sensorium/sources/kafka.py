"""Reading and writing a message broker topic through Spark's Kafka connector.

The records come out in the layout the rest of the library takes (the message
log's columns), so every job that reads ``topic_records`` can read a live topic.
The connector package (``spark-sql-kafka``) must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_COLUMNS = [
    F.col("topic"),
    F.col("partition"),
    F.col("offset"),
    # The connector's timestamp is an instant; the jobs compare wall-clock times.
    F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    F.col("timestampType").alias("timestamp_type"),
    F.col("key"),
    F.col("value"),
]


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """A streaming DataFrame of the topics' records in the message-log layout."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*_RECORD_COLUMNS)


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topics: str, **options: str) -> DataFrame:
    """All records currently in the topics, as a batch DataFrame."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topics)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*_RECORD_COLUMNS)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``messages`` (``value`` and optionally ``key``, as text or bytes) to ``topic``."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in messages.columns:
        cols.append(F.col("key").cast("binary").alias("key"))
    (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
