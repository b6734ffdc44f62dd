"""A file-backed message log with the columns a message-broker source delivers.

Records are ``topic, partition, offset, timestamp, timestamp_type, key, value,
headers`` and live as Parquet under ``<root>/topic=<name>/``. Jobs that consume
messages take a DataFrame of this shape, so the same code reads this log in
batch, as a file stream, or a broker topic through Spark's Kafka source.

Publishing is an append: every publish is a partition of its own, in which offsets are unique
and rise. Choosing among a real topic's partitions is left to the broker (see ``sources.kafka``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topic={topic}"


def read_log(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All records of ``topic`` (batch)."""
    return (
        spark.read.schema(_stored_schema())
        .parquet(topic_path(root, topic))
        .select(F.lit(topic).alias("topic"), *[f.name for f in LOG_SCHEMA.fields if f.name != "topic"])
    )


def stream_log(spark: SparkSession, root: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topic`` as a file stream; new publishes show up as new files."""
    reader = spark.readStream.schema(_stored_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_path(root, topic)).select(
        F.lit(topic).alias("topic"), *[f.name for f in LOG_SCHEMA.fields if f.name != "topic"]
    )


def _stored_schema() -> T.StructType:
    return T.StructType([f for f in LOG_SCHEMA.fields if f.name != "topic"])


def publish(
    spark: SparkSession, root: str, topic: str, messages: DataFrame, headers: Sequence[str] = ()
) -> DataFrame:
    """Append ``messages`` (columns ``value`` and, if they have one, ``key``; text or bytes) to ``topic``.

    Columns named in ``headers`` travel as message headers. Returns the published records.
    """
    key = F.col("key") if "key" in messages.columns else F.lit(None)
    named = [F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value")) for name in headers]
    # A number that no earlier publish has: its folder must not exist yet.
    partition = uuid.uuid4().int >> 97
    records = messages.select(
        F.lit(partition).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        key.cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.array(*named) if named else F.lit(None)).cast(T.ArrayType(HEADER)).alias("headers"),
    )
    batch = f"{topic_path(root, topic)}/publish={partition}"
    records.write.mode("errorifexists").parquet(batch)
    return spark.read.schema(_stored_schema()).parquet(batch).select(F.lit(topic).alias("topic"), "*")
