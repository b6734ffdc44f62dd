"""The message log: records laid out as a message-broker source delivers them.

Columns: ``topic, partition, offset, timestamp, timestamp_type, key, value``.
A position ``(topic, partition, offset)`` may be delivered more than once; copies
are identical, so a position counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions import sensor_json as sj

SENSOR_TOPIC = "sensores"
POSITION = ("partition", "offset")


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic; the filter reaches the Parquet scan."""
    return records.where(F.col("topic") == F.lit(topic))


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)`` of a single-topic frame.

    Spark plans this as a partial aggregation on the map side, so repeated
    deliveries are folded before the shuffle.
    """
    return records.dropDuplicates(list(POSITION))


def key_text(key: Column) -> Column:
    """The record key as text (the key bytes are UTF-8)."""
    return key.cast("string")


def decode_sensor_messages(
    records: DataFrame, topic: str = SENSOR_TOPIC, measures: tuple[str, ...] = sj.MEASURE_FIELDS
) -> DataFrame:
    """Sensor messages of ``topic`` decoded into typed readings, one row per position.

    ``valid`` is true when the value is UTF-8 text holding a JSON object; reading
    fields are NULL otherwise. Decoding happens before the de-duplication shuffle
    so that only the decoded columns a query needs cross the network.
    """
    text = sj.utf8_text(F.col("value"))
    valid = F.coalesce(sj.is_utf8(F.col("value")) & sj.is_json_object(text), F.lit(False))
    # One JSON parse per message, kept in its own column so that it is not repeated
    # for every field; the validity guard goes on each extracted field.
    parsed = topic_records(records, topic).select(
        "partition",
        "offset",
        key_text(F.col("key")).alias("home"),
        F.col("timestamp").alias("published_at"),
        valid.alias("valid"),
        sj.reading_fields_as_text(text, ("timestamp", *measures)).alias("_f"),
    )
    decoded = parsed.select(
        "partition",
        "offset",
        "home",
        "published_at",
        "valid",
        F.when(F.col("valid"), sj.reading_timestamp(F.col("_f.timestamp"))).alias("timestamp"),
        *[F.when(F.col("valid"), sj.measure_value(F.col(f"_f.{m}"))).alias(m) for m in measures],
    )
    return distinct_positions(decoded)


def sensor_readings(
    records: DataFrame, topic: str = SENSOR_TOPIC, measures: tuple[str, ...] = sj.MEASURE_FIELDS
) -> DataFrame:
    """Decoded readings whose message was a UTF-8 JSON object."""
    return decode_sensor_messages(records, topic, measures).where(F.col("valid")).drop("valid")
