"""Land a topic from the message stream as JSON-lines files, each position exactly once.

Layout under ``root``::

    topics/<topic>/partition=<n>/slice=<k>/part-*.txt   one JSON value after the other, in offset order
    positions/source=<name>/batch=<id>/                    (partition, offset, slice, line) index of those files
    quarantine/source=<name>/batch=<id>/                   records that are not UTF-8 JSON objects, bytes unchanged

A slice holds a micro-batch's records from a fixed range of offsets, so a busy topic partition is written by many tasks. Values end
with a record separator instead of a line feed: strict JSON allows line breaks between its tokens, but not
that character anywhere. Streams with different topic partitions can land in one folder, each as a source of its own.

Every micro-batch writes only folders named after its batch id and replaces them
if it runs again, so a replay after a crash rewrites the same files. A position
that an earlier batch already landed (a redelivery) is skipped by an anti-join
with the position index, restricted to the offsets the batch can contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions import sensor_json as sj
from sensorium.storage import read_if_stored
from sensorium.streaming.runner import run_available
from sensorium.streaming.state import drop_seen


# ASCII record separator, as in JSON text sequences.
RECORD_END = "\x1e"
BLOCK_OFFSETS = 500_000


def topic_folder(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topics/{topic}"


def _positions(root: str, source: str) -> str:
    return f"{root.rstrip('/')}/positions/source={source}"


def _quarantine(root: str, source: str) -> str:
    return f"{root.rstrip('/')}/quarantine/source={source}"


def _landed_positions(spark: SparkSession, root: str, source: str) -> DataFrame | None:
    """Positions handled by earlier batches of the source: landed or quarantined."""
    found = []
    for folder in (_positions(root, source), _quarantine(root, source)):
        stored = read_if_stored(spark, folder)
        if stored is not None:
            found.append(stored.select("partition", "offset", "batch"))
    if not found:
        return None
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def land_batch(
    spark: SparkSession, records: DataFrame, batch_id: int, root: str, topic: str, source: str = "topic"
) -> None:
    """Land one micro-batch of log records (idempotent per ``batch_id``)."""
    cached = records.where(F.col("topic") == F.lit(topic)).dropDuplicates(["partition", "offset"]).persist()
    try:
        batch = drop_seen(cached, _landed_positions(spark, root, source), batch_id)
        valid = F.coalesce(
            sj.is_utf8(F.col("value")) & sj.is_json_object(sj.utf8_text(F.col("value"))), F.lit(False)
        )
        tagged = batch.withColumn("__valid", valid)

        bad = tagged.where(~F.col("__valid")).drop("__valid")
        bad.write.mode("overwrite").parquet(f"{_quarantine(root, source)}/batch={batch_id}")

        good = (
            tagged.where(F.col("__valid"))
            .select("partition", "offset", sj.utf8_text(F.col("value")).alias("value"))
            .withColumn("slice", F.lit(batch_id << 32) + F.floor(F.col("offset") / F.lit(BLOCK_OFFSETS)).cast("long"))
            .withColumn("line", F.row_number().over(Window.partitionBy("partition", "slice").orderBy("offset")) - 1)
        )
        # One task writes a slice as one file in offset order, so its k-th value has the k-th smallest landed offset.
        (
            good.select("partition", "slice", "offset", "value")
            .repartition("partition", "slice")
            .sortWithinPartitions("partition", "slice", "offset")
            .select("value", "partition", "slice")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .option("lineSep", RECORD_END)
            .partitionBy("partition", "slice")
            .text(topic_folder(root, topic))
        )
        good.select("partition", "offset", "slice", "line").sortWithinPartitions("offset").write.mode("overwrite").parquet(
            f"{_positions(root, source)}/batch={batch_id}"
        )
    finally:
        cached.unpersist()


def land_topic(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, topic: str = "sensores", source: str = "topic"
) -> None:
    """Land every record of ``topic`` available in ``stream``, then stop."""
    run_available(stream, lambda df, bid: land_batch(spark, df, bid, root, topic, source), checkpoint)


def read_landed(spark: SparkSession, root: str, topic: str = "sensores", lines: DataFrame | None = None) -> DataFrame:
    """Landed records read back from the files: ``partition, offset`` and the line text.

    ``lines`` may be any reader's view of the landed files that keeps one row per
    line in file order (by default the plain text reader); its other columns are kept.
    """
    if lines is None:
        lines = spark.read.option("lineSep", RECORD_END).text(topic_folder(root, topic)).drop("partition", "slice").withColumnRenamed("value", "line_text")
    located = lines.select(
        "*",
        F.input_file_name().alias("__file"),
        F.input_file_block_start().alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
    )
    part = F.regexp_extract(F.col("__file"), r"/partition=(-?\d+)/", 1).cast("int")
    piece = F.regexp_extract(F.col("__file"), r"/slice=(-?\d+)/", 1).cast("long")
    numbered = (
        located.withColumn("partition", part)
        .withColumn("slice", piece)
        .withColumn("line", F.row_number().over(Window.partitionBy("__file").orderBy("__block", "__seq")) - 1)
    )
    index = spark.read.parquet(f"{root.rstrip('/')}/positions").drop("source")
    return numbered.join(index, ["partition", "slice", "line"]).drop("__file", "__block", "__seq", "line", "slice", "batch")


def sensor_topic_landing(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Land topic 'sensores' exactly once and return ``(partition, offset, line)`` read back from the files."""
    land_topic(spark, stream, root, checkpoint, "sensores")
    landed = read_landed(spark, root, "sensores")
    return landed.select("partition", "offset", F.col("line_text").alias("line"))
