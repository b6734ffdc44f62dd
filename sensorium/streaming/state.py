"""Per-batch storage helpers that make micro-batch writes idempotent.

Every write lands in folders named after the micro-batch id and replaces them
when the same batch runs again, so a batch replayed after a failure leaves the
same files as its first run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.storage import read_if_stored


def write_batch(df: DataFrame, root: str, batch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root``, replacing an earlier run of that batch."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch")
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Everything written under ``root`` (all batches), or ``None`` before the first write."""
    return read_if_stored(spark, root)


def offset_ranges(batch: DataFrame) -> Column | None:
    """A filter matching the offsets of each topic partition that ``batch`` spans.

    One row per topic partition comes back to the driver; with the position index
    sorted by offset, Parquet statistics let the scan skip everything older.
    """
    bounds = batch.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    cond = None
    for b in bounds:
        part = F.col("partition").isNull() if b["partition"] is None else F.col("partition") == F.lit(b["partition"])
        one = part & F.col("offset").between(F.lit(b["lo"]), F.lit(b["hi"]))
        cond = one if cond is None else cond | one
    return cond


def drop_seen(batch: DataFrame, seen: DataFrame | None, batch_id: int) -> DataFrame:
    """Remove positions that batches other than ``batch_id`` already handled."""
    if seen is None:
        return batch
    ranges = offset_ranges(batch)
    if ranges is None:
        return batch
    earlier = seen.where((F.col("batch") != F.lit(batch_id)) & ranges).select("partition", "offset")
    return batch.join(earlier, ["partition", "offset"], "left_anti")


def unseen_positions(spark: SparkSession, records: DataFrame, index_root: str, batch_id: int) -> DataFrame:
    """Records of one micro-batch whose ``(partition, offset)`` no earlier batch has seen.

    Repeats inside the batch are folded; positions seen by earlier batches are
    removed with an anti-join against the position index, restricted to the
    offsets this batch spans. The batch's own positions are then recorded.
    """
    batch = drop_seen(records.dropDuplicates(["partition", "offset"]), read_batches(spark, index_root), batch_id)
    write_batch(batch.select("partition", "offset").sortWithinPartitions("offset"), index_root, batch_id)
    return batch
