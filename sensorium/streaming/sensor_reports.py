"""Sensor reports kept up to date from the sensor topic read as a stream.

* Daily temperature averages: each micro-batch stores per-date sums and counts
  of its new readings; the averages are the fold of all stored partial sums, so a
  reading published days late still lands in its own date and nothing is dropped.
* Humidity jumps: new readings are stored; since a reading changes the
  look-back of the next four, the time slices that hold it and those four are
  recomputed, with the four readings before them as context, and replaced. A late
  reading leaves all other slices alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions import sensor_json as sj
from sensorium.plans import sensors
from sensorium.sources.topic import SENSOR_TOPIC, decode_sensor_messages
from sensorium.streaming.runner import run_available
from sensorium.streaming.state import read_batches, unseen_positions, write_batch

ROOMS = sj.ROOMS


def _new_readings(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    records = batch.where(F.col("topic") == F.lit(SENSOR_TOPIC))
    fresh = unseen_positions(spark, records, f"{root}/positions", batch_id)
    return decode_sensor_messages(fresh).where(F.col("valid")).drop("valid")


# --------------------------------------------------------------------------------------
# daily temperatures


def _daily_partials(readings: DataFrame) -> DataFrame:
    return readings.groupBy(F.to_date("timestamp").alias("record_date")).agg(
        *[F.sum(F.col(f"temperature_{r}").cast("double")).alias(f"sum_{r}") for r in ROOMS],
        *[F.count(f"temperature_{r}").alias(f"n_{r}") for r in ROOMS],
    )


def daily_temperatures_current(spark: SparkSession, root: str) -> DataFrame:
    """The current daily averages: the fold of every batch's partial sums."""
    parts = read_batches(spark, f"{root}/daily_partials")
    if parts is None:
        return spark.createDataFrame(
            [], "record_date date, " + ", ".join(f"avg_temp_{r} double" for r in ROOMS)
        )
    folded = parts.groupBy("record_date").agg(
        *[F.sum(f"sum_{r}").alias(f"sum_{r}") for r in ROOMS], *[F.sum(f"n_{r}").alias(f"n_{r}") for r in ROOMS]
    )
    return folded.select(
        "record_date",
        *[(F.col(f"sum_{r}") / F.when(F.col(f"n_{r}") > 0, F.col(f"n_{r}"))).alias(f"avg_temp_{r}") for r in ROOMS],
    ).orderBy(F.col("record_date").asc_nulls_last())


def daily_temperatures_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Maintain daily room temperature averages from the topic stream; returns the current table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = _new_readings(spark, batch, root, batch_id)
        write_batch(_daily_partials(readings), f"{root}/daily_partials", batch_id)
        daily_temperatures_current(spark, root).write.mode("overwrite").parquet(f"{root}/daily/batch={batch_id}")

    run_available(stream, handle, checkpoint)
    return daily_temperatures_current(spark, root)


# --------------------------------------------------------------------------------------
# humidity jumps

def neighbourhoods(slices: DataFrame, lookback: int) -> DataFrame:
    """The slices that new readings change, and those needed to recompute them.

    ``slices`` has one row per time slice that holds readings: ``slice``, their number ``n``, and
    ``touched`` if new ones are among them. A reading is changed by a new one among the ``lookback``
    before it. ``affected`` marks slices with changed readings; the others give their predecessors.
    """
    # One row for each slice of time, however many readings there are.
    in_time = Window.orderBy("slice")
    earlier, later = in_time.rowsBetween(Window.unboundedPreceding, -1), in_time.rowsBetween(1, Window.unboundedFollowing)
    placed = slices.withColumn("end", F.sum("n").over(in_time)).withColumn("start", F.col("end") - F.col("n"))
    since_touched = F.col("start") - F.max(F.when(F.col("touched"), F.col("end"))).over(earlier)
    marked = placed.withColumn("affected", F.col("touched") | F.coalesce(since_touched < lookback, F.lit(False)))
    until_affected = F.min(F.when(F.col("affected"), F.col("start"))).over(later) - F.col("end")
    needed = marked.withColumn("needed", F.col("affected") | F.coalesce(until_affected < lookback, F.lit(False)))
    return needed.where("needed").select("slice", "affected")


def current_humidity_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current report: for each slice, the rows from the latest batch that recomputed it."""
    results = read_batches(spark, f"{root}/humidity_changes")
    manifest = read_batches(spark, f"{root}/humidity_slices")
    if results is None or manifest is None:
        return spark.createDataFrame(
            [], "partition int, offset bigint, timestamp timestamp_ntz, " + ", ".join(f"change_{r} double" for r in ROOMS)
        )
    latest = manifest.where("affected").groupBy("slice").agg(F.max("batch").cast("long").alias("batch"))
    results = results.withColumn("batch", F.col("batch").cast("long"))
    return results.join(latest, ["slice", "batch"]).select(
        "partition", "offset", "timestamp", *[f"change_{r}" for r in ROOMS]
    )


def humidity_changes_stream(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    bucket: dt.timedelta = sensors.DEFAULT_BUCKET,
) -> DataFrame:
    """Keep the humidity jump report up to date from the topic stream; returns the current rows."""
    store = f"{root}/readings"
    lookback = 4
    cols = ["partition", "offset", "timestamp", *[f"humidity_{r}" for r in ROOMS]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_readings(spark, batch, root, batch_id).select(*cols)
        new = new.withColumn("slice", sensors.time_bucket(bucket)).withColumn("day", F.to_date("timestamp"))
        write_batch(new, store, batch_id, ["day"])
        stored = read_batches(spark, store)
        if stored is None:
            return
        added = stored.where(F.col("batch") == batch_id).groupBy("slice").agg(F.count("*").alias("n"), F.collect_set("day").alias("days"))
        write_batch(added, f"{root}/slice_sizes", batch_id)
        sizes = read_batches(spark, f"{root}/slice_sizes").groupBy("slice").agg(
            F.sum("n").alias("n"),
            F.max(F.col("batch") == batch_id).alias("touched"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        )
        write_batch(neighbourhoods(sizes, lookback).join(sizes.select("slice", "days"), "slice"), f"{root}/humidity_slices", batch_id)
        needed = read_batches(spark, f"{root}/humidity_slices").where(F.col("batch") == batch_id).drop("batch")
        # Day partitions prune the store; unknown times live in the null-day partition.
        days = [row["day"] for row in needed.select(F.explode("days").alias("day")).distinct().collect()]
        unknown = not needed.where(F.size("days") == 0).isEmpty()
        in_range = F.col("day").isin(days) | (F.col("day").isNull() & F.lit(unknown))
        window_input = stored.where(in_range).drop("day", "batch").join(needed.drop("days"), "slice")
        kept = sensors.humidity_jumps(window_input).join(
            window_input.where("affected").select("partition", "offset", "slice"), ["partition", "offset"]
        )
        write_batch(
            kept.select("partition", "offset", "timestamp", *[f"change_{r}" for r in ROOMS], "slice"),
            f"{root}/humidity_changes",
            batch_id,
        )

    run_available(stream, handle, checkpoint)
    return current_humidity_changes(spark, root)
