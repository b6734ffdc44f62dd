"""Container metric jobs over the sample stream.

* :func:`metric_samples_landing` lands samples unchanged into a day-partitioned
  Parquet table with Spark's file sink, whose commit log makes every row appear
  exactly once across restarts.
* :func:`cpu_usage_stream` and :func:`memory_usage_stream` store each batch's
  samples and recompute, for the container names among them, only the hours whose
  look-back windows the new samples fall into; those hours of these names are then
  replaced. Late, repeated and out-of-order samples therefore count exactly as
  in the batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timecols import from_micros, to_micros
from sensorium.operators.step_grid import Grid
from sensorium.plans import metrics
from sensorium.streaming.runner import run_available
from sensorium.streaming.state import read_batches, write_batch

HOUR_US = 3_600_000_000


def metric_samples_landing(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Land the sample stream into a table partitioned by day, exactly once; return the table."""
    query = (
        stream.withColumn("day", F.to_date("ts"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Reading the path goes through the sink's commit log, so only committed files count.
    return spark.read.parquet(table_path)


def touched_hours(samples: DataFrame, grid: Grid) -> DataFrame:
    """``name`` and ``hour`` (since 1970) of all grid steps whose windows hold one of the samples."""
    at = to_micros(F.col("ts"))
    hours = F.sequence(F.floor(at / HOUR_US), F.floor((at + grid.range_us - 1) / HOUR_US))
    return samples.select(F.coalesce("name", F.lit("")).alias("name"), F.explode(hours).alias("hour")).distinct()


def _grid_stream(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    grid: Grid,
    metric: str,
    evaluate: Callable[[DataFrame, Grid], DataFrame],
    value_col: str,
) -> DataFrame:
    store = f"{root}/samples"
    results = f"{root}/results"
    hours = f"{root}/result_hours"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("metric") == F.lit(metric)).withColumn("day", F.to_date("ts"))
        write_batch(new, store, batch_id, ["day"])
        stored = read_batches(spark, store)
        if stored is None:
            return
        write_batch(touched_hours(stored.where(F.col("batch") == batch_id), grid), hours, batch_id)
        touched = read_batches(spark, hours).where(F.col("batch") == batch_id).select("name", "hour")
        # A window reaches back into the hours before its step.
        back = F.sequence(F.col("hour") - -(-grid.range_us // HOUR_US), F.col("hour"))
        needed = touched.select("name", F.explode(back).alias("hour")).distinct()
        day = F.to_date(from_micros(F.col("hour") * HOUR_US))
        days = [row["day"] for row in needed.select(day.alias("day")).distinct().collect()]
        samples = (
            stored.where(F.col("day").isin(days))
            .drop("day", "batch")
            .join(
                needed.withColumnRenamed("name", "named"),
                (F.coalesce("name", F.lit("")) == F.col("named")) & (F.floor(to_micros(F.col("ts")) / HOUR_US) == F.col("hour")),
                "left_semi",
            )
        )
        values = evaluate(samples, grid).withColumn("hour", F.floor(to_micros(F.col("eval_ts")) / HOUR_US))
        write_batch(values.join(touched, ["name", "hour"], "left_semi"), results, batch_id)

    run_available(stream, handle, checkpoint)
    return current_grid_result(spark, root, value_col)


def current_grid_result(spark: SparkSession, root: str, value_col: str) -> DataFrame:
    """Per name and hour, the rows from the latest batch that recomputed them."""
    res = read_batches(spark, f"{root}/results")
    hrs = read_batches(spark, f"{root}/result_hours")
    if res is None or hrs is None:
        return spark.createDataFrame([], f"name string, eval_ts timestamp_ntz, {value_col} double")
    latest = hrs.groupBy("name", "hour").agg(F.max("batch").cast("long").alias("batch"))
    return res.withColumn("batch", F.col("batch").cast("long")).join(latest, ["name", "hour", "batch"]).select(
        "name", "eval_ts", value_col
    )


def cpu_usage_stream(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    start=metrics.DEFAULT_START,
    end=metrics.DEFAULT_END,
    step=metrics.DEFAULT_STEP,
) -> DataFrame:
    """CPU percent per container name on the grid, kept up to date from the sample stream."""
    return _grid_stream(
        spark, stream, root, checkpoint, Grid.of(start, end, step), metrics.CPU_COUNTER, metrics.cpu_usage, "cpu_percent"
    )


def memory_usage_stream(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    start=metrics.DEFAULT_START,
    end=metrics.DEFAULT_END,
    step=metrics.DEFAULT_STEP,
) -> DataFrame:
    """Resident memory per container name on the grid, kept up to date from the sample stream."""
    return _grid_stream(
        spark,
        stream,
        root,
        checkpoint,
        Grid.of(start, end, step),
        metrics.MEMORY_GAUGE,
        metrics.memory_usage,
        "memory_bytes",
    )
