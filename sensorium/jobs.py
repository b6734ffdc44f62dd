"""Runnable jobs: each takes a Spark session and the folder that holds the input tables.

Input tables are Parquet data sets named ``<table>.parquet`` in that folder. Jobs
that write (landed files, tables, checkpoints, merged state) do so in a fresh
folder under the shared ``spark.checkpoint.dir``, one per run, and return their
result read back from what they wrote. Jobs with a parameter ``storage`` keep their
table there instead, so that the next run adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.sensor_json import MEASURE_FIELDS
from sensorium.operators.latest_table import LatestTable
from sensorium.plans import api, csv_exports, files, messages, metrics, pipeline, sensor_table, sensors, tables
from sensorium.sources.message_log import publish, read_log
from sensorium.sources.tables import read_table, stream_table
from sensorium.sources.topic import sensor_readings
from sensorium.storage import run_folder
from sensorium.streaming import landing, metric_reports, sensor_reports

TOPICS = "topic_records"
SAMPLES = "container_samples"
CSV_LINES = "sensor_csv_lines"
FILES = "landed_files"
REPLIES = "api_replies"
USERS = "shop_users"
CUSTOMERS = "customer_rows"


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPICS)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SAMPLES)


# ------------------------------------------------------------------ sensor readings


def sensor_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor message decoded into a typed reading, with its validity."""
    return sensors.sensor_json_decode(_topic(spark, folder))


def daily_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature of each room per calendar day."""
    return sensors.daily_temperatures(_topic(spark, folder))


def worst_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its worst air value, worst first."""
    return sensors.worst_air_quality(_topic(spark, folder))


def humidity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose humidity moved over 10% against the reading four places earlier."""
    return sensors.humidity_changes(_topic(spark, folder))


def sensor_daily_room_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_daily_room_stats(_topic(spark, folder))


def daily_temperatures_by_home(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.daily_temperatures_by_home(_topic(spark, folder))


def humidity_changes_by_home(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.humidity_changes_by_home(_topic(spark, folder))


def worst_air_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return sensors.worst_air_top_k(_topic(spark, folder), k)


def daily_worst_air(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.daily_worst_air(_topic(spark, folder))


def humidity_change_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.humidity_change_daily_counts(_topic(spark, folder))


def sensor_hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_hourly_averages(_topic(spark, folder))


def sensor_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_null_profile(_topic(spark, folder))


def sensor_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_late_messages(_topic(spark, folder))


def sensor_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_reading_gaps(_topic(spark, folder))


def sensor_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable sensor messages with their first reason; the raw records go to a quarantine table."""
    out = run_folder(spark, "sensor_message_quarantine")
    sensors.write_quarantine(_topic(spark, folder), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("partition", "offset", "reason")


def sensor_readings_dedup(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Merge the readings into a table keyed by (home, timestamp); the latest publication wins."""
    out = storage or run_folder(spark, "sensor_readings_dedup")
    table = LatestTable(
        spark, f"{out}/readings", ("home", "timestamp"), ("published_at", "partition", "offset"), MEASURE_FIELDS
    )
    table.merge(sensor_readings(_topic(spark, folder)).where(F.col("timestamp").isNotNull()))
    return table.read().select("home", "timestamp", "partition", "offset", *MEASURE_FIELDS)


def bad_air_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of bad air in each home, from its corrected readings."""
    return sensors.bad_air_episodes(sensor_readings_dedup(spark, folder))


# ------------------------------------------------------------------ message log


def keyed_message_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the keyed topic's messages to a new log and count what it holds."""
    return messages.keyed_message_flow(spark, _topic(spark, folder), f"{run_folder(spark, 'keyed_message_flow')}/log")


def topic_message_count(spark: SparkSession, folder: str) -> DataFrame:
    return messages.topic_message_count(spark, _topic(spark, folder))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return messages.topic_partition_offsets(_topic(spark, folder))


def message_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_count_by_key(_topic(spark, folder))


def latest_message_per_key(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Upsert the keyed topic into a table keyed by key; a NULL value deletes the key."""
    out = storage or run_folder(spark, "latest_message_per_key")
    table = LatestTable(spark, f"{out}/compacted", ("key",), ("timestamp", "partition", "offset"), ("value",))
    records = _topic(spark, folder).where(F.col("topic") == F.lit(messages.KEYED_TOPIC))
    table.merge(messages.latest_per_key(records))
    return table.read().where(F.col("value").isNotNull()).select("key", "value", "partition", "offset", "timestamp")


# ------------------------------------------------------------------ sensor CSV exports and pipeline


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return csv_exports.csv_header_check(read_table(spark, folder, CSV_LINES))


def csv_row_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    return csv_exports.csv_row_shape_check(read_table(spark, folder, CSV_LINES))


def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return csv_exports.csv_file_report(read_table(spark, folder, CSV_LINES))


def sensor_csv_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the exports, list rejected files, publish one keyless message per accepted line."""
    out = run_folder(spark, "sensor_csv_publish")
    lines = read_table(spark, folder, CSV_LINES)
    csv_exports.rejected_files(lines).write.mode("errorifexists").parquet(f"{out}/rejected")
    publish(
        spark,
        f"{out}/log",
        "sensores",
        csv_exports.accepted_messages(lines),
        headers=["path", "line_no"],
    )
    published = read_log(spark, f"{out}/log", "sensores")
    return published.select(
        pipeline.header_text("path").alias("path"),
        pipeline.header_text("line_no").cast("long").alias("line_no"),
        F.col("value").cast("string").alias("value"),
    )


def sensor_flow(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sensor job; returns the rows read back through ``weather.sensor_data``."""
    out = run_folder(spark, "sensor_flow")
    return pipeline.sensor_flow(spark, read_table(spark, folder, CSV_LINES), out).rows


def sensor_flow_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor job's three reports, run on ``weather.sensor_data``, as one table."""
    out = run_folder(spark, "sensor_flow_reports")
    reports = pipeline.report_rows(pipeline.sensor_flow(spark, read_table(spark, folder, CSV_LINES), out))
    return reports.withColumnsRenamed({"partition": "path", "offset": "line_no"})


def sensor_reports_existing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Add the exports to a sensor table that holds the topic's readings; the three reports on all of them."""
    out = run_folder(spark, "sensor_reports_existing_table")
    landing.land_topic(spark, stream_table(spark, folder, TOPICS), f"{out}/landing", f"{out}/checkpoints/topic")
    sensor_table.register_sensor_table(spark, f"{out}/landing", database_location=f"{out}/weather.db")
    result = pipeline.add_exports(spark, read_table(spark, folder, CSV_LINES), out, f"{out}/landing")
    rows = pipeline.report_rows(result)
    added = F.col("partition.added")
    return rows.select(
        "report",
        "record_date",
        F.col("partition.partition").alias("partition"),
        F.when(~added, F.col("offset")).alias("offset"),
        F.col("partition.path").alias("path"),
        F.when(added, F.col("offset")).alias("line_no"),
        *rows.columns[4:],
    )


def sensor_topic_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land topic 'sensores' from the record stream as JSON-lines files, exactly once."""
    out = run_folder(spark, "sensor_topic_landing")
    stream = stream_table(spark, folder, TOPICS)
    return landing.sensor_topic_landing(spark, stream, f"{out}/landing", f"{out}/checkpoint")


def sensor_table_register(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic, then create ``weather.sensor_data`` over the landed files and read it typed."""
    out = run_folder(spark, "sensor_table_register")
    landing.land_topic(spark, stream_table(spark, folder, TOPICS), f"{out}/landing", f"{out}/checkpoint")
    return sensor_table.sensor_table_register(spark, f"{out}/landing", f"{out}/weather.db")


def daily_temperatures_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "daily_temperatures_stream")
    return sensor_reports.daily_temperatures_stream(
        spark, stream_table(spark, folder, TOPICS), f"{out}/state", f"{out}/checkpoint"
    )


def humidity_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "humidity_changes_stream")
    return sensor_reports.humidity_changes_stream(
        spark, stream_table(spark, folder, TOPICS), f"{out}/state", f"{out}/checkpoint"
    )


# ------------------------------------------------------------------ container metrics


def cpu_usage_range(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cpu_usage_range(_samples(spark, folder))


def cpu_usage_instant(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cpu_usage_instant(_samples(spark, folder))


def memory_usage_range(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.memory_usage_range(_samples(spark, folder))


def memory_usage_instant(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.memory_usage_instant(_samples(spark, folder))


def counter_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counter_rate_series(_samples(spark, folder))


def gauge_latest_series(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.gauge_latest_series(_samples(spark, folder))


def metric_series_select(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.metric_series_select(_samples(spark, folder))


def container_cpu_peak(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.container_cpu_peak(_samples(spark, folder))


def container_memory_peak(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.container_memory_peak(_samples(spark, folder))


def top_cpu_containers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_cpu_containers(_samples(spark, folder))


def container_cpu_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.container_cpu_hourly(_samples(spark, folder))


def memory_usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.memory_usage_hourly(_samples(spark, folder))


def container_usage_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """CPU and memory use of each container name in two halves of the week."""
    return metrics.container_usage_comparison(_samples(spark, folder))


def counter_reset_events(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counter_reset_events(_samples(spark, folder))


def container_run_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What each container used while it ran."""
    return metrics.container_run_costs(_samples(spark, folder))


def container_samples_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Samples condensed to one record per series and five minutes, written to a table that is kept."""
    table = f"{run_folder(spark, 'container_samples_rollup')}/rollup"
    metrics.samples_rollup(_samples(spark, folder)).write.parquet(table)
    return spark.read.parquet(table)


def duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.duplicate_samples(_samples(spark, folder))


def series_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.series_inventory(_samples(spark, folder))


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scrape_gaps(_samples(spark, folder))


def cpu_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cpu_usage_quantiles(_samples(spark, folder))


def distinct_series_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_series_approx(_samples(spark, folder))


def cpu_usage_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "cpu_usage_stream")
    return metric_reports.cpu_usage_stream(spark, stream_table(spark, folder, SAMPLES), f"{out}/state", f"{out}/checkpoint")


def memory_usage_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "memory_usage_stream")
    return metric_reports.memory_usage_stream(
        spark, stream_table(spark, folder, SAMPLES), f"{out}/state", f"{out}/checkpoint"
    )


def metric_samples_landing(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "metric_samples_landing")
    landed = metric_reports.metric_samples_landing(
        spark, stream_table(spark, folder, SAMPLES), f"{out}/samples", f"{out}/checkpoint"
    )
    return landed.select("metric", "name", "id", "image", "instance", "job", "cpu", "ts", "value", "day")


# ------------------------------------------------------------------ tables


def user_table_flow(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "user_table_flow")
    return tables.user_table_flow(spark, read_table(spark, folder, USERS), database_location=f"{out}/tienda.db")


def customer_table_flow(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "customer_table_flow")
    return tables.customer_table_flow(spark, read_table(spark, folder, CUSTOMERS), location=f"{out}/customers")


def user_rows_latest(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Merge the user load batches into the users table keyed by id and return it."""
    out = storage or run_folder(spark, "user_rows_latest")
    return tables.merge_user_batches(spark, read_table(spark, folder, USERS), f"{out}/users")


# ------------------------------------------------------------------ files


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return files.landed_file_inventory(read_table(spark, folder, FILES))


def raw_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "raw_file_ingest")
    return files.raw_file_ingest(spark, read_table(spark, folder, FILES), f"{out}/files")


def file_line_count_flow(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "file_line_count_flow")
    return files.file_line_count_flow(spark, read_table(spark, folder, FILES), f"{out}/files")


def text_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "text_file_roundtrip")
    return files.text_file_roundtrip(spark, read_table(spark, folder, FILES), f"{out}/texts")


# ------------------------------------------------------------------ service calls


def api_body_error_rule(spark: SparkSession, folder: str) -> DataFrame:
    return api.api_body_error_rule(read_table(spark, folder, REPLIES))


def api_fetch_flow(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    out = storage or run_folder(spark, "api_fetch_flow")
    return api.api_fetch_flow(spark, read_table(spark, folder, REPLIES), f"{out}/results")


def api_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return api.api_error_rates(read_table(spark, folder, REPLIES))
