"""The whole sensor job: CSV exports to messages, landed files, a registered table and three reports.

Stages, in order:

1. check every export's header and row lengths; list the rejected files;
2. publish one keyless JSON message per accepted data line to topic ``sensores``
   (the file path and line number travel as message headers);
3. land the topic as JSON-lines files with a checkpointed stream, and wait until
   it has caught up;
4. create database ``weather`` and the external table ``weather.sensor_data``;
5. run the daily temperatures, worst air and humidity jump reports on that table
   and store their results under the run's folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.sensor_json import MEASURE_FIELDS, ROOMS
from sensorium.plans import csv_exports, sensors
from sensorium.plans.sensor_table import read_sensor_table, register_sensor_table
from sensorium.sources.message_log import publish, stream_log
from sensorium.streaming.landing import land_topic

TOPIC = "sensores"


#: The three reports, each a function of readings, and what its columns for the rooms are called.
REPORTS = {
    "daily_temperatures": (sensors.temperatures_by_day, "avg_temp_"),
    "worst_air_quality": (sensors.worst_air_ranking, "air_"),
    "humidity_changes": (lambda readings: sensors.humidity_jumps(readings).drop("home"), "change_"),
}


@dataclass
class SensorFlowResult:
    rows: DataFrame
    rejected: DataFrame
    reports: dict[str, DataFrame]


def header_text(name: str):
    """The text of message header ``name`` (first occurrence)."""
    return F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))[0]["value"].cast("string")


def land_exports(spark: SparkSession, lines: DataFrame, work_dir: str, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """Stages 1 to 3: the rejected files, and where each landed line comes from.

    The origins have ``partition`` and ``offset`` of the landed message, ``path`` and ``line_no`` of its line.
    """
    report = csv_exports.csv_file_report(lines)
    report.write.mode("errorifexists").parquet(f"{work_dir}/file_report")
    rejected = spark.read.parquet(f"{work_dir}/file_report").where(~F.col("accepted"))
    published = publish(spark, f"{work_dir}/log", TOPIC, csv_exports.accepted_messages(lines), headers=["path", "line_no"])
    stream = stream_log(spark, f"{work_dir}/log", TOPIC)
    land_topic(spark, stream, landing_root, f"{work_dir}/checkpoints/exports", TOPIC, source="exports")
    line = header_text("line_no").cast("long").alias("line_no")
    return rejected, published.select("partition", "offset", header_text("path").alias("path"), line)


def run_reports(spark: SparkSession, readings: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """The three reports on ``readings``, stored beside the run's other results, in their own order."""
    for name, (report, _) in REPORTS.items():
        report(readings).write.mode("errorifexists").parquet(f"{work_dir}/reports/{name}")
    saved = {name: spark.read.parquet(f"{work_dir}/reports/{name}") for name in REPORTS}
    worst_first = [F.col("max_air_quality").desc_nulls_last(), *sensors.reading_order()]
    return saved | {
        "daily_temperatures": saved["daily_temperatures"].orderBy(F.col("record_date").asc_nulls_last()),
        "worst_air_quality": saved["worst_air_quality"].orderBy(*worst_first),
    }


def sensor_flow(spark: SparkSession, lines: DataFrame, work_dir: str) -> SensorFlowResult:
    """Run every stage against storage under ``work_dir`` and return the table rows and reports."""
    landing_root = f"{work_dir}/landing"
    rejected, origin = land_exports(spark, lines, work_dir, landing_root)
    table = register_sensor_table(spark, landing_root, database_location=f"{work_dir}/weather.db")
    readings = read_sensor_table(spark, landing_root, table).join(origin, ["partition", "offset"])
    readings.select("path", "line_no", "timestamp", *MEASURE_FIELDS).write.mode("errorifexists").parquet(f"{work_dir}/readings")
    rows = spark.read.parquet(f"{work_dir}/readings")
    # The reports order readings of one time by their place in the exports.
    placed = rows.withColumnsRenamed({"path": "partition", "line_no": "offset"})
    return SensorFlowResult(rows, rejected, run_reports(spark, placed, work_dir))


def add_exports(spark: SparkSession, lines: DataFrame, work_dir: str, landing_root: str) -> SensorFlowResult:
    """Add exports to the sensor table over ``landing_root``, which keeps its readings, and report on all of them.

    A reading is named by ``partition``, a struct that has ``path`` for those of the exports and
    ``partition`` for the earlier ones, and by ``offset``, its line number or its place in the topic.
    Earlier readings come before added ones of the same time.
    """
    rejected, origin = land_exports(spark, lines, work_dir, landing_root)
    table = register_sensor_table(spark, landing_root, database_location=f"{work_dir}/weather.db")
    readings = read_sensor_table(spark, landing_root, table).join(origin, ["partition", "offset"], "left")
    added = F.col("path").isNotNull()
    source = F.struct(added.alias("added"), "path", F.when(~added, F.col("partition")).alias("partition"))
    placed = readings.select(
        source.alias("partition"), F.coalesce("line_no", "offset").alias("offset"), "timestamp", *MEASURE_FIELDS
    )
    placed.write.mode("errorifexists").parquet(f"{work_dir}/readings")
    rows = spark.read.parquet(f"{work_dir}/readings")
    return SensorFlowResult(rows, rejected, run_reports(spark, rows, work_dir))


def report_rows(result: SensorFlowResult) -> DataFrame:
    """The three reports as one table, told apart by ``report``; columns that a report lacks are null."""
    types = {"record_date": "date", "offset": "long", "timestamp": "timestamp_ntz", "max_air_quality": "double"}
    types["partition"] = result.reports["worst_air_quality"].schema["partition"].dataType
    parts = []
    for name, report in result.reports.items():
        known = {c: (F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()}
        rooms = [F.col(f"{REPORTS[name][1]}{room}").cast("double").alias(room) for room in ROOMS]
        place = [known[column] for column in ("record_date", "partition", "offset", "timestamp")]
        parts.append(report.select(F.lit(name).alias("report"), *place, *rooms, known["max_air_quality"]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
