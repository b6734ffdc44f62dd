"""Sensor CSV exports: header and row-shape checks, file verdicts, and one JSON message per line.

Input rows are ``(path, line_no, line)``: one file per path, line 1 is the header.
A file is rejected whole when its header is not exactly the 13 reading fields (in
any order) or when a data line has more fields than the header. Short lines are
accepted; their missing fields become JSON null.

Per-file facts (the header, the verdict) are one row per file and reach the
lines through joins on the path. A very large file therefore never has to fit in
one task: the per-file verdict is a partially aggregated count, and adaptive
execution either broadcasts the one-row-per-file side or splits a skewed path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions import csv_text as ct
from sensorium.functions.sensor_json import READING_FIELDS

EXPECTED = sorted(READING_FIELDS)


def _expected() -> Column:
    return F.array(*[F.lit(f) for f in EXPECTED])


def header_verdict(header_text: Column) -> tuple[Column, Column, Column]:
    """(ok, missing, unknown) for a header line, compared exactly with the reading fields."""
    fields = F.split(header_text, ",", -1)
    missing = F.array_sort(F.array_except(_expected(), fields))
    unknown = F.array_sort(F.array_except(fields, _expected()))
    ok = (F.size(fields) == len(EXPECTED)) & (F.size(missing) == 0) & (F.size(unknown) == 0)
    return ok, missing, unknown


def csv_header_check(lines: DataFrame) -> DataFrame:
    """Per file: is the header exactly the reading fields, and which names are missing or unknown."""
    header = lines.where(F.col("line_no") == 1).select("path", ct.drop_trailing_cr(F.col("line")).alias("h"))
    ok, missing, unknown = header_verdict(F.col("h"))
    return header.select("path", ok.alias("ok"), missing.alias("missing"), unknown.alias("unknown"))


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, field count and whether it is valid."""
    header = lines.where(F.col("line_no") == 1).select(
        "path", ct.drop_trailing_cr(F.col("line")).alias("header_text")
    )
    ok, _, _ = header_verdict(F.col("header_text"))
    return header.select(
        "path",
        "header_text",
        ct.field_count(F.col("header_text")).alias("header_fields"),
        F.coalesce(ok, F.lit(False)).alias("header_ok"),
    )


def _with_file_context(lines: DataFrame) -> DataFrame:
    """Every line with its text, field count, and its file's header facts."""
    text = ct.drop_trailing_cr(F.col("line"))
    staged = lines.select("path", "line_no", text.alias("text"))
    is_data = (F.col("line_no") > 1) & (F.col("text") != "")
    return (
        staged.join(_headers(lines), "path", "left")
        .withColumn("is_data", is_data)
        .withColumn("fields", ct.field_count(F.col("text")))
        .withColumn("header_ok", F.coalesce(F.col("header_ok"), F.lit(False)))
    )


def csv_row_shape_check(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header: 'short' or 'long'."""
    c = _with_file_context(lines)
    return c.where(F.col("is_data") & (F.col("fields") != F.col("header_fields"))).select(
        "path",
        "line_no",
        "fields",
        "header_fields",
        F.when(F.col("fields") < F.col("header_fields"), F.lit("short")).otherwise(F.lit("long")).alias("status"),
    )


def _file_verdicts(context: DataFrame) -> DataFrame:
    data = F.col("is_data")
    per_file = context.groupBy("path").agg(
        F.count(F.when(data, 1)).alias("data_lines"),
        F.max(F.col("header_ok")).alias("header_ok"),
        F.count(F.when(data & (F.col("fields") > F.col("header_fields")), 1)).alias("long_rows"),
        F.count(F.when(data & (F.col("fields") < F.col("header_fields")), 1)).alias("short_rows"),
    )
    reason = (
        F.when(~F.col("header_ok"), F.lit("bad_header"))
        .when(F.col("long_rows") > 0, F.lit("long_row"))
    )
    return per_file.withColumn("reason", reason)


def csv_file_report(lines: DataFrame) -> DataFrame:
    """Per file: accepted or rejected, why, data lines, messages it yields and short rows."""
    v = _file_verdicts(_with_file_context(lines))
    accepted = F.col("reason").isNull()
    return v.select(
        "path",
        accepted.alias("accepted"),
        "reason",
        "data_lines",
        F.when(accepted, F.col("data_lines")).otherwise(F.lit(0)).cast("long").alias("messages"),
        "short_rows",
    )


def reading_message(header_text: Column, text: Column) -> Column:
    """JSON object of the 13 reading fields, bound to the header by name.

    Values stay the strings as written ('' included); fields a short line lacks are
    JSON null. Nothing is converted to a number.
    """
    names = F.split(header_text, ",", -1)
    values = ct.split_fields(text)
    bound = [
        F.try_element_at(values, F.array_position(names, F.lit(f)).cast("int")).alias(f) for f in READING_FIELDS
    ]
    return F.to_json(F.struct(*bound), {"ignoreNullFields": "false"})


def accepted_messages(lines: DataFrame) -> DataFrame:
    """``(path, line_no, value)``: one JSON message per data line of every accepted file."""
    c = _with_file_context(lines)
    accepted = _file_verdicts(c).where(F.col("reason").isNull()).select("path")
    return (
        c.where(F.col("is_data"))
        .join(accepted, "path", "left_semi")
        .select("path", "line_no", reading_message(F.col("header_text"), F.col("text")).alias("value"))
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """The files that publish nothing, with the reason."""
    return csv_file_report(lines).where(~F.col("accepted")).select("path", "reason", "data_lines")


def sensor_csv_publish(lines: DataFrame) -> DataFrame:
    """The messages the accepted exports publish, one per non-empty data line."""
    return accepted_messages(lines)
