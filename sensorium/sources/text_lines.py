"""Text files as numbered lines: ``(path, line_no, line)``.

Lines are split on ``\\n`` only, so CRLF files keep their trailing ``\\r`` and a lone
``\\r`` stays inside its line. Line numbers come from each file split's position
in its file: per split, the number of lines is counted, running totals per file
give each split's first line number, and rows are numbered inside their split.
Only one row per split is combined, so a very large file is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path)
        .select(
            F.input_file_name().alias("path"),
            F.input_file_block_start().alias("__block"),
            F.monotonically_increasing_id().alias("__seq"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("path", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first_seq")
    )
    starts = splits.select(
        "path",
        "__block",
        "__first_seq",
        (F.sum("__n").over(Window.partitionBy("path").orderBy("__block")) - F.col("__n")).alias("__before"),
    )
    return raw.join(starts, ["path", "__block"]).select(
        "path",
        (F.col("__before") + (F.col("__seq") - F.col("__first_seq")) + 1).cast("long").alias("line_no"),
        "line",
    )
