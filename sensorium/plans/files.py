"""Landed files: store them unchanged, describe them, count their lines, round-trip text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import bytes_text as bt
from sensorium.sources.files import read_whole_text

#: Folders that written text files spread over.
FOLDERS = 256


def landed_file_inventory(files: DataFrame) -> DataFrame:
    """Per file: byte length, UTF-8 validity, line-ending style and whether it ends a line."""
    c = F.col("content")
    return files.select(
        "path",
        F.octet_length(c).cast("long").alias("length"),
        F.coalesce(bt.is_valid_utf8(c), F.lit(True)).alias("utf8"),
        bt.line_ending_style(c).alias("line_ending"),
        bt.ends_with_newline(c).alias("final_newline"),
    )


def store_files(files: DataFrame, table_path: str, mode: str = "append") -> None:
    """Write ``(path, length, content)`` to a Parquet table, bytes unchanged."""
    files.select("path", F.octet_length("content").cast("long").alias("length"), "content").write.mode(mode).parquet(
        table_path
    )


def raw_file_ingest(spark: SparkSession, files: DataFrame, table_path: str) -> DataFrame:
    """Land files as a new Parquet table of path, size and unchanged bytes; return the table."""
    store_files(files, table_path, mode="errorifexists")
    return spark.read.parquet(table_path)


def line_counts(stored: DataFrame) -> DataFrame:
    """Lines per file, counted on the bytes after stripping outer ASCII whitespace."""
    return stored.select("path", bt.stripped_line_count(F.col("content")).alias("lines"))


def file_line_count_flow(spark: SparkSession, files: DataFrame, table_path: str) -> DataFrame:
    """Store each file unchanged, then count the lines of the stored copies."""
    return line_counts(raw_file_ingest(spark, files, table_path))


def write_text_files(texts: DataFrame, folder: str) -> None:
    """Write one text file per ``(path, text)`` row under ``folder``, replacing what is there.

    The files spread over ``FOLDERS`` folders, however many there are. A manifest has each path with
    the SHA-256 of its text. The text writer ends every row with ``\\n``, which
    :func:`read_text_files` removes again.
    """
    placed = texts.select("text", F.pmod(F.xxhash64("path"), F.lit(FOLDERS)).alias("folder"))
    one_each = placed.repartition("folder").write.mode("overwrite").partitionBy("folder").option("maxRecordsPerFile", 1)
    one_each.text(f"{folder}/data")
    texts.select("path", F.sha2("text", 256).alias("digest")).write.mode("overwrite").parquet(f"{folder}/manifest")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read back files written by :func:`write_text_files`, each whole, as ``(path, text)``."""
    data = read_whole_text(spark, f"{folder}/data", schema="value string, folder int")
    if data.isEmpty():
        return spark.createDataFrame([], "path string, text string")
    text = F.expr("substring(value, 1, length(value) - 1)").alias("text")
    files = data.select(text).withColumn("digest", F.sha2("text", 256)).dropDuplicates(["digest"])
    return files.join(spark.read.parquet(f"{folder}/manifest"), "digest").select("path", "text")


def text_file_roundtrip(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Write the UTF-8 files as text into ``folder`` (overwriting) and read them back whole."""
    valid = files.where(F.coalesce(bt.is_valid_utf8(F.col("content")), F.lit(True)))
    write_text_files(valid.select("path", F.col("content").cast("string").alias("text")), folder)
    return read_text_files(spark, folder)
