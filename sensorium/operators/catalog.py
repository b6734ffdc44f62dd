"""Databases and tables in the session catalog, created only when missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.storage import sql_path

# Options that make a comma-delimited text table round-trip every value exactly:
# everything is quoted, quotes are doubled, no whitespace is trimmed, line breaks
# inside values are allowed, and NULL is written as a character that
# Unicode keeps out of texts, so it stays apart from '' and from any value. Only a line feed ends a row.
DELIMITED_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\uffff",
    "lineSep": "\n",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "mode": "FAILFAST",
}


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"'{k}' '{sql_path(v)}'" for k, v in options.items())


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; ``location`` only applies on first creation."""
    loc = f" LOCATION '{sql_path(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def create_delimited_table(
    spark: SparkSession, table: str, columns: str, location: str | None = None
) -> None:
    """A comma-delimited text table, created only if missing."""
    loc = f" LOCATION '{sql_path(location)}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING csv OPTIONS ({_options_sql(DELIMITED_OPTIONS)}){loc}"
    )


def create_parquet_table(spark: SparkSession, table: str, columns: str, location: str | None = None) -> None:
    """A Parquet table (Snappy-compressed), created only if missing."""
    loc = f" LOCATION '{sql_path(location)}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet OPTIONS ('compression' 'snappy'){loc}"
    )


def create_json_table(spark: SparkSession, table: str, columns: str, location: str, record_end: str = "\n") -> None:
    """A table over a folder of JSON files that other jobs write, one value per record, created only if missing."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING json OPTIONS ('lineSep' '{record_end}') LOCATION '{sql_path(location)}'"
    )


def append(df: DataFrame, table: str) -> None:
    """Append rows by column position, as ``INSERT INTO t VALUES ...`` does."""
    df.write.insertInto(table)
