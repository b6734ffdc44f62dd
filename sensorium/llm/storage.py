"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorium.storage import run_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read back.

    What follows starts from files that outlive any executor, and reads the same rows each time.
    """
    path = f"{run_folder(table.sparkSession, name)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
