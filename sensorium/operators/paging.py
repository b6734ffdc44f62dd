"""Consecutive row numbers and fixed-size pages without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

_PID = "__pid"
_LOCAL = "__local"
# monotonically_increasing_id() puts the partition number above bit 33 and the
# position inside the partition in the low 33 bits.
_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a 0-based index that is consecutive over the whole frame.

    Each row gets its partition number and position inside the partition; only the
    per-partition row counts (one row per partition) are combined on one task, and
    their running offsets are broadcast back. The input must be deterministic (a
    table scan is), since it is read twice.
    """
    tagged = df.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID, (F.sum("__n").over(Window.orderBy(_PID)) - F.col("__n")).alias("__start")
    )
    # One row per input partition: a bounded, small side.
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__start") + F.col(_LOCAL))
        .drop(_PID, _LOCAL, "__start")
    )


def with_page(df: DataFrame, size: int, name: str = "page") -> DataFrame:
    """Number rows into pages of ``size``: 1, 2, ...; only the last page may be short."""
    if size < 1:
        raise ValueError("page size must be positive")
    indexed = with_row_index(df, "__row")
    return indexed.withColumn(name, (F.floor(F.col("__row") / F.lit(size)) + 1).cast("int")).drop("__row")


def iter_pages(df: DataFrame, size: int) -> Iterator[list[Row]]:
    """Fetch a result page by page, ``size`` rows at a time, until no rows are left.

    Rows stream to the caller one partition at a time, so the whole result never
    sits in the driver.
    """
    page: list[Row] = []
    for row in df.toLocalIterator(prefetchPartitions=True):
        page.append(row)
        if len(page) == size:
            yield page
            page = []
    if page:
        yield page
