"""Bounded samples and held-out parts that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 20


def held_out(key: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(table: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``table`` at most, chosen by a hash of their key."""
    share = rows / max(1, table.count())
    return table.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(CELLS)) < int(share * CELLS)) if share < 1 else table
