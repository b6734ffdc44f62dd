"""A table keyed by some columns where, per key, the row with the greatest ordering wins.

Merges append the incoming rows as one batch folder (``batch=<id>``), replaced
whole if the same batch is merged again; readers fold all batches with one
``max`` over a struct per key. Because that fold is commutative and idempotent,
merging the same rows again, or in any split into batches and in any order,
yields the same table. :meth:`LatestTable.compact` rewrites the folded rows as a
single batch to keep reads cheap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.storage import read_if_stored


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the row whose ``order`` columns are greatest (compared in turn, NULL lowest)."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])).alias("__w")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in dict.fromkeys([*order, *values])])


@dataclass(frozen=True)
class LatestTable:
    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    values: tuple[str, ...]

    def merge(self, updates: DataFrame, batch_id: str | int | None = None) -> None:
        """Add rows; re-merging the same ``batch_id`` replaces that batch instead of adding twice."""
        bid = str(batch_id) if batch_id is not None else uuid.uuid4().hex
        cols = list(dict.fromkeys([*self.keys, *self.order, *self.values]))
        updates.select(*cols).write.mode("overwrite").parquet(f"{self.root}/batch={bid}")

    def read(self) -> DataFrame:
        """The current rows: one per key."""
        stored = read_if_stored(self.spark, self.root)
        if stored is None:
            cols = ", ".join(f"`{c}` string" for c in dict.fromkeys([*self.keys, *self.order, *self.values]))
            return self.spark.createDataFrame([], cols)
        return latest_by_key(stored.drop("batch"), self.keys, self.order, self.values)

    def compact(self, new_root: str) -> "LatestTable":
        """Fold every batch into a single batch under ``new_root`` and return that table."""
        self.read().write.mode("errorifexists").parquet(f"{new_root}/batch=0")
        return LatestTable(self.spark, new_root, self.keys, self.order, self.values)
