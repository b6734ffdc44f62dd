"""Look back a fixed number of rows in a total order, without a single-partition window.

``LAG(c, n) OVER (ORDER BY ...)`` with no ``PARTITION BY`` makes Spark move every
row into one task. Here rows are cut into *buckets* that follow the order (for
example the hour of the timestamp), and the lag is taken inside each bucket in
parallel. Only the first ``n`` rows of a bucket need rows from earlier buckets;
those, together with the last ``n`` rows of every bucket, form a small *edge* set
(at most ``2n`` rows per bucket) in which an ordinary lag over the edges gives the
right answer, because the rows just before a bucket's head are the tails of the
preceding buckets. The two parts are then put back together with a union, so the
large data crosses the network exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.storage import run_folder

SLICE = "__slice"
_POS = "__lag_pos"
_CNT = "__lag_cnt"
_BUCKET = "__lag_bucket"


def in_even_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with a bucket column ``SLICE`` that cuts ``order`` into runs of about equal row counts.

    Spark's range partitioning finds the cuts, however crowded a stretch of the order is. The rows
    are written to the shared folder once: partitioning them again could cut elsewhere.
    """
    path = f"{run_folder(df.sparkSession, 'ordered_rows')}/rows"
    df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lag_in_order(
    df: DataFrame,
    value_cols: Sequence[str],
    order: Sequence[Column],
    bucket: Column | Sequence[Column],
    offset: int = 4,
    group_cols: Sequence[str] = (),
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` ``offset`` rows earlier within the group.

    The first ``offset`` rows of each group get their own value, as in
    ``LAG(c, offset, c)``. ``order`` must be a total order (add unique tie-breakers),
    and ``bucket`` one or more columns whose combined value never decreases along
    it; rows with the same bucket are windowed together, so a bucket must fit in
    one task.
    """
    group = list(group_cols)
    buckets = [bucket] if isinstance(bucket, Column) else list(bucket)
    names = [f"{_BUCKET}{i}" for i in range(len(buckets))]
    in_bucket = Window.partitionBy(*group, *names).orderBy(*order)
    whole_bucket = Window.partitionBy(*group, *names)
    staged = df
    for name, b in zip(names, buckets):
        staged = staged.withColumn(name, b)
    staged = (
        staged.withColumn(_POS, F.row_number().over(in_bucket))
        .withColumn(_CNT, F.count(F.lit(1)).over(whole_bucket))
    )
    for c in value_cols:
        staged = staged.withColumn(prefix + c, F.lag(F.col(c), offset).over(in_bucket))

    inner = staged.where(F.col(_POS) > offset)

    edges = staged.where((F.col(_POS) <= offset) | (F.col(_POS) > F.col(_CNT) - offset))
    across = Window.partitionBy(*group).orderBy(*[F.col(n).asc_nulls_first() for n in names], *order)
    for c in value_cols:
        # SQL form keeps the row's own value (even NULL) as the default.
        edges = edges.withColumn(prefix + c, F.expr(f"lag(`{c}`, {offset}, `{c}`)").over(across))
    heads = edges.where(F.col(_POS) <= offset)

    return inner.unionByName(heads).drop(*names, _POS, _CNT)
