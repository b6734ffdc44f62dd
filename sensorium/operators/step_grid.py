"""Evaluate range-vector style functions of metric samples on a regular time grid.

A *series* is one metric with one combination of label values. For each grid
step ``t = start + k * step`` (``t <= end``) the look-back window is
``(t - range, t]``.

Rather than copying every sample into each of the ``range / step`` windows that
contain it, each sample only emits rows for the steps where it is the *last*
sample of the window (and, for counters, the *first* one, plus a row for each
counter reset whose two samples are both inside). Those steps form one
contiguous run of grid indexes, computed with integer arithmetic on
microseconds. The per-series ordering comes from one hash exchange on the series
labels; the per-step aggregation that follows is clustered on the same labels,
so Spark needs no second exchange for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timecols import (
    duration_micros,
    from_micros,
    ntz_literal,
    parse_micros,
    to_micros,
)

SERIES_LABELS = ("name", "id", "image", "instance", "job", "cpu")
DEFAULT_RANGE = dt.timedelta(minutes=5)

_TS = "__ts_us"


@dataclass(frozen=True)
class Grid:
    """Evaluation steps ``start, start + step, ... <= end`` and the look-back ``range``."""

    start_us: int
    end_us: int
    step_us: int
    range_us: int

    @classmethod
    def of(
        cls,
        start: str | dt.datetime,
        end: str | dt.datetime,
        step: dt.timedelta | float = dt.timedelta(seconds=60),
        lookback: dt.timedelta | float = DEFAULT_RANGE,
    ) -> "Grid":
        g = cls(parse_micros(start), parse_micros(end), duration_micros(step), duration_micros(lookback))
        if g.step_us <= 0 or g.range_us <= 0:
            raise ValueError("step and range must be positive")
        if g.end_us < g.start_us:
            raise ValueError("end is before start")
        return g

    @classmethod
    def instant(cls, at: str | dt.datetime, lookback: dt.timedelta | float = DEFAULT_RANGE) -> "Grid":
        return cls.of(at, at, dt.timedelta(seconds=1), lookback)

    @property
    def last_index(self) -> int:
        return (self.end_us - self.start_us) // self.step_us

    def first_index_at_or_after(self, micros: Column) -> Column:
        """Smallest k with ``t_k >= micros``, clamped to the grid."""
        k = F.ceil((micros - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")
        return F.greatest(k, F.lit(0).cast("long"))

    def last_index_before(self, micros: Column) -> Column:
        """Largest k with ``t_k < micros``, clamped to the grid."""
        k = F.floor((micros - F.lit(1) - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")
        return F.least(k, F.lit(self.last_index).cast("long"))

    def eval_ts(self, k: Column) -> Column:
        return from_micros(F.lit(self.start_us) + k * F.lit(self.step_us))

    def sample_bounds(self, ts: Column) -> Column:
        """Samples that can fall in some window: ``start - range < ts <= end``."""
        lo = ntz_literal(_iso(self.start_us - self.range_us))
        hi = ntz_literal(_iso(self.end_us))
        return (ts > lo) & (ts <= hi)


def _iso(micros: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).isoformat(sep=" ")


def _steps(lo: Column, hi: Column) -> Column:
    """Grid indexes lo..hi, empty when lo > hi (``sequence`` alone would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def select_series(samples: DataFrame, metric: str, name_pattern: str | None = ".+") -> DataFrame:
    """Samples of ``metric`` whose ``name`` label fully matches ``name_pattern``.

    As in label matchers, a missing name counts as '' and the match is anchored at
    both ends; ``None`` keeps every name.
    """
    cond = F.col("metric") == F.lit(metric)
    if name_pattern is not None:
        anchored = rf"\A(?s:{name_pattern})\z"
        cond = cond & F.coalesce(F.col("name"), F.lit("")).rlike(anchored)
    return samples.where(cond)


_CHUNK = "__chunk"
_POS = "__pos"
_CNT = "__cnt"
PREV_TS = "__prev_ts"
PREV_VALUE = "__prev_v"
NEXT_TS = "__next_ts"
DEFAULT_CHUNK = dt.timedelta(hours=1)


#: Samples that a task sorts or counts at once.
SAMPLES_PER_TASK = 250_000


def task_count(samples: DataFrame) -> int:
    """Partitions for ``samples``: more for a larger table, so that a task's memory stays the same."""
    return 1 + samples.count() // SAMPLES_PER_TASK


def series_neighbours(
    samples: DataFrame, labels: Sequence[str] = SERIES_LABELS, chunk: dt.timedelta | float = DEFAULT_CHUNK
) -> DataFrame:
    """One row per (series, ts) with its neighbours in the series' time order.

    At a repeated time the smallest value is kept (NaN only when every value is
    NaN, since NaN sorts last). Adds ``__ts_us``, the previous sample's time and
    value (``__prev_ts``, ``__prev_v``), the next sample's time (``__next_ts``) and,
    for counting, the sample's time chunk, its position in the chunk and the
    chunk's size.

    Samples are windowed per series *and* time chunk, so one very busy series is
    spread over many tasks. A partially aggregated pass finds every chunk's first
    and last sample; each chunk then receives, as extra *halo* rows, the last
    sample of the chunk before it and the first sample of the chunk after it, so
    one window pass sees every neighbour and the halo rows are dropped afterwards.
    """
    chunk_us = duration_micros(chunk)
    base = samples.select(*labels, "ts", "value", to_micros(F.col("ts")).alias(_TS)).withColumn(
        _CHUNK, F.floor(F.col(_TS) / F.lit(chunk_us)).cast("long")
    )
    # Dealt out before anything is sorted, so that no task sorts a whole file's samples.
    tasks = task_count(samples)
    base = base.repartition(tasks, *labels, _CHUNK)
    # First sample of a chunk: smallest time, then smallest value. Last sample: largest
    # time, then the smallest non-NaN value there (the one a reader of that time keeps).
    non_nan = F.when(F.isnan("value"), F.lit(0)).otherwise(F.lit(1))
    ends = base.groupBy(*labels, _CHUNK).agg(
        F.min(F.struct(F.col(_TS).alias("t"), F.col("value").alias("v"))).alias("__first"),
        F.max(
            F.struct(F.col(_TS).alias("t"), non_nan.alias("r"), (-F.col("value")).alias("nv"), F.col("value").alias("v"))
        ).alias("__last"),
    )
    # One row per chunk of a series: a small window.
    chunks = Window.partitionBy(*labels).orderBy(_CHUNK)
    halos = ends.select(
        *labels,
        _CHUNK,
        F.lag("__last").over(chunks).alias("__before"),
        F.lead("__first").over(chunks).alias("__after"),
    )
    halo_rows = halos.select(
        *labels,
        _CHUNK,
        F.explode(
            F.array(
                F.struct(F.col("__before.t").alias("t"), F.col("__before.v").alias("v"), F.lit(-1).alias("h")),
                F.struct(F.col("__after.t").alias("t"), F.col("__after.v").alias("v"), F.lit(1).alias("h")),
            )
        ).alias("x"),
    ).where(F.col("x.t").isNotNull())
    halo_rows = halo_rows.select(
        *labels,
        from_micros(F.col("x.t")).alias("ts"),
        F.col("x.v").alias("value"),
        F.col("x.t").alias(_TS),
        _CHUNK,
        F.col("x.h").alias("__halo"),
    ).repartition(tasks, *labels, _CHUNK)
    rows = base.withColumn("__halo", F.lit(0)).unionByName(halo_rows)

    by_value = Window.partitionBy(*labels, _CHUNK).orderBy(_TS, "value")
    rows = (
        rows.withColumn("__same", F.lag(_TS).over(by_value))
        .where(F.col("__same").isNull() | (F.col("__same") != F.col(_TS)))
        .drop("__same")
    )
    in_chunk = Window.partitionBy(*labels, _CHUNK).orderBy(_TS)
    whole_chunk = Window.partitionBy(*labels, _CHUNK)
    real = F.when(F.col("__halo") == 0, F.lit(1)).otherwise(F.lit(0))
    return (
        rows.withColumns(
            {
                _POS: F.sum(real).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                _CNT: F.sum(real).over(whole_chunk),
                PREV_TS: F.lag(_TS).over(in_chunk),
                PREV_VALUE: F.lag("value").over(in_chunk),
                NEXT_TS: F.lead(_TS).over(in_chunk),
            }
        )
        .where(F.col("__halo") == 0)
        .drop("__halo")
    )


def _chunk_for(grid: Grid, chunk: dt.timedelta | float) -> dt.timedelta | float:
    # A look-back window may then reach back at most into the previous chunk.
    if duration_micros(chunk) < grid.range_us:
        raise ValueError("chunk must be at least as long as the look-back range")
    return chunk


_PART = "__part"


def _step_partitions(
    samples: DataFrame, grid: Grid, labels: Sequence[str], chunk: dt.timedelta | float
) -> tuple[DataFrame, Column, Column]:
    """Samples grouped by series and step chunk, each chunk with everything its steps need.

    A step ``t`` in chunk ``c`` looks at ``(t - range, t]``, which reaches at most
    ``range`` back into chunk ``c - 1``. So every sample goes to its own chunk and,
    when it lies within ``range`` of the next chunk's start, also to that chunk (about
    ``range / chunk`` of the samples are copied). Windows then run per (series,
    chunk), so a very busy series spreads over many tasks, and every step is
    computed inside one partition. Returns the rows with position, neighbours and
    the grid-index range of the partition's own steps.
    """
    chunk_us = duration_micros(_chunk_for(grid, chunk))
    s = samples.where(grid.sample_bounds(F.col("ts"))).select(
        *labels, "ts", "value", to_micros(F.col("ts")).alias(_TS)
    )
    own = F.floor(F.col(_TS) / F.lit(chunk_us)).cast("long")
    near_next = F.col(_TS) > (own + 1) * F.lit(chunk_us) - F.lit(grid.range_us)
    s = s.select("*", F.explode(F.when(near_next, F.array(own, own + 1)).otherwise(F.array(own))).alias(_PART))
    by_value = Window.partitionBy(*labels, _PART).orderBy(_TS, "value")
    s = (
        s.withColumn("__same", F.lag(_TS).over(by_value))
        .where(F.col("__same").isNull() | (F.col("__same") != F.col(_TS)))
        .drop("__same")
    )
    ordered = Window.partitionBy(*labels, _PART).orderBy(_TS)
    s = s.withColumns(
        {
            _POS: F.row_number().over(ordered),
            PREV_TS: F.lag(_TS).over(ordered),
            PREV_VALUE: F.lag("value").over(ordered),
            NEXT_TS: F.lead(_TS).over(ordered),
        }
    )
    part_lo = grid.first_index_at_or_after(F.col(_PART) * F.lit(chunk_us))
    part_hi = grid.last_index_before((F.col(_PART) + 1) * F.lit(chunk_us))
    return s, part_lo, part_hi


def latest_sample(
    samples: DataFrame, grid: Grid, labels: Sequence[str] = SERIES_LABELS, chunk: dt.timedelta | float = DEFAULT_CHUNK
) -> DataFrame:
    """Per series and step, the latest sample in the look-back window.

    Among rows at that latest time the smallest non-NaN value is used; a NaN-only
    time is a staleness marker and gives no value. Returns ``labels, k, eval_ts,
    sample_ts, value``. Each step has one latest sample per series, found inside
    the step's own partition, so no aggregation or further shuffle follows.
    """
    s, part_lo, part_hi = _step_partitions(samples, grid, labels, chunk)
    until = F.least(F.coalesce(F.col(NEXT_TS), F.lit(2**62)), F.col(_TS) + F.lit(grid.range_us))
    lo = F.greatest(grid.first_index_at_or_after(F.col(_TS)), part_lo)
    hi = F.least(grid.last_index_before(until), part_hi)
    return (
        s.where(~F.isnan("value"))
        .select(*labels, F.col("ts").alias("sample_ts"), "value", F.explode(_steps(lo, hi)).alias("k"))
        .select(*labels, "k", grid.eval_ts(F.col("k")).alias("eval_ts"), "sample_ts", "value")
    )


def counter_rate(
    samples: DataFrame, grid: Grid, labels: Sequence[str] = SERIES_LABELS, chunk: dt.timedelta | float = DEFAULT_CHUNK
) -> DataFrame:
    """Per-second rate of each counter series at each step, with reset correction.

    For the ``n >= 2`` samples in ``(t - range, t]`` with first ``(t0, v0)`` and last
    ``(t1, v1)``: ``inc = v1 - v0`` plus the earlier value at each decrease between
    neighbours; the rate is extrapolated towards the window edges by at most half
    the average sample gap, and not below a zero counter value. Returns
    ``labels, k, eval_ts, rate``.

    Each sample emits a row for the steps where it is the last (``L``) or first
    (``F``) sample of the window, and for the steps whose window holds it and the
    sample before it when it is a reset (``X``), limited to the steps of its
    partition; grouping by series, chunk and step then needs no further shuffle.
    """
    s, part_lo, part_hi = _step_partitions(samples.where(~F.isnan("value")), grid, labels, chunk)
    ts = F.col(_TS)
    rng = F.lit(grid.range_us)
    far = F.lit(2**62)

    def within(lo: Column, hi: Column) -> tuple[Column, Column]:
        return F.greatest(lo, part_lo), F.least(hi, part_hi)

    last_lo, last_hi = within(
        grid.first_index_at_or_after(ts), grid.last_index_before(F.least(F.coalesce(F.col(NEXT_TS), far), ts + rng))
    )
    first_lo, first_hi = within(
        grid.first_index_at_or_after(F.greatest(ts, F.coalesce(F.col(PREV_TS) + rng, ts))),
        grid.last_index_before(ts + rng),
    )
    is_reset = F.col(PREV_VALUE).isNotNull() & (F.col("value") < F.col(PREV_VALUE))
    reset_lo, reset_hi = within(
        grid.first_index_at_or_after(ts),
        F.when(is_reset, grid.last_index_before(F.col(PREV_TS) + rng)).otherwise(F.lit(-1).cast("long")),
    )

    def tagged(role: str, lo: Column, hi: Column) -> Column:
        return F.transform(_steps(lo, hi), lambda k: F.struct(k.alias("k"), F.lit(role).alias("role")))

    roles = F.concat(tagged("L", last_lo, last_hi), tagged("F", first_lo, first_hi), tagged("X", reset_lo, reset_hi))
    carried = [_PART, _TS, "value", PREV_VALUE, _POS]
    emitted = s.select(*labels, *carried, F.explode(roles).alias("e")).select(*labels, *carried, "e.k", "e.role")

    def pick(role: str, c: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(c)))

    per_step = emitted.groupBy(*labels, _PART, "k").agg(
        pick("L", _TS).alias("t1"),
        pick("L", "value").alias("v1"),
        pick("L", _POS).alias("p1"),
        pick("F", _TS).alias("t0"),
        pick("F", "value").alias("v0"),
        pick("F", _POS).alias("p0"),
        F.array_sort(
            F.collect_list(F.when(F.col("role") == "X", F.struct(F.col(_TS).alias("at"), F.col(PREV_VALUE).alias("v"))))
        ).alias("resets"),
    )
    n = F.col("p1") - F.col("p0") + 1
    t_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    inc = F.aggregate("resets", F.col("v1") - F.col("v0"), lambda acc, x: acc + x["v"])
    span = (F.col("t1") - F.col("t0")) / F.lit(1e6)
    gap = span / (F.col("n") - 1)
    a0 = (F.col("t0") - (t_us - rng)) / F.lit(1e6)
    b0 = (t_us - F.col("t1")) / F.lit(1e6)
    a1 = F.when(a0 >= gap * 1.1, gap / 2).otherwise(a0)
    b1 = F.when(b0 >= gap * 1.1, gap / 2).otherwise(b0)
    range_s = grid.range_us / 1e6
    a = F.when((F.col("inc") > 0) & (F.col("v0") >= 0), F.least(a1, span * F.col("v0") / F.col("inc"))).otherwise(a1)
    return (
        per_step.withColumn("n", n)
        .where(F.col("n") >= 2)
        .withColumn("inc", inc)
        .withColumn("a", a)
        .select(
            *labels,
            "k",
            grid.eval_ts(F.col("k")).alias("eval_ts"),
            (F.col("inc") * (span + F.col("a") + b1) / span / F.lit(range_s)).alias("rate"),
        )
    )
