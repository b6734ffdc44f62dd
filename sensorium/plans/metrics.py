"""Container CPU and memory reports from scraped metric samples.

Input rows are ``metric, name, id, image, instance, job, cpu, ts, value``. A series
is one metric with one combination of the six labels; NULL labels compare equal.
CPU use comes from the cumulative ``container_cpu_usage_seconds_total`` counter,
resident memory from the ``container_memory_rss`` gauge; both are summed by
container ``name`` after being evaluated per series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timecols import duration_micros, from_micros, ntz_literal, to_micros, truncate
from sensorium.operators.step_grid import (
    SERIES_LABELS,
    Grid,
    NEXT_TS,
    PREV_VALUE,
    counter_rate,
    latest_sample,
    select_series,
    series_neighbours,
    task_count,
)

CPU_COUNTER = "container_cpu_usage_seconds_total"
MEMORY_GAUGE = "container_memory_rss"
DEFAULT_START = "2024-03-04 00:00:00"
DEFAULT_END = "2024-03-11 00:00:00"
DEFAULT_MIDDLE = "2024-03-07 12:00:00"
DEFAULT_STEP = dt.timedelta(seconds=60)
DEFAULT_AT = "2024-03-07 12:00:00"
NAMED = ".+"

SERIES = ("metric",) + SERIES_LABELS


def _grid(start, end, step) -> Grid:
    return Grid.of(start, end, step)


# --------------------------------------------------------------------------------------
# per-series evaluation


def counter_rate_series(
    samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP
) -> DataFrame:
    """Per-second rate of each named CPU counter series at each grid step."""
    cpu = select_series(samples, CPU_COUNTER, NAMED)
    return counter_rate(cpu, _grid(start, end, step)).select(*SERIES_LABELS, "eval_ts", "rate")


def gauge_latest_series(
    samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP
) -> DataFrame:
    """Latest resident-memory value of each named series at each grid step."""
    mem = select_series(samples, MEMORY_GAUGE, NAMED)
    return latest_sample(mem, _grid(start, end, step)).select(
        *SERIES_LABELS, "eval_ts", "sample_ts", "value"
    )


# --------------------------------------------------------------------------------------
# summed by container name


def cpu_usage(samples: DataFrame, grid: Grid) -> DataFrame:
    """CPU use per container name and step, in percent of one core (may exceed 100)."""
    cpu = select_series(samples, CPU_COUNTER, NAMED)
    rates = counter_rate(cpu, grid)
    return rates.groupBy("name", "eval_ts").agg((F.sum("rate") * F.lit(100.0)).alias("cpu_percent"))


def memory_usage(samples: DataFrame, grid: Grid) -> DataFrame:
    """Resident memory per container name and step, summed over the name's series."""
    mem = select_series(samples, MEMORY_GAUGE, NAMED)
    latest = latest_sample(mem, grid)
    return latest.groupBy("name", "eval_ts").agg(F.sum("value").alias("memory_bytes"))


def cpu_usage_range(samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP) -> DataFrame:
    return cpu_usage(samples, _grid(start, end, step))


def cpu_usage_instant(samples: DataFrame, at=DEFAULT_AT) -> DataFrame:
    return cpu_usage(samples, Grid.instant(at))


def memory_usage_range(samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP) -> DataFrame:
    return memory_usage(samples, _grid(start, end, step))


def memory_usage_instant(samples: DataFrame, at=DEFAULT_AT) -> DataFrame:
    return memory_usage(samples, Grid.instant(at))


# --------------------------------------------------------------------------------------
# summaries over the grid


def _peak(df: DataFrame, value: str, prefix: str) -> DataFrame:
    # Largest value, earliest step among ties: maximise (value, -time).
    best = F.max(F.struct(F.col(value), (-to_micros(F.col("eval_ts"))).alias("neg_us"))).alias("best")
    return df.groupBy("name").agg(
        F.count(F.lit(1)).alias("steps"),
        best,
        F.avg(value).alias(f"avg_{prefix}"),
    ).select(
        "name",
        "steps",
        F.col(f"best.{value}").alias(f"peak_{prefix}"),
        f"avg_{prefix}",
        from_micros(-F.col("best.neg_us")).alias("peak_at"),
    )


def container_cpu_peak(samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP) -> DataFrame:
    """Per container name: number of steps, peak and mean CPU percent, and when the peak was first reached."""
    return _peak(cpu_usage_range(samples, start, end, step), "cpu_percent", "percent")


def container_memory_peak(samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP) -> DataFrame:
    """Per container name: number of steps, peak and mean resident bytes, and when the peak was first reached."""
    return _peak(memory_usage_range(samples, start, end, step), "memory_bytes", "bytes")


def container_cpu_hourly(samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP) -> DataFrame:
    """Hourly mean and maximum CPU percent per container name."""
    usage = cpu_usage_range(samples, start, end, step)
    return usage.groupBy("name", truncate(F.col("eval_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("cpu_percent").alias("avg_percent"),
        F.max("cpu_percent").alias("max_percent"),
    )


def memory_usage_hourly(samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP) -> DataFrame:
    """Hourly mean and maximum resident memory per container name, over the grid's steps."""
    usage = memory_usage_range(samples, start, end, step)
    return usage.groupBy("name", truncate(F.col("eval_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("memory_bytes").alias("avg_bytes"),
        F.max("memory_bytes").alias("max_bytes"),
    )


def top_cpu_containers(samples: DataFrame, at=DEFAULT_AT, k: int = 5) -> DataFrame:
    """The ``k`` container names using the most CPU at ``at``, ranked from 1."""
    order = [F.col("cpu_percent").desc(), F.col("name").asc()]
    top = cpu_usage_instant(samples, at).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "cpu_percent"
    )


def cpu_usage_quantiles(
    samples: DataFrame, start=DEFAULT_START, end=DEFAULT_END, step=DEFAULT_STEP, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of CPU percent per container name.

    Uses the mergeable quantile sketch behind ``percentile_approx``: each value is
    one of the observed values, within ``1 / accuracy`` of the requested rank.
    """
    usage = cpu_usage_range(samples, start, end, step)
    q = F.percentile_approx("cpu_percent", [0.5, 0.9, 0.99], accuracy).alias("q")
    return usage.groupBy("name").agg(F.count(F.lit(1)).alias("steps"), q).select(
        "name", "steps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# --------------------------------------------------------------------------------------
# sample hygiene


def _by_series_and_time(samples: DataFrame) -> DataFrame:
    """Fold samples to one row per (series, ts).

    Grouping by series *and* time spreads a very busy series over many tasks; the
    per-series rollup that follows is partially aggregated before its shuffle.
    """
    return samples.groupBy(*SERIES, "ts").agg(F.max(~F.isnan("value")).alias("has_value"))


def series_inventory(samples: DataFrame) -> DataFrame:
    """One row per series: sample count, first and last time, and staleness markers."""
    per_ts = _by_series_and_time(samples)
    return per_ts.groupBy(*SERIES).agg(
        F.count(F.when(F.col("has_value"), 1)).alias("samples"),
        F.min(F.when(F.col("has_value"), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("has_value"), F.col("ts"))).alias("last_ts"),
        F.count(F.when(~F.col("has_value"), 1)).alias("stale_markers"),
    )


def metric_series_select(samples: DataFrame, metric: str = CPU_COUNTER, pattern: str = NAMED) -> DataFrame:
    """The series of ``metric`` whose name fully matches ``pattern``, with sample counts."""
    per_ts = _by_series_and_time(select_series(samples, metric, pattern))
    return per_ts.groupBy(*SERIES).agg(
        F.count(F.when(F.col("has_value"), 1)).alias("samples"),
        F.min(F.when(F.col("has_value"), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("has_value"), F.col("ts"))).alias("last_ts"),
    )


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """(series, ts) pairs that occur more than once, with their row and distinct-value counts."""
    finite = F.when(~F.isnan("value"), F.col("value"))
    # Few samples repeat, so counting before the shuffle would only hold a whole file's samples in memory.
    dealt = samples.select(*SERIES, "ts", "value").repartition(task_count(samples), *SERIES, "ts")
    per_value = dealt.groupBy(*SERIES, "ts", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(*SERIES, "ts")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("values"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
        )
        .where(F.col("rows") > 1)
    )


def counter_reset_events(samples: DataFrame, metric: str = CPU_COUNTER) -> DataFrame:
    """Samples of every counter series whose value dropped below the previous sample's."""
    s = series_neighbours(select_series(samples, metric, None).where(~F.isnan("value")))
    return s.where(F.col("value") < F.col(PREV_VALUE)).select(
        *SERIES_LABELS, "ts", F.col(PREV_VALUE).alias("previous_value"), "value"
    )


def counted() -> Column:
    """What a counter added since the series' sample before; a lower value means that it started anew from 0."""
    restarted = F.col("value") < F.col(PREV_VALUE)
    return F.when(F.col(PREV_VALUE).isNull(), 0.0).when(restarted, F.col("value")).otherwise(F.col("value") - F.col(PREV_VALUE))


def container_run_costs(samples: DataFrame, longest_wait: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """CPU seconds, memory over time and peak memory of each named container while it ran.

    A memory value counts until its series' next sample, ``longest_wait`` at most; the last one adds nothing.
    """
    used = samples.where(F.col("metric").isin(CPU_COUNTER, MEMORY_GAUGE) & (F.col("name") != "") & ~F.isnan("value"))
    s = series_neighbours(used, SERIES)
    wait = F.least(F.col(NEXT_TS) - F.col("__ts_us"), F.lit(duration_micros(longest_wait)))
    hours = F.when(F.col(NEXT_TS).isNull(), 0.0).otherwise(wait / F.lit(3.6e9))
    is_cpu, is_memory = F.col("metric") == CPU_COUNTER, F.col("metric") == MEMORY_GAUGE
    return s.groupBy("name", "id", "instance").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.when(is_cpu, counted())).alias("cpu_seconds"),
        F.sum(F.when(is_memory, F.col("value") * hours)).alias("memory_byte_hours"),
        F.max(F.when(is_memory, F.col("value"))).alias("peak_bytes"),
    )


def samples_rollup(samples: DataFrame, window: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One record per series and clock window, for long keeping.

    A counter's ``increase`` starts from the series' value before the window, so the increases of all
    windows add up to what it counted, restarts included. It is null for gauges.
    """
    s = series_neighbours(samples.where(~F.isnan("value")), SERIES)
    return s.groupBy(*SERIES, truncate(F.col("ts"), duration_micros(window)).alias("window_start")).agg(
        F.count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max_by("value", "ts").alias("last_value"),
        F.sum(F.when(F.col("metric") == CPU_COUNTER, counted())).alias("increase"),
    )


def scrape_gaps(samples: DataFrame, max_gap: dt.timedelta | float = dt.timedelta(seconds=60)) -> DataFrame:
    """Consecutive sample times of a series more than ``max_gap`` apart."""
    s = series_neighbours(samples.where(~F.isnan("value")), SERIES)
    gap_us = F.col(NEXT_TS) - F.col("__ts_us")
    return s.where(gap_us > F.lit(duration_micros(max_gap))).select(
        *SERIES,
        F.col("ts").alias("gap_start"),
        from_micros(F.col(NEXT_TS)).alias("gap_end"),
        (gap_us / F.lit(1e6)).alias("gap_seconds"),
    )


def distinct_series_approx(samples: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct series per metric and day (HyperLogLog++ sketch)."""
    labels = F.struct(*[F.col(c) for c in SERIES_LABELS])
    return samples.groupBy("metric", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct(labels, rsd=relative_error).alias("series")
    )


def container_usage_comparison(
    samples: DataFrame, first=(DEFAULT_START, DEFAULT_MIDDLE), second=(DEFAULT_MIDDLE, DEFAULT_END)
) -> DataFrame:
    """Mean CPU percent and resident memory of each container name in two periods, and their ratios.

    A period includes its start but not its end. A mean is null where the period has no value, a
    ratio also where the first mean is 0.
    """

    def mean(value: str, period) -> Column:
        inside = (F.col("eval_ts") >= ntz_literal(period[0])) & (F.col("eval_ts") < ntz_literal(period[1]))
        return F.avg(F.when(inside, F.col(value)))

    usage = cpu_usage_range(samples).select("name", "eval_ts", "cpu_percent", F.lit(None).cast("double").alias("memory_bytes"))
    usage = usage.unionByName(
        memory_usage_range(samples).select("name", "eval_ts", F.lit(None).cast("double").alias("cpu_percent"), F.col("memory_bytes").cast("double"))
    )
    means = usage.groupBy("name").agg(
        *[
            mean(value, period).alias(f"{short}_{which}")
            for short, value in (("cpu", "cpu_percent"), ("memory", "memory_bytes"))
            for which, period in (("first", first), ("second", second))
        ]
    )
    seen = F.coalesce("cpu_first", "cpu_second", "memory_first", "memory_second").isNotNull()
    return means.where(seen).select(
        "name",
        *[
            column
            for short in ("cpu", "memory")
            for column in (
                F.col(f"{short}_first"),
                F.col(f"{short}_second"),
                F.try_divide(f"{short}_second", f"{short}_first").alias(f"{short}_ratio"),
            )
        ],
    )
