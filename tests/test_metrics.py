import datetime as dt
import re

from pyspark.sql import functions as F

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorium.operators import step_grid
from sensorium.operators.step_grid import Grid, counter_rate, latest_sample
from sensorium.plans import metrics, metrics_sql
from sensorium.sources.tables import read_table
from tests.builders import SAMPLE_SCHEMA, samples
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    "counter_rate_series",
    "gauge_latest_series",
    "cpu_usage_range",
    "cpu_usage_instant",
    "memory_usage_range",
    "memory_usage_instant",
    "container_cpu_peak",
    "container_memory_peak",
    "container_cpu_hourly",
    "memory_usage_hourly",
    "top_cpu_containers",
    "series_inventory",
    "metric_series_select",
    "duplicate_samples",
    "counter_reset_events",
    "scrape_gaps",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, sf_dir, name):
    s = read_table(spark, sf_dir, "container_samples")
    actual = getattr(metrics, name)(s).collect()
    assert_same_rows(actual, duckdb_rows(sf_dir, getattr(metrics_sql, name.upper())), digits=6)


BASE = dt.datetime(2024, 1, 1)
RATE_CASES = {
    "steady": ([100, 130, 160, 190, 220], 0.5),
    "reset": ([100, 130, 10, 40, 70], 0.416667),
    "starts_at_zero": ([0, 30, 60, 90, 120], 0.4),
    "ends_early": ([100, 130], 0.25),
    "one_sample": ([5], None),
}


@pytest.mark.parametrize("case", sorted(RATE_CASES))
def test_counter_rate_golden(spark, case):
    values, expected = RATE_CASES[case]
    rows = samples(metrics.CPU_COUNTER, "web", [(60 * (i + 1), v) for i, v in enumerate(values)], BASE)
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    out = counter_rate(df, Grid.instant(BASE + dt.timedelta(seconds=300))).collect()
    if expected is None:
        assert out == []
    else:
        assert len(out) == 1 and out[0].rate == pytest.approx(expected, abs=1e-6)


def test_counter_rate_ignores_nan_and_keeps_smallest_repeat(spark):
    pts = [(60, 100), (120, 130), (120, 500), (150, float("nan")), (180, 160), (240, 190), (300, 220)]
    df = spark.createDataFrame(samples(metrics.CPU_COUNTER, "web", pts, BASE), SAMPLE_SCHEMA)
    out = counter_rate(df, Grid.instant(BASE + dt.timedelta(seconds=300))).collect()
    assert out[0].rate == pytest.approx(0.5, abs=1e-9)


@pytest.mark.parametrize("at,visible", [(60, True), (359, True), (59, False), (360, False)])
def test_gauge_lookback_window(spark, at, visible):
    df = spark.createDataFrame(samples(metrics.MEMORY_GAUGE, "web", [(60, 42.0)], BASE), SAMPLE_SCHEMA)
    out = latest_sample(df, Grid.instant(BASE + dt.timedelta(seconds=at))).collect()
    assert (len(out) == 1) == visible


def test_gauge_staleness_marker_hides_older_value(spark):
    pts = [(60, 42.0), (120, float("nan"))]
    df = spark.createDataFrame(samples(metrics.MEMORY_GAUGE, "web", pts, BASE), SAMPLE_SCHEMA)
    assert latest_sample(df, Grid.instant(BASE + dt.timedelta(seconds=180))).collect() == []
    assert len(latest_sample(df, Grid.instant(BASE + dt.timedelta(seconds=90))).collect()) == 1


def test_instant_equals_one_step_range(spark, sf_dir):
    s = read_table(spark, sf_dir, "container_samples")
    at = "2024-03-06 08:53:00"
    assert_same_rows(
        metrics.cpu_usage_instant(s, at).collect(), metrics.cpu_usage_range(s, at, at).collect(), digits=12
    )


def test_name_selector_is_anchored(spark):
    rows = []
    for name in ["web", "web-1", "", None, "xweb"]:
        rows += samples(metrics.CPU_COUNTER, name, [(60, 1.0)], BASE, series_id=str(name))
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    names = {r.name for r in metrics.metric_series_select(df, pattern="web.*").collect()}
    assert names == {"web", "web-1"}
    assert {r.name for r in metrics.metric_series_select(df).collect()} == {"web", "web-1", "xweb"}


def test_quantiles_are_observed_values_near_rank(spark, sf_dir):
    import math

    s = read_table(spark, sf_dir, "container_samples")
    usage = {}
    for r in metrics.cpu_usage_range(s).collect():
        usage.setdefault(r.name, []).append(r.cpu_percent)
    for r in metrics.cpu_usage_quantiles(s).collect():
        vals = sorted(usage[r.name])
        n = len(vals)
        assert r.steps == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - want) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_series_within_five_percent(spark, sf_dir):
    s = read_table(spark, sf_dir, "container_samples")
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb_rows(
            sf_dir,
            "SELECT metric, CAST(ts AS DATE), count(DISTINCT (name, id, image, instance, job, cpu)) "
            "FROM container_samples GROUP BY ALL",
        )
    }
    got = {(r.metric, r.day): r.series for r in metrics.distinct_series_approx(s).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _rate_model(points, t, window=300.0):
    """Plain-Python statement of the counter rate at time ``t`` for one series."""
    clean = {}
    for s, v in points:
        if v == v:  # drop NaN
            clean[s] = min(v, clean.get(s, v))
    win = sorted((s, v) for s, v in clean.items() if t - window < s <= t)
    n = len(win)
    if n < 2:
        return None
    (t0, v0), (t1, v1) = win[0], win[-1]
    inc = v1 - v0
    for (_, va), (_, vb) in zip(win, win[1:]):
        if vb < va:
            inc += va
    span = t1 - t0
    gap = span / (n - 1)
    a, b = t0 - (t - window), t - t1
    if a >= 1.1 * gap:
        a = gap / 2
    if b >= 1.1 * gap:
        b = gap / 2
    if inc > 0 and v0 >= 0:
        a = min(a, span * v0 / inc)
    return inc * (span + a + b) / span / window




@settings(max_examples=15, deadline=None)
@given(
    points=st.lists(
        st.tuples(
            st.integers(0, 1500).map(lambda ms: ms * 0.5),
            st.one_of(st.floats(0, 1000, allow_nan=False), st.just(float("nan"))),
        ),
        min_size=0,
        max_size=60,
    ),
    step=st.sampled_from([7, 30, 60, 120]),
    chunk=st.sampled_from([300, 420, 3600]),
)
def test_counter_rate_equals_model(spark, points, step, chunk):
    start = BASE + dt.timedelta(seconds=60)
    end = BASE + dt.timedelta(seconds=900)
    rows = samples(metrics.CPU_COUNTER, "web", [(s, v) for s, v in points], BASE)
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA) if rows else spark.createDataFrame([], SAMPLE_SCHEMA)
    got = {
        (r.eval_ts - BASE).total_seconds(): r.rate
        for r in counter_rate(df, Grid.of(start, end, dt.timedelta(seconds=step)), chunk=chunk).collect()
    }
    want = {}
    t = 60.0
    while t <= 900.0:
        r = _rate_model(points, t)
        if r is not None:
            want[t] = r
        t += step
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def _latest_model(points, t, window=300.0):
    """Plain-Python statement of the gauge value at time ``t`` for one series."""
    inside = [(s, v) for s, v in points if t - window < s <= t]
    if not inside:
        return None
    last = max(s for s, _ in inside)
    finite = [v for s, v in inside if s == last and v == v]
    return (last, min(finite)) if finite else None


@settings(max_examples=15, deadline=None)
@given(
    points=st.lists(
        st.tuples(
            st.integers(0, 1500).map(lambda ms: ms * 0.5),
            st.one_of(st.floats(0, 1e9, allow_nan=False), st.just(float("nan"))),
        ),
        min_size=0,
        max_size=40,
    ),
    step=st.sampled_from([7, 60]),
    chunk=st.sampled_from([300, 3600]),
)
def test_latest_sample_equals_model(spark, points, step, chunk):
    rows = samples(metrics.MEMORY_GAUGE, "web", points, BASE)
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA) if rows else spark.createDataFrame([], SAMPLE_SCHEMA)
    grid = Grid.of(BASE + dt.timedelta(seconds=60), BASE + dt.timedelta(seconds=900), dt.timedelta(seconds=step))
    got = {
        (r.eval_ts - BASE).total_seconds(): ((r.sample_ts - BASE).total_seconds(), r.value)
        for r in latest_sample(df, grid, chunk=chunk).collect()
    }
    want = {}
    t = 60.0
    while t <= 900.0:
        m = _latest_model(points, t)
        if m is not None:
            want[t] = m
        t += step
    assert got == want


def test_small_chunks_give_the_same_rates(spark, sf_dir):
    s = read_table(spark, sf_dir, "container_samples").where(F.col("metric") == metrics.CPU_COUNTER)
    grid = Grid.of(metrics.DEFAULT_START, metrics.DEFAULT_END, metrics.DEFAULT_STEP)
    coarse = counter_rate(s, grid, chunk=dt.timedelta(days=1)).collect()
    fine = counter_rate(s, grid, chunk=dt.timedelta(minutes=5)).collect()
    assert_same_rows(fine, coarse, digits=9)


def test_run_costs_and_rollup_match_their_sql(spark, sf_dir):
    table = read_table(spark, sf_dir, "container_samples")
    assert_same_rows(metrics.container_run_costs(table).collect(), duckdb_rows(sf_dir, metrics_sql.CONTAINER_RUN_COSTS), digits=2)
    assert_same_rows(metrics.samples_rollup(table).collect(), duckdb_rows(sf_dir, metrics_sql.CONTAINER_SAMPLES_ROLLUP), digits=5)


@pytest.mark.parametrize("report", [metrics.duplicate_samples, metrics.container_run_costs])
def test_samples_are_dealt_out_before_they_are_grouped(spark, monkeypatch, capsys, report):
    rows = [row for i in range(20) for row in samples(metrics.CPU_COUNTER, "web", [(s, s) for s in (0, 0, 15, 30)], BASE, f"c{i}")]
    table = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    whole = report(table).collect()
    monkeypatch.setattr(step_grid, "SAMPLES_PER_TASK", 10)
    report(table).explain()
    steps = re.findall(r"\w*Aggregate|\w*Sort\b|Exchange.*REPARTITION_BY_NUM", capsys.readouterr().out)
    assert "Exchange" in steps[-1]  # the plan's last line runs first
    assert_same_rows(report(table).collect(), whole, digits=9)
