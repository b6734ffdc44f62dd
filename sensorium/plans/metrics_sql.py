"""SQL (DuckDB dialect) stating the expected answers of the container metric reports, used to test them.

The grid queries join every sample with every step whose 5-minute window holds
it, a brute-force formulation independent of the step-emission operator.
"""

_LABELS = "name, id, image, instance, job, cpu"
# NaN test that also catches NaN bit patterns that DuckDB's isnan() misses.
_NAN = "(lower(CAST(value AS VARCHAR)) LIKE '%nan%')"
_SERIES = "metric, name, id, image, instance, job, cpu"


def _steps(start: str, end: str, step_s: int) -> str:
    return f"""steps AS (
  SELECT TIMESTAMP '{start}' + to_microseconds(k * {step_s} * 1000000) AS t
  FROM range(0, CAST(floor(date_diff('second', TIMESTAMP '{start}', TIMESTAMP '{end}') / {step_s}) AS BIGINT) + 1) r(k)
)"""


def counter_rate_sql(start: str, end: str, step_s: int) -> str:
    """Per-series counter rate on the grid."""
    return f"""WITH s AS (
  SELECT {_LABELS}, ts, min(value) AS value FROM container_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND regexp_full_match(coalesce(name, ''), '.+')
    AND NOT {_NAN}
  GROUP BY ALL
),
o AS (
  SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts FROM s
  WINDOW w AS (PARTITION BY {_LABELS} ORDER BY ts)
),
{_steps(start, end, step_s)},
j AS (SELECT o.*, steps.t FROM o JOIN steps ON o.ts > steps.t - INTERVAL 300 SECOND AND o.ts <= steps.t),
g AS (
  SELECT {_LABELS}, t, count(*) AS n, arg_min(value, ts) AS v0, min(ts) AS t0, arg_max(value, ts) AS v1,
    max(ts) AS t1,
    sum(CASE WHEN pv IS NOT NULL AND value < pv AND pts > t - INTERVAL 300 SECOND THEN pv ELSE 0 END) AS resets
  FROM j GROUP BY ALL HAVING count(*) >= 2
),
x AS (
  SELECT *, (v1 - v0) + resets AS inc, date_diff('microsecond', t0, t1) / 1e6 AS span,
    date_diff('microsecond', t - INTERVAL 300 SECOND, t0) / 1e6 AS a0,
    date_diff('microsecond', t1, t) / 1e6 AS b0
  FROM g
),
y AS (
  SELECT *, span / (n - 1) AS gap FROM x
),
z AS (
  SELECT *, CASE WHEN a0 >= 1.1 * gap THEN gap / 2 ELSE a0 END AS a1,
            CASE WHEN b0 >= 1.1 * gap THEN gap / 2 ELSE b0 END AS b1 FROM y
)
SELECT {_LABELS}, t AS eval_ts,
  inc * (span + CASE WHEN inc > 0 AND v0 >= 0 THEN least(a1, span * v0 / inc) ELSE a1 END + b1) / span / 300 AS rate
FROM z"""


def gauge_latest_sql(start: str, end: str, step_s: int) -> str:
    """Per-series latest gauge sample on the grid."""
    return f"""WITH s AS (
  SELECT {_LABELS}, ts, min(value) FILTER (WHERE NOT {_NAN}) AS value FROM container_samples
  WHERE metric = 'container_memory_rss' AND regexp_full_match(coalesce(name, ''), '.+')
  GROUP BY ALL
),
{_steps(start, end, step_s)},
j AS (SELECT s.*, steps.t FROM s JOIN steps ON s.ts > steps.t - INTERVAL 300 SECOND AND s.ts <= steps.t),
l AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY {_LABELS}, t ORDER BY ts DESC) = 1)
SELECT {_LABELS}, t AS eval_ts, ts AS sample_ts, value FROM l WHERE value IS NOT NULL"""


RANGE = ("2024-03-04 00:00:00", "2024-03-11 00:00:00", 60)
AT = ("2024-03-07 12:00:00", "2024-03-07 12:00:00", 60)

COUNTER_RATE_SERIES = counter_rate_sql(*RANGE)
GAUGE_LATEST_SERIES = gauge_latest_sql(*RANGE)


def _cpu(rate_sql: str) -> str:
    return f"SELECT name, eval_ts, sum(rate) * 100 AS cpu_percent FROM ({rate_sql}) GROUP BY ALL"


def _mem(latest_sql: str) -> str:
    return f"SELECT name, eval_ts, sum(value) AS memory_bytes FROM ({latest_sql}) GROUP BY ALL"


CPU_USAGE_RANGE = _cpu(COUNTER_RATE_SERIES)
CPU_USAGE_INSTANT = _cpu(counter_rate_sql(*AT))
MEMORY_USAGE_RANGE = _mem(GAUGE_LATEST_SERIES)
MEMORY_USAGE_INSTANT = _mem(gauge_latest_sql(*AT))


def _peak(src: str, value: str, suffix: str) -> str:
    return f"""WITH u AS ({src})
SELECT name, count(*) AS steps, max({value}) AS peak_{suffix}, avg({value}) AS avg_{suffix},
  min(eval_ts) FILTER (WHERE {value} = (SELECT max({value}) FROM u u2 WHERE u2.name = u.name)) AS peak_at
FROM u GROUP BY name"""


CONTAINER_CPU_PEAK = _peak(CPU_USAGE_RANGE, "cpu_percent", "percent")
CONTAINER_MEMORY_PEAK = _peak(MEMORY_USAGE_RANGE, "memory_bytes", "bytes")

CONTAINER_CPU_HOURLY = f"""SELECT name, date_trunc('hour', eval_ts) AS hour, count(*) AS steps,
  avg(cpu_percent) AS avg_percent, max(cpu_percent) AS max_percent
FROM ({CPU_USAGE_RANGE}) GROUP BY ALL"""

MEMORY_USAGE_HOURLY = f"""SELECT name, date_trunc('hour', eval_ts) AS hour, count(*) AS steps,
  avg(memory_bytes) AS avg_bytes, max(memory_bytes) AS max_bytes
FROM ({MEMORY_USAGE_RANGE}) GROUP BY ALL"""

TOP_CPU_CONTAINERS = f"""SELECT CAST(row_number() OVER (ORDER BY cpu_percent DESC, name) AS INTEGER) AS rank, name, cpu_percent
FROM ({CPU_USAGE_INSTANT}) QUALIFY rank <= 5"""

SERIES_INVENTORY = f"""WITH p AS (
  SELECT {_SERIES}, ts, bool_or(NOT {_NAN}) AS has_value FROM container_samples GROUP BY ALL
)
SELECT {_SERIES}, count(*) FILTER (WHERE has_value) AS samples,
  min(ts) FILTER (WHERE has_value) AS first_ts, max(ts) FILTER (WHERE has_value) AS last_ts,
  count(*) FILTER (WHERE NOT has_value) AS stale_markers
FROM p GROUP BY ALL"""

METRIC_SERIES_SELECT = f"""WITH p AS (
  SELECT {_SERIES}, ts, bool_or(NOT {_NAN}) AS has_value FROM container_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND regexp_full_match(coalesce(name, ''), '.+')
  GROUP BY ALL
)
SELECT {_SERIES}, count(*) FILTER (WHERE has_value) AS samples,
  min(ts) FILTER (WHERE has_value) AS first_ts, max(ts) FILTER (WHERE has_value) AS last_ts
FROM p GROUP BY ALL"""

DUPLICATE_SAMPLES = f"""SELECT {_SERIES}, ts, count(*) AS rows, count(DISTINCT value) AS values,
  min(value) FILTER (WHERE NOT {_NAN}) AS min_value, max(value) FILTER (WHERE NOT {_NAN}) AS max_value
FROM container_samples GROUP BY ALL HAVING count(*) > 1"""

COUNTER_RESET_EVENTS = f"""WITH s AS (
  SELECT {_LABELS}, ts, min(value) AS value FROM container_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND NOT {_NAN} GROUP BY ALL
),
o AS (SELECT *, lag(value) OVER (PARTITION BY {_LABELS} ORDER BY ts) AS previous_value FROM s)
SELECT {_LABELS}, ts, previous_value, value FROM o WHERE value < previous_value"""

SCRAPE_GAPS = f"""WITH s AS (
  SELECT DISTINCT {_SERIES}, ts FROM container_samples WHERE NOT {_NAN}
),
o AS (SELECT *, lag(ts) OVER (PARTITION BY {_SERIES} ORDER BY ts) AS gap_start FROM s)
SELECT {_SERIES}, gap_start, ts AS gap_end, date_diff('microsecond', gap_start, ts) / 1e6 AS gap_seconds
FROM o WHERE date_diff('microsecond', gap_start, ts) > 60000000"""

METRIC_SAMPLES_LANDING = """SELECT metric, name, id, image, instance, job, cpu, ts, value, CAST(ts AS DATE) AS day
FROM container_samples"""

_NEIGHBOURS = f"""WITH s AS (
  SELECT {_SERIES}, ts, min(value) AS value FROM container_samples WHERE NOT {_NAN} GROUP BY ALL
),
o AS (
  SELECT *, lead(ts) OVER w AS next_ts, lag(value) OVER w AS previous,
    CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value ELSE value - previous END AS counted
  FROM s WINDOW w AS (PARTITION BY {_SERIES} ORDER BY ts)
)"""

CONTAINER_RUN_COSTS = f"""{_NEIGHBOURS}
SELECT name, id, instance, min(ts) AS first_ts, max(ts) AS last_ts,
  sum(counted) FILTER (WHERE metric = 'container_cpu_usage_seconds_total') AS cpu_seconds,
  sum(CASE WHEN next_ts IS NULL THEN 0 ELSE value * least(date_diff('microsecond', ts, next_ts), 300000000) / 3.6e9 END)
    FILTER (WHERE metric = 'container_memory_rss') AS memory_byte_hours,
  max(value) FILTER (WHERE metric = 'container_memory_rss') AS peak_bytes
FROM o WHERE metric IN ('container_cpu_usage_seconds_total', 'container_memory_rss') AND name <> '' GROUP BY ALL"""

CONTAINER_SAMPLES_ROLLUP = f"""{_NEIGHBOURS}
SELECT {_SERIES}, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS samples, min(value) AS min_value,
  max(value) AS max_value, avg(value) AS avg_value, arg_max(value, ts) AS last_value,
  sum(counted) FILTER (WHERE metric = 'container_cpu_usage_seconds_total') AS increase
FROM o GROUP BY ALL"""
