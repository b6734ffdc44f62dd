"""SQL (DuckDB dialect) stating the expected answers of the sensor reports, used to test them.

Each constant states in plain SQL what the matching function in
:mod:`sensorium.plans.sensors` returns, over the raw table ``topic_records``.
"""

from sensorium.functions.sensor_json import MEASURE_FIELDS, ROOMS

_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"


def _measure(f: str) -> str:
    x = f"t->>'$.{f}'"
    return f"CAST(CASE WHEN regexp_full_match({x}, '{_DECIMAL}') THEN TRY_CAST({x} AS DOUBLE) END AS FLOAT) AS {f}"


_MEASURES = ",\n    ".join(_measure(f) for f in MEASURE_FIELDS)

# Every sensor message decoded (one row per position), then the valid readings.
DECODED_CTE = f"""
recs AS (
  SELECT partition, "offset", any_value(key) AS key, any_value(timestamp) AS published_at,
         any_value(value) AS value
  FROM topic_records WHERE topic = 'sensores' GROUP BY partition, "offset"
),
txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS raw_text FROM recs
),
obj AS (
  SELECT *, CASE WHEN raw_text IS NOT NULL AND json_valid(raw_text) THEN json_type(raw_text) = 'OBJECT' ELSE false END AS valid
  FROM txt
),
decoded AS (
  SELECT partition, "offset", try(decode(key)) AS home, published_at, valid,
    CASE WHEN regexp_full_match(t->>'$.timestamp', '{_TIMESTAMP}')
         THEN TRY_CAST(replace(t->>'$.timestamp', 'T', ' ') AS TIMESTAMP) END AS timestamp,
    {_MEASURES}
  FROM (SELECT *, CASE WHEN valid THEN raw_text END AS t FROM obj)
),
readings AS (SELECT * EXCLUDE (valid) FROM decoded WHERE valid)
"""

SENSOR_JSON_DECODE = f"WITH {DECODED_CTE} SELECT * FROM decoded"

DAILY_TEMPERATURES = f"""WITH {DECODED_CTE}
SELECT CAST(timestamp AS DATE) AS record_date,
  {", ".join(f"avg(CAST(temperature_{r} AS DOUBLE)) AS avg_temp_{r}" for r in ROOMS)}
FROM readings GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_TEMPERATURES_BY_HOME = f"""WITH {DECODED_CTE}
SELECT home, CAST(timestamp AS DATE) AS record_date,
  {", ".join(f"avg(CAST(temperature_{r} AS DOUBLE)) AS avg_temp_{r}" for r in ROOMS)}
FROM readings GROUP BY 1, 2"""

_WORST = (
    "CASE WHEN " + " AND ".join(f"air_{r} IS NOT NULL" for r in ROOMS)
    + " THEN greatest(" + ", ".join(f"air_{r}" for r in ROOMS) + ") END"
)

WORST_AIR_QUALITY = f"""WITH {DECODED_CTE}
SELECT partition, "offset", timestamp, {", ".join(f"air_{r}" for r in ROOMS)}, {_WORST} AS max_air_quality
FROM readings ORDER BY max_air_quality DESC NULLS LAST, timestamp NULLS LAST, partition, "offset" """

WORST_AIR_TOP_K = f"""WITH {DECODED_CTE}
SELECT CAST(row_number() OVER (ORDER BY m DESC, timestamp NULLS LAST, partition, "offset") AS INTEGER) AS rank,
  partition, "offset", timestamp, m AS max_air_quality
FROM (SELECT *, {_WORST} AS m FROM readings) WHERE m IS NOT NULL
QUALIFY rank <= 10"""

DAILY_WORST_AIR = f"""WITH {DECODED_CTE},
w AS (SELECT timestamp, {_WORST} AS m FROM readings),
d AS (SELECT CAST(timestamp AS DATE) AS record_date, max(m) AS worst_air FROM w
      WHERE timestamp IS NOT NULL AND m IS NOT NULL GROUP BY 1)
SELECT d.record_date, d.worst_air, count(*) AS readings_at_worst, min(w.timestamp) AS first_at
FROM d JOIN w ON CAST(w.timestamp AS DATE) = d.record_date AND w.m = d.worst_air
GROUP BY 1, 2"""


def _changes(partition_by: str) -> str:
    over = f"OVER ({partition_by} ORDER BY timestamp NULLS LAST, partition, \"offset\")"
    lags = ", ".join(f"lag(humidity_{r}, 4, humidity_{r}) {over} AS p_{r}" for r in ROOMS)
    changes = ", ".join(
        f"1 - CAST(humidity_{r} AS DOUBLE) / NULLIF(CAST(p_{r} AS DOUBLE), 0) AS change_{r}" for r in ROOMS
    )
    keep = " OR ".join(f"abs(change_{r}) > 0.1" for r in ROOMS)
    return f"""lagged AS (SELECT *, {lags} FROM readings),
changed AS (SELECT home, partition, "offset", timestamp, {changes} FROM lagged),
kept AS (SELECT * FROM changed WHERE {keep})"""


HUMIDITY_CHANGES = f"""WITH {DECODED_CTE}, {_changes("")}
SELECT partition, "offset", timestamp, {", ".join(f"change_{r}" for r in ROOMS)} FROM kept"""

HUMIDITY_CHANGES_BY_HOME = f"""WITH {DECODED_CTE}, {_changes("PARTITION BY home")}
SELECT home, partition, "offset", timestamp, {", ".join(f"change_{r}" for r in ROOMS)} FROM kept"""

HUMIDITY_CHANGE_DAILY_COUNTS = f"""WITH {DECODED_CTE}, {_changes("")}
SELECT CAST(timestamp AS DATE) AS record_date, count(*) AS flagged,
  {", ".join(f"count(*) FILTER (WHERE abs(change_{r}) > 0.1) AS flagged_{r}" for r in ROOMS)}
FROM kept GROUP BY 1"""

SENSOR_DAILY_ROOM_STATS = f"""WITH {DECODED_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT CAST(timestamp AS DATE) AS record_date, '{r}' AS room, count(*) AS readings,
  {", ".join(f"{fn}(CAST({m}_{r} AS DOUBLE)) AS {fn}_{m}" for m in ("temperature", "humidity", "air") for fn in ("min", "avg", "max"))}
FROM readings GROUP BY 1"""
    for r in ROOMS
)

SENSOR_HOURLY_AVERAGES = f"""WITH {DECODED_CTE}
SELECT home, date_trunc('hour', timestamp) AS hour, count(*) AS readings,
  {", ".join(f"avg(CAST({m} AS DOUBLE)) AS avg_{m}" for m in MEASURE_FIELDS)}
FROM readings WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

SENSOR_NULL_PROFILE = f"""WITH {DECODED_CTE}
SELECT 'timestamp' AS field, count(*) AS readings, count(*) FILTER (WHERE timestamp IS NULL) AS nulls,
  CAST(NULL AS BIGINT) AS zeros FROM readings
""" + "".join(
    f"""UNION ALL SELECT '{m}', count(*), count(*) FILTER (WHERE {m} IS NULL), count(*) FILTER (WHERE {m} = 0)
FROM readings
"""
    for m in MEASURE_FIELDS
)

SENSOR_LATE_MESSAGES = f"""WITH {DECODED_CTE}
SELECT partition, "offset", home, timestamp, published_at,
  date_diff('microsecond', timestamp, published_at) / 1e6 AS delay_seconds
FROM readings
WHERE timestamp IS NOT NULL AND date_diff('microsecond', timestamp, published_at) > 3600000000"""

SENSOR_READING_GAPS = f"""WITH {DECODED_CTE},
t AS (SELECT DISTINCT home, timestamp FROM readings WHERE timestamp IS NOT NULL),
l AS (SELECT home, lag(timestamp) OVER (PARTITION BY home ORDER BY timestamp) AS gap_start,
             timestamp AS gap_end FROM t)
SELECT home, gap_start, gap_end,
  CAST(floor(date_diff('microsecond', gap_start, gap_end) / 600000000) - 1 AS BIGINT) AS missing
FROM l WHERE date_diff('microsecond', gap_start, gap_end) > 600000000"""

SENSOR_READINGS_DEDUP = f"""WITH {DECODED_CTE}
SELECT home, timestamp, partition, "offset", {", ".join(MEASURE_FIELDS)}
FROM readings WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY home, timestamp
                           ORDER BY published_at DESC, partition DESC, "offset" DESC) = 1"""

_READING_KEYS = "['timestamp', " + ", ".join(f"'{m}'" for m in MEASURE_FIELDS) + "]"

SENSOR_MESSAGE_QUARANTINE = f"""WITH {DECODED_CTE},
r AS (
  SELECT partition, "offset",
    CASE
      WHEN value IS NOT NULL AND raw_text IS NULL THEN 'not_utf8'
      WHEN NOT valid THEN 'not_json_object'
      WHEN len(list_filter({_READING_KEYS}, lambda k: NOT list_contains(json_keys(raw_text), k))) > 0 THEN 'missing_field'
      WHEN len(list_filter(json_keys(raw_text), lambda k: NOT list_contains({_READING_KEYS}, k))) > 0 THEN 'unknown_field'
      WHEN NOT COALESCE(json_type(raw_text, '$.timestamp') = 'VARCHAR'
                        AND regexp_full_match(raw_text->>'$.timestamp', '{_TIMESTAMP}'), false) THEN 'bad_timestamp'
    END AS reason
  FROM obj
)
SELECT * FROM r WHERE reason IS NOT NULL"""

SENSOR_TOPIC_LANDING = f"""WITH {DECODED_CTE}
SELECT partition, "offset", raw_text AS line FROM obj WHERE valid"""

SENSOR_TABLE_REGISTER = f"""WITH {DECODED_CTE}
SELECT partition, "offset", timestamp, {", ".join(MEASURE_FIELDS)} FROM readings"""
