import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorium.functions import sensor_json
from sensorium.operators.ordered_lag import in_even_slices, lag_in_order
from sensorium.plans import sensors, sensors_sql
from sensorium.sources.tables import read_table
from tests.builders import TOPIC_SCHEMA, reading, topic_rows
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "sensor_json_decode": sensors_sql.SENSOR_JSON_DECODE,
    "daily_temperatures": sensors_sql.DAILY_TEMPERATURES,
    "worst_air_quality": sensors_sql.WORST_AIR_QUALITY,
    "humidity_changes": sensors_sql.HUMIDITY_CHANGES,
    "sensor_daily_room_stats": sensors_sql.SENSOR_DAILY_ROOM_STATS,
    "daily_temperatures_by_home": sensors_sql.DAILY_TEMPERATURES_BY_HOME,
    "humidity_changes_by_home": sensors_sql.HUMIDITY_CHANGES_BY_HOME,
    "worst_air_top_k": sensors_sql.WORST_AIR_TOP_K,
    "daily_worst_air": sensors_sql.DAILY_WORST_AIR,
    "humidity_change_daily_counts": sensors_sql.HUMIDITY_CHANGE_DAILY_COUNTS,
    "sensor_hourly_averages": sensors_sql.SENSOR_HOURLY_AVERAGES,
    "sensor_null_profile": sensors_sql.SENSOR_NULL_PROFILE,
    "sensor_late_messages": sensors_sql.SENSOR_LATE_MESSAGES,
    "sensor_reading_gaps": sensors_sql.SENSOR_READING_GAPS,
    "sensor_message_quarantine": sensors_sql.SENSOR_MESSAGE_QUARANTINE,
}
ORDERED = {"daily_temperatures", "worst_air_quality"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf_dir, name):
    records = read_table(spark, sf_dir, "topic_records")
    actual = getattr(sensors, name)(records).collect()
    assert_same_rows(actual, duckdb_rows(sf_dir, CASES[name]), ordered=name in ORDERED)


def test_latest_readings_match_expected_sql(spark, sf_dir):
    records = read_table(spark, sf_dir, "topic_records")
    actual = sensors.latest_readings(sensors.sensor_readings(records)).collect()
    assert_same_rows(actual, duckdb_rows(sf_dir, sensors_sql.SENSOR_READINGS_DEDUP))


# Golden case: nine readings, other columns constant (temperature 20, humidity 50, air 400).
GOLDEN = [
    ("2024-01-01 23:00:00", dict(temperature_salon=20, humidity_salon=50, air_salon=500, air_chambre=450)),
    ("2024-01-01 23:15:00", dict(temperature_salon=21, humidity_salon=50, air_salon=600, air_chambre=900)),
    ("2024-01-01 23:30:00", dict(temperature_salon=22, humidity_salon=0, air_salon=700, air_chambre=None)),
    ("2024-01-01 23:45:00", dict(temperature_salon=None, humidity_salon=None, air_salon=800, air_chambre=450)),
    ("2024-01-02 00:00:00", dict(temperature_salon=18, humidity_salon=55, air_salon=500, air_chambre=450)),
    ("2024-01-02 00:15:00", dict(temperature_salon=19, humidity_salon=45, air_salon=1000, air_chambre=450)),
    ("2024-01-02 00:30:00", dict(temperature_salon=20, humidity_salon=60, air_salon=400, air_chambre=400)),
    ("2024-01-02 00:45:00", dict(temperature_salon=23, humidity_salon=60, air_salon=900, air_chambre=450)),
    ("2024-01-02 01:00:00", dict(temperature_salon=20, humidity_salon=44, air_salon=410, air_chambre=400)),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(topic_rows([reading(ts, **kw) for ts, kw in GOLDEN]), TOPIC_SCHEMA)


def test_golden_daily_temperatures(golden):
    rows = sensors.daily_temperatures(golden).collect()
    assert [r.record_date for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert [r.avg_temp_salon for r in rows] == [21.0, 20.0]


def test_golden_worst_air_order(golden):
    rows = sensors.worst_air_quality(golden).collect()
    # offsets are seq - 1
    assert [r.offset + 1 for r in rows] == [6, 2, 8, 4, 1, 5, 9, 7, 3]
    assert rows[-1].max_air_quality is None


def test_golden_humidity_changes(golden):
    rows = {r.offset + 1: r.change_salon for r in sensors.humidity_changes(golden).collect()}
    assert set(rows) == {5, 9}
    assert rows[5] == pytest.approx(-0.10000000000000009, abs=0)
    assert rows[9] == pytest.approx(0.19999999999999996, abs=0)


def test_threshold_is_strict(spark):
    # 50 -> 55 is a change of -0.10000000000000009 (kept); 50 -> 45 is 0.09999999999999998 (not kept).
    hs = [50, 50, 50, 50, 55, 50, 50, 50, 50, 45]
    rows = [reading(f"2024-01-01 00:{i:02d}:00", humidity_salon=h) for i, h in enumerate(hs)]
    df = spark.createDataFrame(topic_rows(rows), TOPIC_SCHEMA)
    kept = sorted(r.offset for r in sensors.humidity_changes(df).collect())
    assert kept == [4]


def test_decode_accepts_quoted_and_plain_numbers(spark):
    import json

    bodies = [
        {"timestamp": "2024-03-01T10:00:00", "temperature_salon": "21.5"},
        {"timestamp": "2024-03-01 10:00:00", "temperature_salon": 21.5},
        {"timestamp": "01/03/2024 10:00", "temperature_salon": ""},
        {"timestamp": "2024-03-01 10:00:00"},
    ]
    rows = [("sensores", 0, i, dt.datetime(2024, 3, 1), 0, None, json.dumps(b).encode()) for i, b in enumerate(bodies)]
    # made up for the test: bytes that are not UTF-8, and truncated JSON
    rows.append(("sensores", 0, 10, dt.datetime(2024, 3, 1), 0, None, b"\xff{}"))
    rows.append(("sensores", 0, 11, dt.datetime(2024, 3, 1), 0, None, b'{"timestamp": "2024'))
    rows.append(("sensores", 0, 11, dt.datetime(2024, 3, 1), 0, None, b'{"timestamp": "2024'))
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    out = {r.offset: r for r in sensors.sensor_json_decode(df).collect()}
    assert len(out) == 6
    assert out[0].temperature_salon == 21.5 and out[1].temperature_salon == 21.5
    assert out[0].timestamp == dt.datetime(2024, 3, 1, 10)
    assert out[2].timestamp is None and out[2].temperature_salon is None
    assert out[3].temperature_salon is None and out[3].valid
    assert not out[10].valid and not out[11].valid
    reasons = {r.offset: r.reason for r in sensors.sensor_message_quarantine(df).collect()}
    assert reasons[10] == "not_utf8" and reasons[11] == "not_json_object"
    assert reasons[0] == "missing_field" and reasons[2] == "missing_field"


def _plain_lag(df, order, offset):
    w = Window.orderBy(*order)
    return {r.k: r.p for r in df.select("k", F.expr(f"lag(v, {offset}, v)").over(w).alias("p")).collect()}


@settings(max_examples=15, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40),
    times=st.lists(st.one_of(st.none(), st.integers(0, 30)), min_size=40, max_size=40),
    width=st.integers(1, 12),
    offset=st.integers(1, 5),
    block=st.integers(1, 8),
)
def test_distributed_lag_equals_plain_lag(spark, values, times, width, offset, block):
    rows = [(i, times[i], v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    order = [F.col("t").asc_nulls_last(), F.col("k").asc()]
    # rows without t sort last by k and are cut into blocks of k
    bucket = [
        F.coalesce(F.floor(F.col("t") / width).cast("long"), F.lit(2**62)),
        F.when(F.col("t").isNull(), F.floor(F.col("k") / block)),
    ]
    got = {r.k: r.prev_v for r in lag_in_order(df, ["v"], order, bucket, offset).collect()}
    assert got == _plain_lag(df, order, offset)


def test_measures_round_once(spark):
    text = spark.createDataFrame([("1.00000005960464477539062501",)], "v string")
    assert text.select(sensor_json.measure_value(F.col("v"))).first()[0] == 1.0000001192092896


def test_look_back_in_a_crowded_hour(spark):
    rows = [(0, i, dt.datetime(2024, 3, 1, 0, i % 60), float(i * 7 % 50 + 20)) for i in range(5000)]
    frame = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp_ntz, humidity_salon float")
    frame = frame.select("*", *[F.col("humidity_salon").alias(f"humidity_{room}") for room in ("chambre", "bureau", "exterieur")])
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    want = {r[1] for i, r in enumerate(ordered) if i >= 4 and abs(1 - r[3] / ordered[i - 4][3]) > 0.1}
    assert {r.offset for r in sensors.humidity_jumps(frame).collect()} == want
    # Adaptive execution joins slices as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        slices = in_even_slices(frame, sensors.reading_order()).groupBy("__slice").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(slices) > 4
    assert max(r["count"] for r in slices) < len(rows) / 2


def test_bad_air_episodes(spark):
    rows = [("a", 0, 1200.0), ("a", 10, 1500.0), ("a", 20, 900.0), ("a", 30, 1100.0), ("a", 100, 1100.0), (None, 0, 2000.0), ("b", 0, 1000.0), ("b", 10, None)]
    frame = spark.createDataFrame([(h, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=m), v) for h, m, v in rows], "home string, timestamp timestamp_ntz, air_salon float")
    frame = frame.select("*", *[F.col("air_salon").alias(f"air_{room}") for room in ("chambre", "bureau", "exterieur")])
    found = sorted((str(r.home), r.start_at.hour * 60 + r.start_at.minute, r.readings, r.peak_air) for r in sensors.bad_air_episodes(frame).collect())
    assert found == [("None", 0, 1, 2000.0), ("a", 0, 2, 1500.0), ("a", 30, 1, 1100.0), ("a", 100, 1, 1100.0)]


def test_only_strict_json_objects_count(spark):
    # Made-up message values.
    cases = {
        '{"a": 1}': True, "{}": True, ' {"a": [1, {"b": "}"}]}\n': True, '{"a": 1, "a": 2}': True,
        "{'status_code': 503}": False, '{"a": "x\ny"}': False, '{"a": "\x1e"}': False, '{"a": NaN}': False, '{"a": 1} x': False,
        '{"a": 1}, {"a": 2}': False, '{"a": 1}], [{"a": 2}': False, '{"a": 1': False, "[{}]": False, "null": False, "3": False, "": False,
    }
    rows = spark.createDataFrame([(text,) for text in cases] + [(None,)], "text string").select("text", sensor_json.is_json_object(F.col("text")))
    assert {text: found for text, found in rows.collect()} == cases | {None: False}


def test_a_line_feed_ends_no_number_or_time(spark):
    text = spark.createDataFrame([("1\n", "2024-03-01 00:00:00\n"), ("1", "2024-03-01 00:00:00")], "number string, at string")
    found = text.select(sensor_json.measure_value(F.col("number")).alias("n"), sensor_json.reading_timestamp(F.col("at")).alias("t")).collect()
    assert (found[0].n, found[0].t) == (None, None)
    assert (found[1].n, found[1].t) == (1.0, dt.datetime(2024, 3, 1))


def test_episodes_of_one_crowded_home(spark):
    start = dt.datetime(2024, 3, 1)
    air = [1200.0 if (i // 7) % 3 or i % 50 == 1 else 400.0 for i in range(4000)]
    times = [start + dt.timedelta(minutes=10 * i + (90 if i > 2000 else 0)) for i in range(4000)]
    rows = [(None, at, *[worst] * 4) for at, worst in zip(times, air)] + [("quiet", start, *[400.0] * 4), ("once", start, *[1001.0] * 4)]
    readings = spark.createDataFrame(rows, "home string, timestamp timestamp_ntz, " + ", ".join(f"air_{room} double" for room in sensor_json.ROOMS))
    want, last = [("once", start, start, 1, 1001.0)], None
    for at, worst in zip(times, air):
        if worst > 1000:
            if last and at - last <= dt.timedelta(hours=1) and want[-1][2] == last:
                want[-1] = (None, want[-1][1], at, want[-1][3] + 1, 1200.0)
            else:
                want.append((None, at, at, 1, 1200.0))
        last = at if worst > 1000 else None
    assert_same_rows(sensors.bad_air_episodes(readings.repartition(5)).collect(), want)
