import datetime as dt

import pytest

from pyspark.sql import functions as F

from sensorium.plans import api, api_sql, messages, messages_sql
from sensorium.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize(
    "name", ["topic_message_count", "topic_partition_offsets", "message_count_by_key", "latest_message_per_key"]
)
def test_message_reports_match_expected_sql(spark, sf_dir, name):
    records = read_table(spark, sf_dir, "topic_records")
    fn = getattr(messages, name)
    df = fn(spark, records) if name == "topic_message_count" else fn(records)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, getattr(messages_sql, name.upper())))


def test_absent_topic_counts_zero(spark, sf_dir):
    records = read_table(spark, sf_dir, "topic_records")
    rows = {r.topic: r for r in messages.topic_message_count(spark, records, ["sensores", "Sensores"]).collect()}
    assert rows["Sensores"].messages == 0 and rows["Sensores"].deliveries == 0
    assert rows["sensores"].messages > 0


def test_deletion_marker_removes_key(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [
        ("test_topic", 0, 0, t, 0, b"a", b'{"mensaje": "uno"}'),
        ("test_topic", 0, 1, t + dt.timedelta(seconds=1), 0, b"a", None),
        ("test_topic", 1, 0, t, 0, b"b", b'{"mensaje": "dos"}'),
        ("test_topic", 1, 1, t, 0, b"b", b'{"mensaje": "tres"}'),
    ]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp_ntz, timestamp_type int, key binary, value binary"
    )
    out = {r.key: r.value for r in messages.latest_message_per_key(df).collect()}
    assert out == {"b": '{"mensaje": "tres"}'}


@pytest.mark.parametrize("name", ["api_body_error_rule", "api_fetch_flow", "api_error_rates"])
def test_api_reports_match_expected_sql(spark, sf_dir, scratch, name):
    replies = read_table(spark, sf_dir, "api_replies")
    fn = getattr(api, name)
    df = fn(spark, replies, f"{scratch}/results") if name == "api_fetch_flow" else fn(replies)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, getattr(api_sql, name.upper())))


@pytest.mark.parametrize(
    "body,error",
    [
        ('{"message":"ok"}', False),
        ('{"status_code":400}', False),
        ('{"status_code":418}', True),
        ('{"status_code":503.0}', True),
        ('{"status_code":"503"}', False),
        ('{"Status_code":500}', False),
        ('{"status_code":418', False),
        ("[418]", False),
    ],
)
def test_body_error_rule(spark, body, error):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(api.body_reports_error(df.body)).first()[0] is error


REPLY_SCHEMA = (
    "request_id bigint, attempt int, url string, requested_at timestamp_ntz, wait_ms bigint, http_status int, body string"
)


def _replies(spark, answers):
    t = dt.datetime(2024, 3, 1)
    rows = [(1, i + 1, "http://svc/x", t, w, s, b) for i, (w, s, b) in enumerate(answers)]
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_retry_until_success(spark):
    # made up for the test: a timeout, an error body sent with HTTP 200, then a success
    answers = [(None, None, None), (100, 200, '{"status_code": 418}'), (100, 200, '{"message": "ok"}'), (1, 200, "x")]
    r = api.resolve_requests(_replies(spark, answers)).first()
    assert (r.ok, r.attempts, r.body, r.error, r.last_status) == (True, 3, '{"message": "ok"}', None, 200)


def test_four_timeouts_fail(spark):
    answers = [(6000, 200, '{"message": "late"}')] * 4
    r = api.resolve_requests(_replies(spark, answers)).first()
    assert (r.ok, r.attempts, r.body, r.error, r.last_status) == (False, 4, None, "timeout", None)


def test_last_failure_kind_is_reported(spark):
    answers = [(None, None, None), (None, None, None), (None, None, None), (10, 500, "upstream failure")]
    r = api.resolve_requests(_replies(spark, answers)).first()
    assert (r.ok, r.attempts, r.error, r.last_status) == (False, 4, "bad_body", 500)


def test_only_numbers_in_one_object_count_as_status(spark):
    bodies = {'{"status_code":418}': True, '{"status_code":418} junk': False, '{"status_code":"Infinity"}': False, '{"status_code":418}]': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.e for r in rows.select("body", api.body_reports_error(F.col("body")).alias("e")).collect()} == bodies


def test_rerun_sends_only_new_requests(spark, scratch):
    rows = [(i, a, "u", None, 1, 200, '{"n": %d}' % i) for i in (1, 2) for a in (1, 2, 3, 4)]
    replies = spark.createDataFrame(rows, "request_id long, attempt int, url string, requested_at timestamp_ntz, wait_ms long, http_status int, body string")
    api.api_fetch_flow(spark, replies.where("request_id = 1"), scratch + "/r")
    changed = replies.withColumn("body", F.when(F.col("request_id") == 1, "gone").otherwise(F.col("body")))
    assert {r.request_id: r.body for r in api.api_fetch_flow(spark, changed, scratch + "/r").collect()} == {1: '{"n": 1}', 2: '{"n": 2}'}
    assert api.api_fetch_flow(spark, changed, scratch + "/r").count() == 2


def test_keyed_messages_are_published_once(spark, scratch):
    rows = [("test_topic", 0, 0, b"k", b"v"), ("test_topic", 0, 0, b"k", b"v"), ("test_topic", 0, 1, b"k", b"v"), ("test_topic", 1, 0, None, None), ("sensores", 0, 0, b"k", b"v")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    found = {(r.key and bytes(r.key), r.value and bytes(r.value)): r.messages for r in messages.keyed_message_flow(spark, records, scratch + "/log").collect()}
    assert found == {(b"k", b"v"): 2, (None, None): 1}
