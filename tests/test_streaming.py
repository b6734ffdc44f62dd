"""Stream jobs must equal their batch counterparts, across micro-batches and restarts."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from sensorium import jobs
from sensorium.operators.step_grid import Grid
from sensorium.plans import metrics, pipeline, sensors
from sensorium.plans.pipeline import sensor_flow
from sensorium.plans.sensor_table import sensor_table_register
from sensorium.sources.message_log import publish, read_log, stream_log
from sensorium.sources.tables import read_table
from sensorium.streaming import landing, metric_reports, sensor_reports
from tests.builders import SAMPLE_SCHEMA, samples
from tests.compare import assert_same_rows


def _split(df, folder, parts, key):
    """Write ``df`` as several files so a file stream sees several micro-batches."""
    df.withColumn("__g", F.pmod(F.xxhash64(*key), F.lit(parts))).repartition(parts, "__g").drop("__g").write.parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture()
def topic(spark, sf_dir):
    return read_table(spark, sf_dir, "topic_records")


def test_landing_is_exactly_once(spark, topic, scratch):
    src = scratch + "/src"
    # every record delivered twice, in different files
    _split(topic.unionByName(topic), src, 4, ["offset", "partition", "timestamp_type"])
    out = landing.sensor_topic_landing(spark, _stream(spark, src, topic.schema), scratch + "/land", scratch + "/ck")
    again = landing.sensor_topic_landing(spark, _stream(spark, src, topic.schema), scratch + "/land", scratch + "/ck")
    want = (
        sensors.sensor_json_decode(topic).where("valid").select("partition", "offset")
    )
    got = again.collect()
    assert len(got) == len({(r.partition, r.offset) for r in got})
    assert_same_rows([(r.partition, r.offset) for r in got], want.collect())
    raw = {(r.partition, r.offset): bytes(r.value).decode() for r in topic.where("topic = 'sensores'").collect() if (r.partition, r.offset) in {(g.partition, g.offset) for g in got}}
    assert all(raw[(r.partition, r.offset)] == r.line for r in out.collect())
    quarantined = spark.read.parquet(scratch + "/land/quarantine").select("partition", "offset").distinct().count()
    assert quarantined == spark.read.parquet(scratch + "/land/quarantine").count()


def test_table_over_landed_files(spark, topic, scratch):
    stream = _stream(spark, _write(topic, scratch + "/src"), topic.schema)
    landing.land_topic(spark, stream, scratch + "/land", scratch + "/ck")
    got = sensor_table_register(spark, scratch + "/land", scratch + "/weather.db")
    again = sensor_table_register(spark, scratch + "/land", scratch + "/weather.db")
    want = sensors.sensor_readings(topic).drop("home", "published_at")
    assert_same_rows(got.collect(), want.collect())
    assert again.count() == got.count()


def _write(df, folder):
    df.write.parquet(folder)
    return folder


def test_daily_temperatures_stream(spark, topic, scratch):
    src = scratch + "/src"
    # every record is delivered a second time, in another file than its first copy
    copies = topic.withColumn("__copy", F.lit(0)).unionByName(topic.withColumn("__copy", F.lit(1)))
    copies.withColumn("__g", F.pmod(F.xxhash64("offset", "partition") + F.col("__copy"), F.lit(5))).repartition(
        5, "__g"
    ).drop("__g", "__copy").write.parquet(src)
    args = (spark, None, scratch + "/state", scratch + "/ck")
    cur = sensor_reports.daily_temperatures_stream(spark, _stream(spark, src, topic.schema), *args[2:])
    want = sensors.daily_temperatures(topic).collect()
    assert_same_rows(cur.collect(), want, digits=9)
    again = sensor_reports.daily_temperatures_stream(spark, _stream(spark, src, topic.schema), *args[2:])
    assert_same_rows(again.collect(), want, digits=9)


@pytest.mark.parametrize("arrival", ["scattered", "in_time_order_with_late_chunk"])
def test_humidity_changes_stream(spark, topic, scratch, arrival):
    src = scratch + "/src"
    if arrival == "scattered":
        _split(topic, src, 4, ["offset", "partition"])
    else:
        # chunks of a few days in time order, then one chunk of readings from all over the month
        decoded_day = F.substring(F.get_json_object(F.col("value").cast("string"), "$.timestamp"), 1, 10).try_cast("date")
        chunk = F.floor(F.datediff(decoded_day, F.lit("2024-03-01")) / 4)
        late = F.pmod(F.xxhash64("offset", "partition"), F.lit(7)) == 0
        topic.withColumn("__g", F.when(late | chunk.isNull(), F.lit(99)).otherwise(chunk)).repartition(
            "__g"
        ).sortWithinPartitions("__g").drop("__g").write.parquet(src)
    cur = sensor_reports.humidity_changes_stream(spark, _stream(spark, src, topic.schema), scratch + "/s", scratch + "/ck")
    assert_same_rows(cur.collect(), sensors.humidity_changes(topic).collect(), digits=12)


@pytest.mark.parametrize("job,batch", [("cpu_usage_stream", "cpu_usage_range"), ("memory_usage_stream", "memory_usage_range")])
def test_metric_streams(spark, sf_dir, scratch, job, batch):
    s = read_table(spark, sf_dir, "container_samples")
    # time-ordered chunks plus one chunk of scattered samples that arrives last
    day = F.floor(F.datediff(F.to_date("ts"), F.lit("2024-03-04")) / 2)
    late = F.pmod(F.xxhash64("ts", "id"), F.lit(10)) == 0
    s.withColumn("__g", F.when(late, F.lit(9)).otherwise(day)).repartition("__g").drop("__g").write.parquet(scratch + "/src")
    stream = _stream(spark, scratch + "/src", s.schema)
    cur = getattr(metric_reports, job)(spark, stream, scratch + "/state", scratch + "/ck")
    assert_same_rows(cur.collect(), getattr(metrics, batch)(s).collect(), digits=6)


def test_sample_landing_exactly_once(spark, sf_dir, scratch):
    s = read_table(spark, sf_dir, "container_samples")
    _split(s, scratch + "/src", 3, ["ts", "id"])
    for _ in range(2):
        out = metric_reports.metric_samples_landing(spark, _stream(spark, scratch + "/src", s.schema), scratch + "/t", scratch + "/ck")
    assert_same_rows(out.select(*s.columns, "day").collect(), s.withColumn("day", F.to_date("ts")).collect())


def test_publish_keeps_every_message_at_its_own_offset(spark, scratch):
    n = 600_000
    msgs = spark.range(n).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        F.concat(F.lpad(F.col("id").cast("string"), 7, "0"), F.repeat(F.lit("x"), 200)).alias("value"),
    )
    for _ in range(2):
        publish(spark, scratch + "/log", "t", msgs)
    log = read_log(spark, scratch + "/log", "t")
    assert log.count() == 2 * n
    assert log.select("partition", "offset").distinct().count() == 2 * n
    assert log.groupBy("key", "value").count().where("count != 2").isEmpty()
    assert log.select("partition").distinct().count() == 2
    assert stream_log(spark, scratch + "/log", "t").isStreaming


def test_landing_keeps_line_breaks_and_offsets(spark, topic, scratch, monkeypatch):
    monkeypatch.setattr(landing, "BLOCK_OFFSETS", 3)
    # Made-up messages with line breaks between and after the JSON tokens.
    values = ['{"timestamp":\n"2024-03-01 00:00:00"}', '{"air_salon": 1}\r', '{\r\n"air_salon":\r2}', '\n{}', '{"a": "\x1e"}', '{"a": 1}']
    rows = [("sensores", 0, i * 2, None, 0, None, bytearray(v.encode())) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, topic.select("topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value").schema)
    records.write.parquet(scratch + "/src")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        out = landing.sensor_topic_landing(spark, _stream(spark, scratch + "/src", records.schema), scratch + "/land", scratch + "/ck")
        got = {r.offset: r.line for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert got == {i * 2: v for i, v in enumerate(values) if i != 4}
    table = sensor_table_register(spark, scratch + "/land", scratch + "/weather.db")
    assert {r.offset: r.air_salon for r in table.collect()} == {0: None, 2: 1.0, 4: 2.0, 6: None, 10: None}
    quarantined = spark.read.parquet(scratch + "/land/quarantine").select("offset", "value").collect()
    assert [(row.offset, bytes(row.value)) for row in quarantined] == [(8, b'{"a": "\x1e"}')]


def test_unreadable_state_fails_the_job(spark, scratch):
    from sensorium.storage import read_if_stored

    assert read_if_stored(spark, scratch + "/none") is None
    (pathlib.Path(scratch) / "bad").mkdir()
    (pathlib.Path(scratch) / "bad" / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_stored(spark, scratch + "/bad")


def test_sensor_flow_end_to_end(spark, sf_dir, scratch):
    from sensorium.plans import csv_exports

    lines = read_table(spark, sf_dir, "sensor_csv_lines")
    result = sensor_flow(spark, lines, scratch + "/w")
    rows = {(r.path, r.line_no): r for r in result.rows.collect()}
    published = csv_exports.sensor_csv_publish(lines).collect()
    assert set(rows) == {(m.path, m.line_no) for m in published}
    # the table rows decode exactly as the published messages do
    as_topic = spark.createDataFrame(
        [("sensores", 0, i, None, 0, None, bytearray(m.value.encode())) for i, m in enumerate(published)],
        "topic string, partition int, offset bigint, timestamp timestamp_ntz, timestamp_type int, key binary, value binary",
    )
    decoded = {i: r for i, r in ((r.offset, r) for r in sensors.sensor_readings(as_topic).collect())}
    for i, m in enumerate(published):
        got, want = rows[(m.path, m.line_no)], decoded[i]
        assert got.timestamp == want.timestamp
        assert all(got[f] == want[f] for f in sensors.sj.MEASURE_FIELDS)
    reports = pipeline.report_rows(result)
    counts = {r.report: r["count"] for r in reports.groupBy("report").count().collect()}
    assert counts["worst_air_quality"] == len(published)
    assert counts["daily_temperatures"] == result.reports["daily_temperatures"].count() >= 1


def test_an_existing_table_keeps_its_rows(spark, data_root):
    spark.sql("CREATE DATABASE IF NOT EXISTS weather")
    spark.sql("DROP TABLE IF EXISTS weather.sensor_data")
    spark.sql("CREATE TABLE weather.sensor_data USING parquet AS SELECT '2024-01-01' AS timestamp, 'mine' AS note")
    for job in (jobs.sensor_table_register, jobs.sensor_flow, jobs.sensor_flow_reports, jobs.sensor_reports_existing_table):
        assert job(spark, f"{data_root}/sf0.001").count() > 0
    assert [tuple(row) for row in spark.table("weather.sensor_data").collect()] == [("2024-01-01", "mine")]


def test_exports_join_the_readings_of_an_existing_table(spark, sf_dir):
    report = jobs.sensor_reports_existing_table(spark, sf_dir).where("report = 'worst_air_quality'").collect()
    old = sensors.sensor_readings(read_table(spark, sf_dir, "topic_records")).select("partition", "offset").collect()
    new = jobs.sensor_csv_publish(spark, sf_dir).select("path", "line_no").collect()
    assert_same_rows([(r.partition, r.offset) for r in report if r.path is None], old)
    assert_same_rows([(r.path, r.line_no) for r in report if r.path is not None], new)


def test_a_late_reading_changes_only_its_neighbourhood(spark):
    sizes = [(10, 9, False), (11, 2, False), (12, 3, True), (13, 1, False), (14, 2, False), (15, 6, False), (16, 9, False)]
    slices = spark.createDataFrame(sizes, "slice long, n long, touched boolean")
    found = {row.slice: row.affected for row in sensor_reports.neighbourhoods(slices, 4).collect()}
    # The next four readings lie in slices 13 to 15; slices 10 and 11 hold the four before the new one.
    assert found == {10: False, 11: False, 12: True, 13: True, 14: True, 15: True}


def test_a_late_sample_recomputes_only_its_hours(spark, scratch):
    start = dt.datetime(2024, 3, 4)
    grid = Grid.of(start, start + dt.timedelta(hours=8))
    rows = [row for name in "ab" for row in samples(metrics.MEMORY_GAUGE, name, [(60 * i, i) for i in range(400)], start, name)]
    late = samples(metrics.MEMORY_GAUGE, "a", [(3 * 3600 - 30, 7.0)], start, "late")
    assert sorted(map(tuple, metric_reports.touched_hours(spark.createDataFrame(late, SAMPLE_SCHEMA), grid).collect())) == [
        ("a", (start - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1) + hour) for hour in (2, 3)
    ]
    for part in (rows, late):
        spark.createDataFrame(part, SAMPLE_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/src")
        stream = _stream(spark, scratch + "/src", spark.createDataFrame([], SAMPLE_SCHEMA).schema)
        now = metric_reports.memory_usage_stream(spark, stream, scratch + "/s", scratch + "/ck", start, start + dt.timedelta(hours=8))
    want = metrics.memory_usage(spark.createDataFrame(rows + late, SAMPLE_SCHEMA), grid)
    assert_same_rows(now.collect(), want.select(*now.columns).collect())
    assert spark.read.parquet(scratch + "/s/results").where("batch = 1").select("name", "hour").distinct().count() == 2
