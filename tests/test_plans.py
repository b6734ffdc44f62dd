"""Physical-plan checks: pushdown, pruning, exchange counts and no Python in the hot path."""

import pytest

from sensorium.plans import api, csv_exports, files, messages, metrics, sensors
from sensorium.sources.tables import read_table


def plan_text(df) -> str:
    """The plan as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def final_plan(df) -> str:
    """The adaptive plan as it ran (its final part only)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_cpu_usage_pushes_filters_and_folds_before_shuffles(spark, sf_dir):
    s = read_table(spark, sf_dir, "container_samples")
    df = metrics.cpu_usage_range(s)
    plan = plan_text(df)
    assert "EqualTo(metric,container_cpu_usage_seconds_total)" in plan
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan
    final = final_plan(df)
    # one scan, one exchange by series and chunk feeding the windows and the per-step
    # aggregation, one small exchange of partial sums by name
    assert final.count("FileScan parquet") == 1
    assert final.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in final
    assert "partial_sum" in final


def test_memory_usage_reads_only_needed_rows(spark, sf_dir):
    s = read_table(spark, sf_dir, "container_samples")
    df = metrics.memory_usage_range(s)
    assert "EqualTo(metric,container_memory_rss)" in plan_text(df)
    final = final_plan(df)
    assert final.count("FileScan parquet") == 1
    assert final.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in final


def test_global_lag_moves_only_edges_to_one_partition(spark, sf_dir):
    records = read_table(spark, sf_dir, "topic_records")
    plan = final_plan(sensors.humidity_changes(records))
    # the bucket exchange is computed once and reused by the edge branch
    assert "ReusedExchange" in plan
    single = plan.split("Exchange SinglePartition")
    assert len(single) == 2
    # the single-partition exchange sits above the edge filter, not the raw readings
    assert "__lag_pos" in single[1].split("\n")[1]


def test_topic_scan_prunes_columns(spark, sf_dir):
    records = read_table(spark, sf_dir, "topic_records")
    plan = plan_text(sensors.daily_temperatures(records))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan


def test_top_k_does_not_sort_everything(spark, sf_dir):
    records = read_table(spark, sf_dir, "topic_records")
    plan = plan_text(sensors.worst_air_top_k(records))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: sensors.sensor_json_decode(read_table(spark, d, "topic_records")),
        lambda spark, d: sensors.humidity_changes_by_home(read_table(spark, d, "topic_records")),
        lambda spark, d: metrics.counter_rate_series(read_table(spark, d, "container_samples")),
        lambda spark, d: messages.latest_message_per_key(read_table(spark, d, "topic_records")),
        lambda spark, d: csv_exports.sensor_csv_publish(read_table(spark, d, "sensor_csv_lines")),
        lambda spark, d: files.landed_file_inventory(read_table(spark, d, "landed_files")),
        lambda spark, d: api.resolve_requests(read_table(spark, d, "api_replies")),
    ],
)
def test_no_python_evaluation(spark, sf_dir, build):
    plan = plan_text(build(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
