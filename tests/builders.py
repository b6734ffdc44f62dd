"""Small hand-built inputs for golden cases."""

from __future__ import annotations

import datetime as dt
import json

from sensorium.functions.sensor_json import MEASURE_FIELDS, ROOMS

TOPIC_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp_ntz, timestamp_type int, key binary, value binary"
)
SAMPLE_SCHEMA = (
    "metric string, name string, id string, image string, instance string, job string, cpu string, "
    "ts timestamp_ntz, value double"
)


def reading(ts: str | None, **overrides) -> dict:
    """A reading with temperature 20, humidity 50 and air 400 in every room unless overridden."""
    values = {}
    for room in ROOMS:
        values[f"temperature_{room}"] = "20"
        values[f"humidity_{room}"] = "50"
        values[f"air_{room}"] = "400"
    for k, v in overrides.items():
        values[k] = None if v is None else str(v)
    return {"timestamp": ts, **{m: values[m] for m in MEASURE_FIELDS}}


def topic_rows(readings: list[dict], key: bytes | None = None, start: dt.datetime | None = None) -> list[tuple]:
    """Records of topic 'sensores' in partition 0, offsets 0, 1, ..."""
    t0 = start or dt.datetime(2024, 3, 1)
    return [
        ("sensores", 0, i, t0 + dt.timedelta(minutes=i), 0, key, json.dumps(r).encode())
        for i, r in enumerate(readings)
    ]


def samples(metric: str, name: str, points: list[tuple[float, float]], base: dt.datetime, series_id: str = "c1"):
    """Sample rows at ``base + seconds`` for one series."""
    return [
        (metric, name, series_id, "img", "host:8080", "cadvisor", "total", base + dt.timedelta(seconds=s), float(v))
        for s, v in points
    ]
