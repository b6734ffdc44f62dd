"""Reports over home sensor readings published on the ``sensores`` topic.

Every job starts from :func:`sensorium.sources.topic.sensor_readings`: one row per
distinct message position whose value is a UTF-8 JSON object, decoded into a
reading time and twelve 32-bit measures. Re-published copies at other offsets are
separate readings, as the message log has them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions import sensor_json as sj
from sensorium.functions.timecols import duration_micros, micros_between, to_micros, truncate
from sensorium.operators.ordered_lag import SLICE, in_even_slices, lag_in_order
from sensorium.sources.topic import decode_sensor_messages, distinct_positions, sensor_readings, topic_records

ROOMS = sj.ROOMS
TEMPERATURES = tuple(f"temperature_{r}" for r in sj.ROOMS)
HUMIDITIES = tuple(f"humidity_{r}" for r in sj.ROOMS)
AIRS = tuple(f"air_{r}" for r in sj.ROOMS)
LONG_MAX = 9_223_372_036_854_775_807
HUMIDITY_THRESHOLD = 0.1
DEFAULT_BUCKET = dt.timedelta(hours=1)


def _date(col: str = "timestamp") -> Column:
    return F.to_date(F.col(col))


def _as_double(c: str) -> Column:
    return F.col(c).cast("double")


def worst_air(nulls_propagate: bool = True) -> Column:
    """Largest air value over the four rooms; NULL if any room is NULL unless told otherwise."""
    cols = [F.col(f"air_{r}") for r in ROOMS]
    best = F.greatest(*cols)
    if not nulls_propagate:
        return best
    return F.when(reduce(lambda a, b: a & b, [c.isNotNull() for c in cols]), best)


def reading_order() -> list[Column]:
    """Total order of readings: time (unknown times last), then log position."""
    return [F.col("timestamp").asc_nulls_last(), F.col("partition").asc(), F.col("offset").asc()]


def time_bucket(width: dt.timedelta | float = DEFAULT_BUCKET, col: str = "timestamp") -> Column:
    """Order-preserving bucket of the reading time; unknown times go to the last bucket."""
    w = duration_micros(width)
    return F.coalesce(F.floor(to_micros(F.col(col)) / F.lit(w)).cast("long"), F.lit(LONG_MAX))


# --------------------------------------------------------------------------------------
# decoding


def sensor_json_decode(records: DataFrame) -> DataFrame:
    """Every sensor message decoded, with ``valid`` telling whether it was a JSON object."""
    return decode_sensor_messages(records)


# --------------------------------------------------------------------------------------
# daily and hourly aggregates


def daily_temperatures(records: DataFrame) -> DataFrame:
    """Mean temperature of each room per calendar day, all homes pooled, by date."""
    return temperatures_by_day(sensor_readings(records, measures=TEMPERATURES))


def temperatures_by_day(r: DataFrame) -> DataFrame:
    """:func:`daily_temperatures` over already decoded readings."""
    return (
        r.groupBy(_date().alias("record_date"))
        .agg(*[F.avg(_as_double(f"temperature_{room}")).alias(f"avg_temp_{room}") for room in ROOMS])
        .orderBy(F.col("record_date").asc_nulls_last())
    )


def daily_temperatures_by_home(records: DataFrame) -> DataFrame:
    """Mean temperature of each room per home and calendar day."""
    r = sensor_readings(records, measures=TEMPERATURES)
    return r.groupBy("home", _date().alias("record_date")).agg(
        *[F.avg(_as_double(f"temperature_{room}")).alias(f"avg_temp_{room}") for room in ROOMS]
    )


def sensor_daily_room_stats(records: DataFrame) -> DataFrame:
    """Daily min, mean and max of each measure per room, one row per (date, room)."""
    r = sensor_readings(records)
    per_day = r.groupBy(_date().alias("record_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[
            fn(_as_double(f"{m}_{room}")).alias(f"{name}_{m}_{room}")
            for room in ROOMS
            for m in sj.MEASURES
            for name, fn in (("min", F.min), ("avg", F.avg), ("max", F.max))
        ],
    )
    # One aggregation pass, then turn the room columns into rows.
    rooms = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(room).alias("room"),
                    *[
                        F.col(f"{name}_{m}_{room}").alias(f"{name}_{m}")
                        for m in sj.MEASURES
                        for name in ("min", "avg", "max")
                    ],
                )
                for room in ROOMS
            ]
        )
    )
    return per_day.select("record_date", "readings", rooms.alias("s")).select(
        "record_date",
        "s.room",
        "readings",
        *[f"s.{name}_{m}" for m in sj.MEASURES for name in ("min", "avg", "max")],
    )


def sensor_hourly_averages(records: DataFrame) -> DataFrame:
    """Hourly mean of every measure per home, for readings with a known time."""
    r = sensor_readings(records).where(F.col("timestamp").isNotNull())
    return r.groupBy("home", truncate(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(_as_double(m)).alias(f"avg_{m}") for m in sj.MEASURE_FIELDS],
    )


# --------------------------------------------------------------------------------------
# worst air


def worst_air_quality(records: DataFrame) -> DataFrame:
    """Every reading with its worst air value over the rooms, worst first (unknown last)."""
    return worst_air_ranking(sensor_readings(records, measures=AIRS))


def worst_air_ranking(r: DataFrame) -> DataFrame:
    """:func:`worst_air_quality` over already decoded readings."""
    return r.select(
        "partition",
        "offset",
        "timestamp",
        *[f"air_{room}" for room in ROOMS],
        worst_air().alias("max_air_quality"),
    ).orderBy(F.col("max_air_quality").desc_nulls_last(), *reading_order())


def worst_air_top_k(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` readings with the worst air value, ranked from 1.

    Planned as a per-partition top-k followed by one small merge, never a full sort.
    """
    r = sensor_readings(records, measures=AIRS)
    ranked_order = [F.col("max_air_quality").desc(), *reading_order()]
    top = (
        r.select("partition", "offset", "timestamp", worst_air().alias("max_air_quality"))
        .where(F.col("max_air_quality").isNotNull())
        .orderBy(*ranked_order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*ranked_order)).cast("int").alias("rank"),
        "partition",
        "offset",
        "timestamp",
        "max_air_quality",
    )


def daily_worst_air(records: DataFrame) -> DataFrame:
    """Per day, the worst air value, how many readings reached it and the first time it did."""
    r = (
        sensor_readings(records, measures=AIRS)
        .select("timestamp", worst_air().alias("w"))
        .where(F.col("timestamp").isNotNull() & F.col("w").isNotNull())
    )
    # Fold to one row per (day, value) first, then keep the largest value of each day.
    per_value = r.groupBy(_date().alias("record_date"), "w").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_at")
    )
    best = F.max_by(F.struct("w", "n", "first_at"), F.col("w")).alias("b")
    return per_value.groupBy("record_date").agg(best).select(
        "record_date",
        F.col("b.w").alias("worst_air"),
        F.col("b.n").alias("readings_at_worst"),
        F.col("b.first_at").alias("first_at"),
    )


# --------------------------------------------------------------------------------------
# humidity jumps


def _humidity_changes(records: DataFrame, by_home: bool) -> DataFrame:
    return humidity_jumps(sensor_readings(records, measures=HUMIDITIES), by_home)


def humidity_jumps(readings: DataFrame, by_home: bool = False) -> DataFrame:
    """Humidity jumps over already decoded readings (``home`` is optional when pooled)."""
    if "home" not in readings.columns:
        readings = readings.withColumn("home", F.lit(None).cast("string"))
    r = readings.select(
        "home", "partition", "offset", "timestamp", *[f"humidity_{room}" for room in ROOMS]
    )
    lagged = lag_in_order(
        in_even_slices(r, [*([F.col("home")] if by_home else []), *reading_order()]),
        value_cols=[f"humidity_{room}" for room in ROOMS],
        order=reading_order(),
        bucket=F.col(SLICE),
        offset=4,
        group_cols=["home"] if by_home else [],
    )
    changes = lagged.select(
        "home",
        "partition",
        "offset",
        "timestamp",
        *[
            (F.lit(1.0) - F.try_divide(_as_double(f"humidity_{room}"), _as_double(f"prev_humidity_{room}"))).alias(
                f"change_{room}"
            )
            for room in ROOMS
        ],
    )
    jumped = reduce(or_, [F.abs(F.col(f"change_{room}")) > F.lit(HUMIDITY_THRESHOLD) for room in ROOMS])
    return changes.where(jumped)


def humidity_changes(records: DataFrame) -> DataFrame:
    """Readings where some room's humidity moved over 10% against the reading 4 places earlier.

    All homes are pooled into one time order.
    """
    return _humidity_changes(records, False).drop("home")


def humidity_changes_by_home(records: DataFrame) -> DataFrame:
    """As :func:`humidity_changes`, with the order and the look-back inside each home."""
    return _humidity_changes(records, True)


def humidity_change_daily_counts(records: DataFrame) -> DataFrame:
    """Per day, how many readings show a humidity jump, overall and per room."""
    ch = _humidity_changes(records, False)
    return ch.groupBy(_date().alias("record_date")).agg(
        F.count(F.lit(1)).alias("flagged"),
        *[
            F.count(F.when(F.abs(F.col(f"change_{room}")) > F.lit(HUMIDITY_THRESHOLD), 1)).alias(f"flagged_{room}")
            for room in ROOMS
        ],
    )


# --------------------------------------------------------------------------------------
# data quality


def sensor_null_profile(records: DataFrame) -> DataFrame:
    """Per reading field, how many readings have it NULL and how many have it zero."""
    r = sensor_readings(records)
    fields = sj.READING_FIELDS
    counts = r.agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count(F.when(F.col(f).isNull(), 1)).alias(f"n_{f}") for f in fields],
        *[F.count(F.when(F.col(f) == 0, 1)).alias(f"z_{f}") for f in sj.MEASURE_FIELDS],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"n_{f}").alias("nulls"),
                    (F.lit(None).cast("long") if f == "timestamp" else F.col(f"z_{f}")).alias("zeros"),
                )
                for f in fields
            ]
        )
    )
    return counts.select("readings", rows.alias("s")).select("s.field", "readings", "s.nulls", "s.zeros")


def sensor_late_messages(records: DataFrame, max_delay: dt.timedelta | float = dt.timedelta(hours=1)) -> DataFrame:
    """Readings published more than ``max_delay`` after they were taken."""
    r = sensor_readings(records, measures=()).where(F.col("timestamp").isNotNull())
    delay = micros_between(F.col("timestamp"), F.col("published_at"))
    return r.select(
        "partition",
        "offset",
        "home",
        "timestamp",
        "published_at",
        (delay / F.lit(1_000_000.0)).alias("delay_seconds"),
    ).where(delay > F.lit(duration_micros(max_delay)))


def sensor_reading_gaps(
    records: DataFrame,
    max_gap: dt.timedelta | float = dt.timedelta(minutes=10),
    cadence: dt.timedelta | float = dt.timedelta(minutes=10),
    bucket: dt.timedelta | float = dt.timedelta(days=1),
) -> DataFrame:
    """Gaps longer than ``max_gap`` between a home's consecutive reading times.

    ``missing`` counts the absent readings at the home's ``cadence``. The look-back
    to the previous time runs per home and day slice, so one very busy home does
    not end up in a single task.
    """
    times = (
        sensor_readings(records, measures=())
        .where(F.col("timestamp").isNotNull())
        .select("home", "timestamp")
        .dropDuplicates(["home", "timestamp"])
    )
    lagged = lag_in_order(
        times,
        value_cols=["timestamp"],
        order=[F.col("timestamp").asc()],
        bucket=time_bucket(bucket),
        offset=1,
        group_cols=["home"],
    )
    gap = micros_between(F.col("prev_timestamp"), F.col("timestamp"))
    return lagged.where(gap > F.lit(duration_micros(max_gap))).select(
        "home",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (F.floor(gap / F.lit(duration_micros(cadence))) - 1).cast("long").alias("missing"),
    )


QUARANTINE_REASONS = ("not_utf8", "not_json_object", "missing_field", "unknown_field", "bad_timestamp")


def quarantine_reason(value: Column) -> Column:
    """The first reason a message value cannot serve as a reading, or NULL."""
    text = sj.utf8_text(value)
    keys = F.json_object_keys(text)
    expected = F.array(*[F.lit(f) for f in sj.READING_FIELDS])
    ts_text = sj.reading_fields_as_text(text).getField("timestamp")
    return (
        F.when(value.isNotNull() & ~sj.is_utf8(value), F.lit("not_utf8"))
        .when(~sj.is_json_object(text), F.lit("not_json_object"))
        .when(F.size(F.array_except(expected, keys)) > 0, F.lit("missing_field"))
        .when(F.size(F.array_except(keys, expected)) > 0, F.lit("unknown_field"))
        .when(~F.coalesce(ts_text.rlike(sj.TIMESTAMP_PATTERN), F.lit(False)), F.lit("bad_timestamp"))
    )


def quarantined_messages(records: DataFrame) -> DataFrame:
    """Sensor messages that cannot serve as readings, with reason and unchanged bytes."""
    t = topic_records(records, "sensores").select(
        "partition", "offset", "timestamp", "key", "value", quarantine_reason(F.col("value")).alias("reason")
    )
    return distinct_positions(t.where(F.col("reason").isNotNull()))


def sensor_message_quarantine(records: DataFrame) -> DataFrame:
    """One row per unusable sensor message with the first reason found."""
    return quarantined_messages(records).select("partition", "offset", "reason")


def write_quarantine(records: DataFrame, path: str) -> None:
    """Append the unusable messages, bytes unchanged, to a Parquet quarantine table."""
    quarantined_messages(records).write.mode("append").parquet(path)


# --------------------------------------------------------------------------------------
# latest reading per (home, time)


def latest_readings(readings: DataFrame) -> DataFrame:
    """For each (home, reading time), the reading published last (ties: higher position).

    ``max`` over a struct whose leading fields are the ordering makes this a partial
    aggregation: merging batches in any order or twice gives the same rows.
    """
    win = F.max(
        F.struct(
            "published_at", "partition", "offset", *[F.col(m) for m in sj.MEASURE_FIELDS]
        )
    ).alias("w")
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy("home", "timestamp")
        .agg(win)
        .select("home", "timestamp", "w.partition", "w.offset", *[f"w.{m}" for m in sj.MEASURE_FIELDS])
    )


def bad_air_episodes(
    readings: DataFrame, limit: float = 1000.0, max_gap: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Periods in which a home's air stayed above ``limit``, with their length and worst value.

    ``readings`` holds one reading per home and time. Neighbouring readings belong to one episode if
    both are bad and at most ``max_gap`` apart. Readings with an unknown air value are left out.
    """
    known = readings.select("home", "timestamp", worst_air().alias("air")).where(F.col("air").isNotNull())
    # A home with very many readings, or all readings without one, spread over several slices.
    sliced = in_even_slices(known, [F.col("home"), F.col("timestamp")])
    lagged = lag_in_order(sliced, ["air", "timestamp"], [F.col("timestamp").asc()], F.col(SLICE), 1, ["home"])
    # The first reading of a home has itself as the one before.
    waited = F.col("timestamp") - F.col("prev_timestamp")
    goes_on = (F.col("prev_air") > limit) & (waited > F.lit(dt.timedelta(0))) & (waited <= F.lit(max_gap))
    begun = lagged.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    # Episodes are numbered inside each slice, above those that begin in the slices before it.
    begin_in_slice = begun.groupBy("home", SLICE).agg(F.sum("begins").alias("n"))
    before = begin_in_slice.select(
        F.col("home").alias("in_home"),
        F.col(SLICE).alias("in_slice"),
        (F.sum("n").over(Window.partitionBy("home").orderBy(SLICE)) - F.col("n")).alias("earlier"),
    )
    begun = begun.join(before, F.col("home").eqNullSafe(F.col("in_home")) & (F.col(SLICE) == F.col("in_slice")))
    number = F.col("earlier") + F.sum("begins").over(Window.partitionBy("home", SLICE).orderBy("timestamp"))
    episodes = begun.withColumn("episode", number).where(F.col("air") > limit)
    return episodes.groupBy("home", "episode").agg(
        F.min("timestamp").alias("start_at"),
        F.max("timestamp").alias("end_at"),
        F.count("*").alias("readings"),
        F.max("air").alias("peak_air"),
    ).drop("episode")
