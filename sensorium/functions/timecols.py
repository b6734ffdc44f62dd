"""Time arithmetic on ``TIMESTAMP_NTZ`` columns that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


def ntz_literal(value: str | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def to_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00, reading the wall-clock time as written.

    Goes through a day-time interval: ``timestampdiff`` would convert through the
    session time zone and shift times that fall in a daylight-saving gap.
    """
    interval = (ts - F.expr(EPOCH)).cast("interval second")
    return (interval.cast("decimal(24,6)") * F.lit(MICROS_PER_SECOND)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, independent of the session time zone."""
    return to_micros(end) - to_micros(start)


def from_micros(micros: Column) -> Column:
    """Inverse of :func:`to_micros`; the result is ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH))


def parse_micros(value: str | dt.datetime) -> int:
    """Microseconds since the epoch for a naive timestamp given as text or datetime."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value))
    delta = value - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def duration_micros(value: int | float | dt.timedelta) -> int:
    """A duration in microseconds; plain numbers are seconds."""
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds
    return int(round(float(value) * MICROS_PER_SECOND))


HOUR_MICROS = 3_600 * MICROS_PER_SECOND


def truncate(ts: Column, unit_micros: int = HOUR_MICROS) -> Column:
    """Round a ``TIMESTAMP_NTZ`` down to a multiple of ``unit_micros`` (default: the hour).

    ``date_trunc`` would return a zone-dependent ``TIMESTAMP``; this stays ``TIMESTAMP_NTZ``.
    """
    return from_micros(F.floor(to_micros(ts) / F.lit(unit_micros)).cast("long") * F.lit(unit_micros))
