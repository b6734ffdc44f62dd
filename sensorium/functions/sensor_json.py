"""Decoding of sensor readings published as JSON messages.

A reading is a JSON object with a ``timestamp`` and twelve measures. Publishers
write numbers either as JSON numbers or as JSON strings (``"21.37"``), so every
field is first read as text and converted afterwards; a plain typed ``from_json``
would turn quoted numbers into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rooms and measures of a reading, in the order publishers write them.
ROOMS = ("salon", "chambre", "bureau", "exterieur")
MEASURES = ("temperature", "humidity", "air")
MEASURE_FIELDS = tuple(f"{m}_{r}" for r in ROOMS for m in MEASURES)
READING_FIELDS = ("timestamp",) + MEASURE_FIELDS

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# The two accepted timestamp layouts: 'YYYY-MM-DD HH:MM:SS' and 'YYYY-MM-DDTHH:MM:SS'.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def utf8_text(raw: Column) -> Column:
    """Bytes viewed as text; pair with :func:`is_utf8` since nothing is validated here."""
    return raw.cast("string")


def is_utf8(raw: Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL input)."""
    return F.is_valid_utf8(raw.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one object in strict JSON (``{}`` included), with nothing after it.

    Strict JSON has no single quotes, no ``NaN`` and no raw control characters in strings. Spark's
    JSON functions stop at the end of the first value. Set between brackets and between braces,
    anything that follows the object breaks at least one of the two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    inside = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull() & inside, F.lit(False))


def reading_fields_as_text(text: Column, fields: tuple[str, ...] = READING_FIELDS) -> Column:
    """A struct of the reading fields, each as JSON text (numbers keep their digits).

    Listing only the fields a query needs keeps the parsed struct narrow.
    """
    return F.from_json(text, ", ".join(f"`{f}` STRING" for f in fields))


def measure_value(field_text: Column) -> Column:
    """A measure from its JSON text: a decimal number, rounded to the nearest 32-bit float.

    NULL, '' and anything that is not a decimal number give NULL.
    """
    return F.when(field_text.rlike(DECIMAL_PATTERN), field_text.try_cast("float"))


def reading_timestamp(field_text: Column) -> Column:
    """The reading time, for the two accepted layouts only; anything else gives NULL."""
    return F.when(
        field_text.rlike(TIMESTAMP_PATTERN),
        F.regexp_replace(field_text, "T", " ").try_cast("timestamp_ntz"),
    )
