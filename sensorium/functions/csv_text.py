"""Splitting comma-separated lines whose fields may be wrapped in double quotes.

A comma separates fields only outside double quotes; quote state toggles at each
``"`` from the start of the line (an unclosed quote runs to the end of the line).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted runs: from a quote to the next quote or the end of the text.
_QUOTED_RUN = r'"[^"]*(?:"|\z)'
# Stands for a separating comma while a line is split; Unicode reserves it for such internal use.
_SEPARATOR = "\uffff"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files keep it on every line)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def field_count(text: Column) -> Column:
    """Number of fields, counting only commas outside quotes; linear in the line length."""
    outside = F.regexp_replace(text, _QUOTED_RUN, "")
    return (F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1).cast("int")


def split_fields(text: Column) -> Column:
    """Fields of a line, split on commas outside quotes, with the quote characters removed; linear in the line length."""
    # Between quotes, every other run lies outside them, the first one included.
    runs = F.transform(
        F.split(text, '"', -1),
        lambda run, i: F.when(i % 2 == 0, F.replace(run, F.lit(","), F.lit(_SEPARATOR))).otherwise(run),
    )
    return F.split(F.array_join(runs, ""), _SEPARATOR, -1)
