"""Byte-level checks on file contents that work whether or not the bytes are UTF-8.

Bytes are viewed as a string without decoding; ``make_valid_utf8`` swaps each
malformed sequence for U+FFFD and keeps every ASCII byte, so counting newlines or
trimming ASCII whitespace gives the same answer as on the raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bytes that Python's bytes.strip() removes: space, \t, \n, \r, \x0b, \x0c.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def raw_string(content: Column) -> Column:
    return content.cast("string")


def is_valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(raw_string(content))


def count_substring(text: Column, sub: str) -> Column:
    """Occurrences of ``sub`` in ``text`` (byte-wise, non-overlapping)."""
    removed = F.octet_length(F.replace(text, F.lit(sub), F.lit("")))
    return ((F.octet_length(text) - removed) / F.lit(len(sub.encode()))).cast("long")


def stripped_line_count(content: Column) -> Column:
    """Lines after stripping outer ASCII whitespace: pieces separated by ``\\n``.

    Empty or all-whitespace content counts 1; a lone ``\\r`` does not end a line.
    """
    stripped = F.btrim(F.make_valid_utf8(raw_string(content)), F.lit(ASCII_WHITESPACE))
    return count_substring(stripped, "\n") + F.lit(1)


def line_ending_style(content: Column) -> Column:
    """'none', 'lf', 'cr', 'crlf' (every \\r and \\n paired) or 'mixed'."""
    s = F.make_valid_utf8(raw_string(content))
    cr, lf, crlf = count_substring(s, "\r"), count_substring(s, "\n"), count_substring(s, "\r\n")
    return (
        F.when((cr == 0) & (lf == 0), F.lit("none"))
        .when(cr == 0, F.lit("lf"))
        .when(lf == 0, F.lit("cr"))
        .when((crlf == cr) & (crlf == lf), F.lit("crlf"))
        .otherwise(F.lit("mixed"))
    )


def ends_with_newline(content: Column) -> Column:
    """True when the last byte is ``\\n`` or ``\\r``."""
    last = F.substring(content, -1, 1)
    return F.coalesce(last.isin(bytearray(b"\n"), bytearray(b"\r")), F.lit(False)) & (F.octet_length(content) > 0)
