"""Typing of text fields, in a safe flavour (unreadable gives NULL) and a strict
flavour (unreadable stops the run with an error naming the field).

Spark's own casts are more lenient than the source rules (they accept embedded control
characters, '2025' as a date, and so on), so every cast is guarded by a pattern first.
The results do not depend on the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import HEX_PATTERN, INT_PATTERN, col_, trim

DECIMAL_TYPE = "decimal(38,9)"
# Optional sign, digits with an optional point and fraction (or a leading point),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Year-month-day with one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# YYYY-MM-DD-HH.MM.SS with an optional fraction of 1 to 9 digits.
TEXT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}(\.[0-9]{1,9})?\z"


def ntz_literal(ts) -> Column:
    """A timestamp_ntz literal of a naive ``datetime``, independent of any time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def safe_int(c: str | Column, trimmed: bool = True) -> Column:
    """Text to bigint: decimal digits or 0x-hex with an optional sign; else NULL."""
    t = trim(c) if trimmed else col_(c)
    sign = F.when(F.substring(t, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hex_digits = F.regexp_replace(t, r"^[+-]?0[xX]0*(?=[0-9a-fA-F])", "")
    hex_value = (F.conv(hex_digits, 16, 10).try_cast("decimal(21,0)") * sign).try_cast("bigint")
    return (
        F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))
        .when(t.rlike(HEX_PATTERN) & (F.length(hex_digits) <= 16), hex_value)
    )


def safe_decimal(c: str | Column, trimmed: bool = True) -> Column:
    """Text to decimal(38,9), rounded half away from zero; NULL when unreadable."""
    t = trim(c) if trimmed else col_(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(DECIMAL_TYPE))


def _fail_when(raw: Column, parsed: Column, field: str | Column, what: str) -> Column:
    name = F.lit(field) if isinstance(field, str) else field
    message = F.concat(F.lit(f"unreadable {what} in field "), name, F.lit(": '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def strict_decimal(c: str | Column, field: str | Column, trimmed: bool = False) -> Column:
    """As ``safe_decimal``, but a non-NULL unreadable value fails the run."""
    raw = col_(c)
    return _fail_when(raw, safe_decimal(raw, trimmed=trimmed), field, "decimal")


def safe_date(c: str | Column) -> Column:
    """Trimmed ``Y-M-D`` text (one- or two-digit month and day) to a real calendar
    date; NULL when malformed."""
    t = trim(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def strict_date(c: str | Column, field: str) -> Column:
    """As ``safe_date``, but a non-NULL value that does not parse (even '') fails."""
    raw = col_(c)
    return _fail_when(raw, safe_date(raw), field, "date")


def text_timestamp(c: str | Column) -> Column:
    """Trimmed ``YYYY-MM-DD-HH.MM.SS[.fraction]`` to timestamp_ntz; fractions beyond
    microseconds are cut.  NULL when malformed."""
    t = trim(c)
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), F.rpad(F.substring(t, 21, 6), 6, "0"))
    value = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
        F.substring(t, 12, 2).try_cast("int"),
        F.substring(t, 15, 2).try_cast("int"),
        seconds.try_cast("decimal(8,6)"),
    )
    return F.when(t.rlike(TEXT_TIMESTAMP_PATTERN), value)


def strict_text_timestamp(c: str | Column, field: str) -> Column:
    raw = col_(c)
    return _fail_when(raw, text_timestamp(raw), field, "timestamp")
