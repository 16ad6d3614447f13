"""String cleaning of dirty source codes.

Source systems pad values with white space, sometimes embed NUL characters, and send
empty or all-blank strings.  Each cleaner below encodes one rule for these cases; they
differ on purpose, because different columns were cleaned differently upstream and the
join keys on both sides must be cleaned the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``trim``: the characters Python's str.strip() removes.
# NUL is deliberately not white space.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NUL = "\x00"

# A decimal integer: optional sign, then digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A hexadecimal integer: optional sign, then 0x and hex digits.
HEX_PATTERN = r"^[+-]?0[xX][0-9a-fA-F]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim(c: str | Column) -> Column:
    """Strip outer white space; an empty string stays empty, NULs stay."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def strip_nul(c: str | Column) -> Column:
    return F.replace(col_(c), F.lit(NUL), F.lit(""))


def clean_key(c: str | Column) -> Column:
    """Part-key cleaning: trim, then remove every NUL, then empty becomes NULL.

    ``'A \\0'`` gives ``'A '``: the NUL shielded the space from the trim.
    """
    return F.nullif(strip_nul(trim(c)), F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """Message-side code cleaning: NULL when the value without NULs is empty,
    otherwise the trimmed value with its NULs kept (so all-blank gives ``''``)."""
    c = col_(c)
    return F.when(strip_nul(c) == F.lit(""), F.lit(None).cast("string")).otherwise(trim(c))


def is_int64_text(t: Column) -> Column:
    """True when ``t`` is a decimal integer that fits in 64 bits."""
    return t.rlike(INT_PATTERN) & t.try_cast("bigint").isNotNull()


def pad_code(c: str | Column, width: int = 4) -> Column:
    """Zero-pad a trimmed integer code shorter than ``width``; otherwise just trim."""
    t = trim(c)
    return F.when(is_int64_text(t) & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(t)


def canonical_id(c: str | Column, width: int = 10) -> Column:
    """Trimmed text read as a 64-bit integer, written without leading zeros, then
    left-padded with '0' to ``width`` (or cut to its first ``width`` characters).
    Non-integers give NULL."""
    t = trim(c)
    as_int = F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))
    return F.lpad(as_int.cast("string"), width, "0")


def department_key(c: str | Column, width: int = 4) -> Column:
    """Message-side department key: zero-padding for short integers, otherwise the
    blank-to-NULL cleaning that keeps NULs."""
    t = trim(c)
    return F.when(is_int64_text(t) & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(
        blank_to_null(c)
    )


def compose_part_number(prefix: str | Column, base: str | Column, suffix: str | Column, sep: str = "-") -> Column:
    """``prefix-base-suffix`` with NULL written as empty; never NULL."""
    return F.concat(
        F.coalesce(col_(prefix), F.lit("")), F.lit(sep),
        F.coalesce(col_(base), F.lit("")), F.lit(sep),
        F.coalesce(col_(suffix), F.lit("")),
    )


def key_text(*cols: str | Column, sep: str = "|") -> Column:
    """Join key values with ``sep``, NULL written as empty (a readable key label)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(col_(c), F.lit("")))
    return F.concat(*parts)


def null_sentinel(c: str | Column, sentinel: str = "NULL") -> Column:
    """Hashable null-safe join key: NULL becomes the text ``sentinel``."""
    return F.coalesce(col_(c), F.lit(sentinel))
