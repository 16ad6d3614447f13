"""Exact decimal arithmetic for money.

Spark types ``decimal(38,9) * decimal(38,9)`` as ``decimal(38,6)`` and silently drops
digits.  These helpers cut the operands into pieces whose products fit, so every result is
exact before it is rounded, half away from zero, to nine places.  They work over the whole of
``decimal(38,9)`` and fail the run only when the result itself does not fit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_

MONEY = "decimal(38,9)"
GROUP = 10 ** 9         # pieces hold nine digits, the first one up to twenty


def _int(value: int) -> Column:
    return F.lit(str(value)).cast(f"decimal({len(str(value))},0)")


def _pieces(c: Column) -> tuple[Column, Column, Column]:
    """(high, low, nanos) with |c| = high * 10^9 + low + nanos / 10^9.

    Cut from the digits: Spark's remainder and change of sign keep only 34 of the 38.
    """
    digits = F.to_char(c, F.lit("S" + "0" * 29 + "." + "0" * 9))
    return (F.substring(digits, 2, 20).cast("decimal(20,0)"), F.substring(digits, 22, 9).cast("decimal(9,0)"),
            F.substring(digits, 32, 9).cast("decimal(9,0)"))


def _assembled(negative: Column, whole: Column, nanos: Column) -> Column:
    """The decimal with these parts (``nanos`` may exceed a whole); NULL if it does not fit.

    Built from text: adding two ``decimal(38,9)`` would cost the last digit.
    """
    rest = nanos % _int(GROUP)
    total = whole + ((nanos - rest) / _int(GROUP)).cast("decimal(19,0)")
    return F.concat(F.when(negative, "-").otherwise(""), total.cast("string"), F.lit("."),
                    F.lpad(rest.cast("bigint").cast("string"), 9, "0")).try_cast(MONEY)


def _product(a: Column, b: Column) -> Column:
    (ah, al, an), (bh, bl, bn) = _pieces(a), _pieces(b)
    fits = lambda x, shift: F.when(x < _int(10 ** (29 - shift)), x.try_cast(f"decimal({29 - shift},0)") * _int(10 ** shift)).try_cast("decimal(29,0)")
    whole = fits(ah * bh, 18) + fits(ah * bl, 9) + fits(al * bh, 9) + fits(al * bl, 0) + fits(ah * bn, 0) + fits(bh * an, 0)
    tiny = an * bn
    left = tiny % _int(GROUP)
    nanos = al * bn + bl * an + ((tiny - left) / _int(GROUP)).cast("decimal(9,0)") + F.when(left * 2 >= GROUP, 1).otherwise(0)
    return _assembled((a < 0) != (b < 0), whole, nanos.cast("decimal(20,0)"))


def _apart(then: Callable[..., Column], *values: Column) -> Column:
    """``then(*values)``, evaluated by a function that generated code only calls.

    The long forms are for rare large values.  In line they would make the code of every plan with money too
    large to compile.
    """
    given = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    return F.transform(F.array(given), lambda g: then(*[g.getField(f"v{i}") for i in range(len(values))]))[0]


def _long_product(a: Column, b: Column) -> Column:
    message = F.concat(F.lit("product beyond decimal(38,9): "), a.cast("string"), F.lit(" x "), b.cast("string"))
    return F.when(a.isNotNull() & b.isNotNull(), F.coalesce(_product(a, b), F.raise_error(message).cast(MONEY)))


def times_rate(amount: str | Column, rate: str | Column) -> Column:
    """amount x rate, exact, rounded half away from zero to 9 places; NULL if either is NULL."""
    a, r = col_(amount).cast(MONEY), col_(rate).cast(MONEY)
    # Nearly all values are small enough for one multiplication; it gives the same digits.
    direct = (a.try_cast("decimal(22,9)") * r.try_cast("decimal(15,9)")).cast(MONEY)
    return F.coalesce(direct, _apart(_long_product, a, r))


def times_quantity(value: str | Column, qty: str | Column) -> Column:
    """value x integer quantity, exact; a result beyond decimal(38,9) fails the run."""
    return times_rate(value, qty)


def minus(value: str | Column, other: str | Column) -> Column:
    """value - other, exact; Spark alone would drop the ninth place.  Values of more than 28 digits before the point fail the run."""
    a, b = col_(value).cast(MONEY), col_(other).cast(MONEY)
    direct = (a.try_cast("decimal(37,9)") - b.try_cast("decimal(37,9)")).cast(MONEY)
    message = F.concat(F.lit("difference beyond decimal(38,9): "), a.cast("string"), F.lit(" - "), b.cast("string"))
    return F.when(a.isNotNull() & b.isNotNull(), F.coalesce(direct, F.raise_error(message).cast(MONEY)))


def _long_quotient(v: Column, u: Column) -> Column:
    """Long division, nine digits at a time."""
    by, left, quotients = F.when(u != 0, F.abs(u)), _int(0), []
    for piece in _pieces(v):
        there = (left * _int(GROUP) + piece).cast("decimal(30,0)")
        left = (there % by).cast("decimal(19,0)")
        quotients.append(((there - left) / by).cast("decimal(20,0)"))
    high, low, nanos = quotients
    return _assembled((v < 0) != (u < 0), (high * _int(GROUP) + low).cast("decimal(30,0)"), nanos + F.when(left * 2 >= by, 1).otherwise(0))


def divide_exact(value: str | Column, units: str | Column) -> Column:
    """value / integer units (a bigint) rounded half away from zero to 9 places; NULL when units is 0."""
    v, u = col_(value).cast(MONEY), col_(units).cast("decimal(19,0)")
    # Rounded to 19 places first: with units of up to nine digits no quotient is so close to a half that this matters.
    direct = F.try_divide(v.try_cast("decimal(22,9)"), u.try_cast("decimal(9,0)")).cast(MONEY)
    return F.coalesce(direct, _apart(_long_quotient, v, u))


def divide_by(value: str | Column, divisor: int) -> Column:
    """value / divisor rounded half away from zero to 9 places."""
    return divide_exact(value, F.lit(divisor))
