"""Business rules of the transaction fact, as column expressions.

Rule codes are compared after trimming and exactly: '64C' is not '64', '80E' is not '80'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.money import divide_by
from ledgerloom.functions.text import blank_to_null, col_, trim


def rule_in(rule: str | Column, codes: tuple[str, ...]) -> Column:
    """True when the trimmed rule code is one of ``codes`` (NULL never matches)."""
    return F.coalesce(trim(rule).isin(list(codes)), F.lit(False))


def effective_plant(rule: str | Column, plant: str | Column, ship_from: str | Column,
                    swap_rules: tuple[str, ...] = ("64",)) -> Column:
    """The plant a transaction belongs to: the cleaned ship-from site for plant-transfer
    rules, otherwise the trimmed plant.  No fallback when the ship-from is missing."""
    return F.when(rule_in(rule, swap_rules), blank_to_null(ship_from)).otherwise(trim(plant))


def effective_ship_from(rule: str | Column, plant: str | Column, ship_from: str | Column,
                        swap_rules: tuple[str, ...] = ("64",)) -> Column:
    """The mirror of ``effective_plant``: the trimmed plant for plant-transfer rules,
    otherwise the cleaned ship-from site."""
    return F.when(rule_in(rule, swap_rules), trim(plant)).otherwise(blank_to_null(ship_from))


def signed_quantity(rule: str | Column, qty: Column, negate_rules: tuple[str, ...] = ("34",)) -> Column:
    """Integer quantity, negated for reversal rules."""
    return qty * F.when(rule_in(rule, negate_rules), F.lit(-1)).otherwise(F.lit(1))


def gate_by_rule(rule: str | Column, value: str | Column, rules: tuple[str, ...] = ("50",)) -> Column:
    """The trimmed value for the given rules, otherwise NULL."""
    return F.when(rule_in(rule, rules), trim(value))


def cutover_work_standard(rule: str | Column, budget: Column, event_date: str | Column,
                          receipt_date: str | Column, cutover: dt.date,
                          rules: tuple[str, ...] = ("80",), divisor: int = 10) -> Column:
    """Budgeted work standard across the unit change at ``cutover``.

    For cutover rules after the cutover day the value is already in units; on the day
    itself it depends on the receipt date (same day: tenths, later: units, earlier or
    unknown: dropped).  Everything else is in tenths.
    """
    is_rule = rule_in(rule, rules)
    event = col_(event_date)
    receipt = col_(receipt_date)
    k = F.lit(cutover)
    scaled = divide_by(budget, divisor)
    on_day = F.when(receipt == k, scaled).when(receipt > k, budget)
    return (
        F.when(is_rule & (event == k), on_day)
        .when(is_rule & (event > k), budget)
        .otherwise(scaled)
    )


def first_nonzero(*values: Column, default=0) -> Column:
    """The first value that is neither NULL nor zero, else ``default``; never NULL."""
    return F.coalesce(*[F.nullif(v, F.lit(0)) for v in values], F.lit(default).cast("decimal(38,9)"))
