"""Run configuration of the transaction fact job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The fifteen business rule codes the fact job processes (trimmed, exact match).
ELIGIBLE_RULE_CODES = (
    "51", "51E", "34", "64", "64C", "50", "80", "80E", "80U", "80V", "80W", "58", "74", "CE", "PC",
)

# The five currency roles of a transaction; each has an amount and a currency code column.
CURRENCY_ROLES = ("cusinv", "ep", "le", "po", "tp")

# Amount column of each currency role.
ROLE_AMOUNT_COLUMNS = {
    "cusinv": "cusinv_cost_amt",
    "ep": "ep_cost_amt",
    "le": "le_cost_amt",
    "po": "po_unit_cost_amt",
    "tp": "tp_unit_cost_amt",
}


@dataclass(frozen=True)
class FactConfig:
    """Business parameters of one fact run.

    ``run_ts`` is the load time stamped on inserted and updated rows; ``run_date`` decides
    whether this run is the configured full reload.  Both default to "now" when omitted.
    """

    processed_status: str = "PROCESSED"
    rule_codes: tuple[str, ...] = ELIGIBLE_RULE_CODES
    plant_swap_rules: tuple[str, ...] = ("64",)
    negate_rules: tuple[str, ...] = ("34",)
    analyst_rules: tuple[str, ...] = ("50",)
    cutover_rules: tuple[str, ...] = ("80",)
    cutover_date: dt.date = dt.date(2025, 8, 23)
    reload_date: dt.date | None = dt.date(2025, 10, 3)
    part_lookup_default_date: dt.date = dt.date(2100, 1, 1)
    open_interval_end: dt.date = dt.date(9999, 12, 31)
    part_key_null_sentinel: str | None = "NULL"
    work_standard_divisor: int = 10
    roles: tuple[str, ...] = CURRENCY_ROLES
    run_ts: dt.datetime | None = None
    run_date: dt.date | None = None
    # Dimensions whose staged row count is at most this are broadcast; larger ones are
    # joined by a shuffle join with hot-key salting.
    broadcast_row_limit: int = 2_000_000
    # A join key carrying more rows than this is split over several salted tasks.
    hot_key_rows: int = 1_000_000

    def resolved_run_ts(self) -> dt.datetime:
        return self.run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def resolved_run_date(self) -> dt.date:
        return self.run_date or self.resolved_run_ts().date()

    def is_reload_day(self) -> bool:
        return self.reload_date is not None and self.resolved_run_date() == self.reload_date
