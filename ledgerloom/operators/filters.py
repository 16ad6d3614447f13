"""Row filters: eligibility of messages and the newest load of a snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import trim


def eligible(df: DataFrame, status: str, rule_codes: tuple[str, ...],
             status_col: str = "status", date_col: str = "source_business_date",
             rule_col: str = "txn_rule_code") -> DataFrame:
    """Messages the fact job processes: trimmed status equal to ``status`` (case
    matters), a business date, and a trimmed rule code among ``rule_codes``.

    The NOT NULL tests come first so that Parquet can skip data on them.
    """
    return df.where(
        F.col(date_col).isNotNull()
        & F.col(status_col).isNotNull()
        & F.col(rule_col).isNotNull()
        & (trim(status_col) == F.lit(status))
        & trim(rule_col).isin(list(rule_codes))
    )


def latest_snapshot(df: DataFrame, snapshot_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest load: ``snapshot_col`` equal to its table-wide maximum.

    The maximum is a scalar subquery (a partial-then-final aggregate); when the table is
    partitioned by the snapshot column the filter prunes partitions at run time.
    """
    newest = df.select(F.max(snapshot_col)).scalar()
    return df.where(F.col(snapshot_col) == newest)
