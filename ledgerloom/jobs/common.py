"""Shared helpers of the ready-to-run jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.parse import ntz_literal
from ledgerloom.operators.joins import bounded_like
from ledgerloom.plans import dimensions as dims
from ledgerloom.plans.transactions import REPORT_TIES, stage_transactions
from ledgerloom.sources.store import shared_dir
from ledgerloom.sources.tables import read_inputs, read_table

# Load times of the example runs: a first run and a later one.
FIRST_RUN_TS = dt.datetime(2025, 7, 1, 6, 0, 0)
SECOND_RUN_TS = dt.datetime(2025, 10, 3, 6, 0, 0)
# Messages that landed before this time make up the earlier run of the incremental example.
EARLIER_RUN_CUTOFF = dt.datetime(2025, 7, 1)

VERSION_KEY_COLUMNS = ["object_storage_id", "txn_last_update_timestamp", "part_prefix_num", "part_base_num",
                "part_suffix_num", "part_control_num", "txn_rule_code"]
FACT_SUMMARY_COLUMNS = ["id", *VERSION_KEY_COLUMNS, "txn_qty_signed", "ep_cost_amt_usd", "extended_actual_cost_usd", "load_ts"]


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerloom/{job}/{uuid.uuid4().hex}"


def inputs(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return read_inputs(spark, source_dir, names)


def messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "txn_messages")


def staged_messages(spark: SparkSession, source_dir: str, cfg: FactConfig | None = None) -> DataFrame:
    return stage_transactions(messages(spark, source_dir), cfg or FactConfig(), REPORT_TIES)


def staged_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One staged dimension computed lazily from its input table(s)."""
    cfg = FactConfig()
    if name == "sites":
        a, b = read_table(spark, source_dir, "sites_a"), read_table(spark, source_dir, "sites_b")
        return bounded_like(dims.stage_sites(a, b), a, b)
    src = read_table(spark, source_dir, name)
    if name == "fx_rates":
        return bounded_like(dims.stage_fx_rates(src, cfg.open_interval_end), src)
    return bounded_like(getattr(dims, f"stage_{name}")(src), src)


def landed_early(ins: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The inputs with only those messages that landed before the cutoff."""
    early = ins["txn_messages"].where(F.col("ingest_ts") < ntz_literal(EARLIER_RUN_CUTOFF))
    return {**ins, "txn_messages": early}
