"""Value-mapping jobs: every distinct raw value of a group of columns with its cleaned or
typed form.  They show exactly what each cleaning or typing rule does to the real data.

The raw values are gathered with one pass per table: the columns are unpivoted with
``stack`` and deduplicated with a partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.parse import safe_date, safe_decimal, safe_int, strict_date, strict_decimal, strict_text_timestamp
from ledgerloom.functions.text import blank_to_null, canonical_id, clean_key, department_key, pad_code, trim
from ledgerloom.jobs.common import messages
from ledgerloom.plans.transactions import eligible_messages as eligible_rows
from ledgerloom.sources.schemas import INT_TEXT_COLUMNS, PART_KEY, REF_PART_KEY
from ledgerloom.sources.tables import read_table

AMOUNT_COLUMNS = ["cusinv_cost_amt", "ep_cost_amt", "le_cost_amt", "po_unit_cost_amt", "tp_unit_cost_amt"]


def raw_values(df: DataFrame, cols: list[str], with_field: bool = False) -> DataFrame:
    """Distinct non-NULL values of ``cols`` (as column ``raw``), optionally per field."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = df.select(F.expr(f"stack({len(cols)}, {pairs}) as (field, raw)")).where(F.col("raw").isNotNull())
    return (long if with_field else long.select("raw")).distinct()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def _map(values: DataFrame, name: str, expr: Column) -> DataFrame:
    return values.select("raw", expr.alias(name))


def clean_part_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw part-key value of the three part-keyed tables and its cleaned form."""
    vals = _union([raw_values(read_table(spark, source_dir, t), PART_KEY)
                   for t in ("txn_messages", "part_master", "part_plant")])
    return _map(vals, "cleaned", clean_key("raw"))


def blank_to_null_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-from, work-center and referenced-part codes and their message-side cleaning."""
    vals = raw_values(messages(spark, source_dir), ["shipped_from_code", "work_center_num", *REF_PART_KEY])
    return _map(vals, "cleaned", blank_to_null("raw"))


def pad_department_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension department codes and their zero-padded join form."""
    vals = _union([
        raw_values(read_table(spark, source_dir, "departments"), ["timekeeping_department", "scrap_dept", "crib_dept"]),
        raw_values(read_table(spark, source_dir, "work_centers"), ["dept_code"]),
    ])
    return _map(vals, "padded", pad_code("raw"))


def canonical_universal_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hierarchy universal ids and their canonical ten-character form."""
    vals = _union([raw_values(read_table(spark, source_dir, t), ["universal_id"]) for t in ("departments", "work_centers")])
    return _map(vals, "canonical", canonical_id("raw"))


def effective_department_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message department codes and the key they join the department hierarchy on."""
    return _map(raw_values(messages(spark, source_dir), ["dept_code"]), "dept_key", department_key("raw"))


def safe_integer_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six integer-as-text fields typed safely."""
    return _map(raw_values(messages(spark, source_dir), INT_TEXT_COLUMNS), "value", safe_int("raw"))


def safe_amount_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five cost amounts typed safely as exact decimals."""
    return _map(raw_values(messages(spark, source_dir), AMOUNT_COLUMNS), "value", safe_decimal("raw"))


def strict_decimal_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate ratios (trimmed) and work standards of eligible rows (untrimmed), typed
    strictly: any unreadable value fails the job."""
    rates = read_table(spark, source_dir, "fx_rates").select(F.lit("usd_ratio").alias("field"), trim("usd_ratio").alias("raw"))
    stds = raw_values(eligible_rows(messages(spark, source_dir), FactConfig()),
                      ["unit_current_work_std_num", "unit_budgted_work_std_num"], with_field=True)
    vals = rates.where(F.col("raw").isNotNull()).unionByName(stds).distinct()
    return vals.select("field", "raw", strict_decimal("raw", F.col("field")).alias("value"))


def safe_text_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disbursed and rejected dates parsed safely."""
    return _map(raw_values(messages(spark, source_dir), ["disbursed_date", "rejected_date"]), "value", safe_date("raw"))


def strict_price_change_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price-change dates of eligible rows parsed strictly."""
    vals = raw_values(eligible_rows(messages(spark, source_dir), FactConfig()), ["price_last_changed_date"])
    return _map(vals, "value", strict_date("raw", "price_last_changed_date"))


def text_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text timestamps of eligible rows parsed strictly."""
    vals = raw_values(eligible_rows(messages(spark, source_dir), FactConfig()), ["txn_timestamp_cdate"])
    return _map(vals, "value", strict_text_timestamp("raw", "txn_timestamp_cdate"))
