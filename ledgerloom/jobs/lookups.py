"""Jobs exposing each lookup and rule of the fact job on the deduplicated messages.

Lookups here keep every match ("one row per message version and matching row"), which
is what an analyst inspecting a dimension wants; the fact job itself resolves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig, ROLE_AMOUNT_COLUMNS
from ledgerloom.functions.money import divide_by, times_quantity, times_rate
from ledgerloom.functions.parse import safe_decimal, safe_int, strict_decimal
from ledgerloom.functions.rules import (
    cutover_work_standard, effective_ship_from, first_nonzero, gate_by_rule, signed_quantity,
)
from ledgerloom.functions.text import compose_part_number, trim
from ledgerloom.jobs.common import staged_dimension, staged_messages
from ledgerloom.plans.enrich import (
    join_department, join_part_master, join_part_plant, join_plant, join_rates, join_site,
    join_work_center, part_lookup_date,
)
from ledgerloom.plans.measures import resolve_fanout
from ledgerloom.plans.transactions import CLEAN_PART_KEY, REPORT_TIES
from ledgerloom.sources.schemas import PART_KEY
from ledgerloom.sources.tables import read_table

KW = {"broadcast_rows": FactConfig().broadcast_row_limit, "hot_rows": FactConfig().hot_key_rows}


def group_key() -> list:
    """Output key of a message version: trimmed storage id and rule, raw part columns."""
    return [trim("object_storage_id").alias("object_storage_id"), "txn_last_update_timestamp", *PART_KEY,
            trim("txn_rule_code").alias("txn_rule_code")]


def part_effective_date(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = FactConfig()
    return staged_messages(spark, source_dir).select(*group_key(), part_lookup_date(cfg).alias("lookup_date"))


def composed_part_number(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = staged_messages(spark, source_dir).select(
        F.col("part_prefix_num_clean").alias("part_prefix_num"), F.col("part_base_num_clean").alias("part_base_num"),
        F.col("part_suffix_num_clean").alias("part_suffix_num")).distinct()
    return keys.withColumn("part_num", compose_part_number("part_prefix_num", "part_base_num", "part_suffix_num"))


def effective_plant_and_ship_from(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = FactConfig()
    return staged_messages(spark, source_dir).select(
        *group_key(), "effective_plant_key",
        effective_ship_from("txn_rule_code", "plant", "shipped_from_code", cfg.plant_swap_rules).alias("ship_from"))


def signed_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_messages(spark, source_dir).select(
        *group_key(), signed_quantity("txn_rule_code", safe_int("txn_qty")).alias("txn_qty_signed"))


def current_work_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    std = divide_by(strict_decimal("unit_current_work_std_num", "unit_current_work_std_num"), 10)
    return staged_messages(spark, source_dir).select(*group_key(), std.alias("unit_current_work_std"))


def part_validity_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = FactConfig()
    out = join_part_master(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "part_master"), cfg, **KW)
    return out.select(*group_key(), "part_desc", F.col("part_effective_in_date").alias("effective_in_date"))


def _part_plant_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = FactConfig()
    return join_part_plant(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "part_plant"),
                           cfg, resolve=False, **KW)


def part_plant_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _part_plant_rows(spark, source_dir).select(
        *group_key(), gate_by_rule("txn_rule_code", "analyst_code").alias("cycle_check_analyst"), "budget_work_std")


def budgeted_work_standard_rows(df: DataFrame, cfg: FactConfig) -> DataFrame:
    budget = strict_decimal("unit_budgted_work_std_num", "unit_budgted_work_std_num")
    rescaled = cutover_work_standard("txn_rule_code", budget, "business_event_effective_date", "receipt_date",
                                     cfg.cutover_date, cfg.cutover_rules, cfg.work_standard_divisor)
    return df.withColumn("budget_value", budget).withColumn("rescaled", rescaled).withColumn(
        "final", first_nonzero(F.col("rescaled"), F.col("budget_work_std")))


def budgeted_work_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = budgeted_work_standard_rows(_part_plant_rows(spark, source_dir), FactConfig())
    return rows.select(*group_key(), "budget_work_std", "rescaled", "final")


def _rates(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = FactConfig()
    return join_rates(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "fx_rates"), cfg, **KW)


def rate_asof_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rates(spark, source_dir).select(*group_key(), *[f"rate_{r}" for r in FactConfig().roles])


def usd_values(df: DataFrame) -> DataFrame:
    """``<role>_usd`` for each role: the role's amount times its rate, exact."""
    return df.withColumns({f"{role}_usd": times_rate(safe_decimal(amount), F.col(f"rate_{role}"))
                           for role, amount in ROLE_AMOUNT_COLUMNS.items()})


def usd_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return usd_values(_rates(spark, source_dir)).select(*group_key(), *[f"{r}_usd" for r in FactConfig().roles])


def extended_cost_rows(df: DataFrame) -> DataFrame:
    qty = signed_quantity("txn_rule_code", safe_int("txn_qty"))
    return usd_values(df).withColumns({
        "txn_qty_signed": qty,
        "extended_actual_cost": times_quantity(safe_decimal("ep_cost_amt"), qty),
    }).withColumn("extended_actual_cost_usd", times_quantity(F.col("ep_usd"), F.col("txn_qty_signed")))


def extended_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return extended_cost_rows(_rates(spark, source_dir)).select(*group_key(), "extended_actual_cost", "extended_actual_cost_usd")


def site_country_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    out = join_site(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "sites"),
                    read_table(spark, source_dir, "countries"), resolve=False, **KW)
    return out.select(*group_key(), "site_name", "country_alpha2", "country_alpha3")


def plant_attributes_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    out = join_plant(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "plants"), resolve=False, **KW)
    return out.select(*group_key(), *[F.col(f"hier_plant_{c}").alias(c) for c in ("oploc", "plant_name", "region", "currency")])


def _department_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_department(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "departments"),
                           resolve=False, **KW)


def department_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _department_rows(spark, source_dir).select(
        *group_key(), *[F.col(f"hier_dept_{c}").alias(c) for c in ("universal_id", "zone_process_coach", "area", "department")])


def work_center_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    out = join_work_center(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "work_centers"),
                           resolve=False, **KW)
    return out.select(*group_key(), F.col("wc_universal_id").alias("universal_id"),
                      F.col("wc_zone_process_coach").alias("zone_process_coach"),
                      F.col("wc_workcenter_name").alias("workcenter_name"))


def hierarchy_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    out = join_work_center(_department_rows(spark, source_dir), staged_dimension(spark, source_dir, "work_centers"),
                           resolve=False, **KW)
    return out.select(
        *group_key(),
        F.coalesce("wc_universal_id", "hier_dept_universal_id").alias("universal_id_final"),
        F.coalesce("wc_zone_process_coach", "hier_dept_zone_process_coach").alias("zone_process_coach_final"))


def fanout_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part-validity matches regrouped by the cleaned part key: latest delivery first,
    then the latest validity start (NULL last).  All columns of the kept row."""
    cfg = FactConfig()
    rows = join_part_master(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "part_master"), cfg, **KW)
    return resolve_fanout(rows, REPORT_TIES)


def fanout_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per message version after the part lookup multiplied them."""
    return fanout_rows(spark, source_dir).select(
        trim("object_storage_id").alias("object_storage_id"), "txn_last_update_timestamp",
        *[F.col(c).alias(p) for c, p in zip(CLEAN_PART_KEY, PART_KEY)],
        trim("txn_rule_code").alias("txn_rule_code"), "ingest_ts",
        F.col("part_effective_in_date").alias("effective_in_date"))

