"""Typed fields, business rules, USD conversion, and the pick among several part matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig, ROLE_AMOUNT_COLUMNS
from ledgerloom.functions.money import divide_by, times_quantity, times_rate
from ledgerloom.functions.parse import (
    safe_date, safe_decimal, safe_int, strict_date, strict_decimal, strict_text_timestamp,
)
from ledgerloom.functions.rules import (
    cutover_work_standard, effective_ship_from, first_nonzero, gate_by_rule, signed_quantity,
)
from ledgerloom.functions.text import blank_to_null, compose_part_number
from ledgerloom.operators.dedup import content_hash, top1
from ledgerloom.plans.transactions import delivery_key
from ledgerloom.sources.schemas import INT_TEXT_COLUMNS, REF_PART_KEY


def resolve_fanout(enriched: DataFrame, ties: list[str]) -> DataFrame:
    """One row per message version with the cleaned part key: the latest delivery, then
    the latest part validity start (NULL last); remaining ties go to a hash of ``ties``.

    For rows that every matching part version has multiplied.  The fact job looks parts up in their
    timeline, which finds one version at most, and needs no second deduplication.
    """
    order = [F.col("ingest_ts").desc_nulls_last(), F.col("part_effective_in_date").desc_nulls_last(),
             content_hash(enriched.select(*ties)).desc()]
    return top1(enriched, delivery_key(raw_parts=False), order)


def budgeted_work_standard(cfg: FactConfig):
    budget = strict_decimal("unit_budgted_work_std_num", "unit_budgted_work_std_num")
    return cutover_work_standard("txn_rule_code", budget, "business_event_effective_date", "receipt_date",
                                 cfg.cutover_date, cfg.cutover_rules, cfg.work_standard_divisor)


def derive_measures(df: DataFrame, cfg: FactConfig) -> DataFrame:
    """Add every typed and derived column of the fact to enriched rows."""
    typed = {
        "disbursed_date_parsed": safe_date("disbursed_date"),
        "rejected_date_parsed": safe_date("rejected_date"),
        "ship_from_clean": effective_ship_from("txn_rule_code", "plant", "shipped_from_code", cfg.plant_swap_rules),
        "part_num": compose_part_number("part_prefix_num_clean", "part_base_num_clean", "part_suffix_num_clean"),
        "price_last_changed_date_parsed": strict_date("price_last_changed_date", "price_last_changed_date"),
        "txn_timestamp_cdate_parsed": strict_text_timestamp("txn_timestamp_cdate", "txn_timestamp_cdate"),
        "cycle_check_analyst": gate_by_rule("txn_rule_code", "analyst_code", cfg.analyst_rules),
        "hier_dept_universal_id_final": F.coalesce(F.col("wc_universal_id"), F.col("hier_dept_universal_id")),
        "hier_dept_zone_process_coach_final": F.coalesce(F.col("wc_zone_process_coach"), F.col("hier_dept_zone_process_coach")),
        "unit_current_work_std": divide_by(
            strict_decimal("unit_current_work_std_num", "unit_current_work_std_num"), cfg.work_standard_divisor),
        "unit_budgted_work_std_rescaled": budgeted_work_standard(cfg),
    }
    typed.update({f"{c}_clean": blank_to_null(c) for c in REF_PART_KEY})
    typed.update({f"{c}_int": safe_int(c) for c in INT_TEXT_COLUMNS if c != "txn_qty"})
    typed["txn_qty_signed"] = signed_quantity("txn_rule_code", safe_int("txn_qty"), cfg.negate_rules)
    typed.update({f"{amount}_num": safe_decimal(amount) for amount in ROLE_AMOUNT_COLUMNS.values()})
    out = df.withColumns(typed)

    final = {
        "unit_budgted_work_std_final": first_nonzero(F.col("unit_budgted_work_std_rescaled"), F.col("budget_work_std")),
        "extended_actual_cost": times_quantity(F.col("ep_cost_amt_num"), F.col("txn_qty_signed")),
    }
    final.update({f"{amount}_usd": times_rate(F.col(f"{amount}_num"), F.col(f"rate_{role}"))
                  for role, amount in ROLE_AMOUNT_COLUMNS.items() if role in cfg.roles})
    out = out.withColumns(final)
    return out.withColumn("extended_actual_cost_usd", times_quantity(F.col("ep_cost_amt_usd"), F.col("txn_qty_signed")))
