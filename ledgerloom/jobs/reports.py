"""Finance and operations reports on the deduplicated messages and the fact rows.

Every report is a grouped aggregate with partial (map-side) aggregation, so a plant or
part that holds a large share of the rows is combined inside each task before the
shuffle.  Rankings and running totals run over pre-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig, ROLE_AMOUNT_COLUMNS
from ledgerloom.functions.money import MONEY, divide_by, divide_exact, minus, times_quantity
from ledgerloom.functions.parse import safe_decimal, safe_int, strict_decimal
from ledgerloom.functions.rules import rule_in, signed_quantity
from ledgerloom.functions.text import compose_part_number, trim
from ledgerloom.jobs.common import FIRST_RUN_TS, inputs, staged_dimension, staged_messages
from ledgerloom.jobs.lookups import KW, budgeted_work_standard_rows, extended_cost_rows, group_key, usd_values
from ledgerloom.plans.enrich import join_part_plant, join_rates
from ledgerloom.plans.fact import build_fact_rows
from ledgerloom.plans.transactions import REPORT_TIES

MONTH = "month"


def month_of(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def _with_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = FactConfig()
    return join_rates(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "fx_rates"), cfg, **KW)


def plant_month_extended_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extended actual cost in USD per effective plant and business month."""
    fact = build_fact_rows(inputs(spark, source_dir), FactConfig(run_ts=FIRST_RUN_TS), FIRST_RUN_TS, REPORT_TIES)
    return fact.groupBy(F.col("plant").alias("effective_plant_key"), month_of("source_business_date").alias(MONTH)).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("txn_qty_signed").alias("qty"),
        F.sum("extended_actual_cost_usd").cast(MONEY).alias("cost_usd"),
        F.count_if(F.col("extended_actual_cost_usd").isNull()).alias("missing_usd"),
    )


def part_unit_cost_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD cost per unit for each part and business month."""
    rows = extended_cost_rows(_with_rates(spark, source_dir)).where(
        F.col("ep_usd").isNotNull() & F.col("txn_qty_signed").isNotNull() & (F.col("txn_qty_signed") != 0))
    rows = rows.select(
        compose_part_number("part_prefix_num_clean", "part_base_num_clean", "part_suffix_num_clean").alias("part_num"),
        month_of("source_business_date").alias(MONTH),
        F.abs("txn_qty_signed").alias("units"),
        times_quantity(F.col("ep_usd"), F.abs("txn_qty_signed")).alias("cost"),
    )
    agg = rows.groupBy("part_num", MONTH).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("units").alias("units"), F.sum("cost").cast(MONEY).alias("cost_usd"))
    return agg.withColumn("unit_cost_usd", divide_exact(F.col("cost_usd"), F.col("units")))


def work_standard_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budgeted against current work standards per plant, department and month."""
    cfg = FactConfig()
    rows = join_part_plant(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "part_plant"),
                           cfg, resolve=False, **KW)
    rows = budgeted_work_standard_rows(rows, cfg).withColumn(
        "current", divide_by(strict_decimal("unit_current_work_std_num", "unit_current_work_std_num"), 10))
    # One value per message version: the greatest final among its part-plant matches.
    per_group = rows.where(F.col("current").isNotNull()).groupBy(
        *[c if isinstance(c, str) else c for c in group_key()],
        "effective_plant_key", "effective_dept_key", month_of("source_business_date").alias(MONTH), "current",
    ).agg(F.max("final").alias("final"))
    agg = per_group.groupBy("effective_plant_key", "effective_dept_key", MONTH).agg(
        F.count(F.lit(1)).alias("n"), F.sum("final").cast(MONEY).alias("budget_sum"),
        F.sum("current").cast(MONEY).alias("current_sum"))
    return agg.withColumn("variance", minus("budget_sum", "current_sum"))


def scrap_and_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-wall variance and labour-hour adjustments per plant and department."""
    raw_fw, raw_lh = F.col("part_four_wall_variance_qty"), F.col("part_labor_hour_adj_qty")
    fw, lh = safe_int(raw_fw), safe_int(raw_lh)
    rows = staged_messages(spark, source_dir).select(
        "effective_plant_key", "effective_dept_key", fw.alias("fw"), lh.alias("lh"),
        (raw_fw.isNotNull() & fw.isNull()).alias("fw_bad"), (raw_lh.isNotNull() & lh.isNull()).alias("lh_bad"))
    return rows.groupBy("effective_plant_key", "effective_dept_key").agg(
        F.coalesce(F.sum("fw"), F.lit(0)).cast("bigint").alias("four_wall_qty"),
        F.coalesce(F.sum("lh"), F.lit(0)).cast("bigint").alias("labor_hour_qty"),
        F.count_if(F.coalesce(F.col("fw") != 0, F.lit(False)) | F.coalesce(F.col("lh") != 0, F.lit(False))).alias("adjusted_txns"),
        F.count_if(F.col("fw_bad") | F.col("lh_bad")).alias("unreadable"),
    )


def rule_volume_by_plant_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, quantity and distinct ids per plant, business day and rule code."""
    rows = staged_messages(spark, source_dir).select(
        "effective_plant_key", F.col("source_business_date").alias("business_date"),
        trim("txn_rule_code").alias("txn_rule_code"), "id",
        signed_quantity("txn_rule_code", safe_int("txn_qty")).alias("qty"))
    return rows.groupBy("effective_plant_key", "business_date", "txn_rule_code").agg(
        F.count(F.lit(1)).alias("txns"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty"),
        F.count_distinct("id").alias("ids"))


def plant_part_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net signed quantity and its running balance per plant and part."""
    rows = staged_messages(spark, source_dir).select(
        "effective_plant_key",
        compose_part_number("part_prefix_num_clean", "part_base_num_clean", "part_suffix_num_clean").alias("part_num"),
        F.col("source_business_date").alias("business_date"),
        signed_quantity("txn_rule_code", safe_int("txn_qty")).alias("qty")).where(F.col("qty").isNotNull())
    daily = rows.groupBy("effective_plant_key", "part_num", "business_date").agg(F.sum("qty").alias("net_qty"))
    w = (Window.partitionBy("effective_plant_key", "part_num").orderBy("business_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance", F.sum("net_qty").over(w))


def top_parts_by_cost(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` parts with the largest absolute USD extended cost per plant and month."""
    rows = extended_cost_rows(_with_rates(spark, source_dir)).where(F.col("extended_actual_cost_usd").isNotNull())
    per_part = rows.groupBy(
        "effective_plant_key", month_of("source_business_date").alias(MONTH),
        compose_part_number("part_prefix_num_clean", "part_base_num_clean", "part_suffix_num_clean").alias("part_num"),
    ).agg(F.sum(F.abs("extended_actual_cost_usd")).cast(MONEY).alias("abs_cost_usd"))
    w = Window.partitionBy("effective_plant_key", MONTH).orderBy(F.col("abs_cost_usd").desc(), F.col("part_num").asc())
    ranked = per_part.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("effective_plant_key", MONTH, F.col("rank").cast("int"), "part_num", "abs_cost_usd")


def _role_rows(df: DataFrame) -> DataFrame:
    """One row per message version and currency role with its amount, code and USD value."""
    priced = usd_values(df)
    roles = [F.struct(F.lit(role).alias("role"), trim(f"{role}_currency_code").alias("currency"),
                      safe_decimal(amount).alias("amount"), F.col(f"{role}_usd").alias("amount_usd"),
                      F.col(f"rate_{role}").alias("rate"))
             for role, amount in ROLE_AMOUNT_COLUMNS.items()]
    return priced.select("effective_plant_key", "business_event_effective_date",
                         F.explode(F.array(*roles)).alias("r")).select("effective_plant_key", "business_event_effective_date", "r.*")


def currency_exposure_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts per plant, currency role and currency, in the transaction currency and USD."""
    rows = _role_rows(_with_rates(spark, source_dir)).where(F.col("amount").isNotNull())
    return rows.groupBy("effective_plant_key", "role", "currency").agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.sum("amount_usd").cast(MONEY).alias("amount_usd"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted"))


def fx_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency codes and months used by transactions without a rate in force."""
    rows = _role_rows(_with_rates(spark, source_dir)).where(
        F.col("currency").isNotNull() & (F.col("currency") != "") & F.col("business_event_effective_date").isNotNull()
        & F.col("rate").isNull())
    return rows.groupBy("currency", month_of("business_event_effective_date").alias(MONTH)).agg(
        F.count(F.lit(1)).alias("uses"), F.count_if(F.col("amount").isNotNull()).alias("amount_rows"))


def verification_accuracy_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cycle-count verification accuracy per plant and business month."""
    rows = staged_messages(spark, source_dir).select(
        "effective_plant_key", month_of("source_business_date").alias(MONTH),
        safe_int("verification_cnt").alias("cnt"), safe_int("verification_crct_cnt").alias("crct"),
    ).where(F.col("cnt").isNotNull() & F.col("crct").isNotNull())
    agg = rows.groupBy("effective_plant_key", MONTH).agg(
        F.sum("cnt").cast("bigint").alias("checks"), F.sum("crct").cast("bigint").alias("correct"))
    return agg.withColumn("accuracy", F.when(F.col("checks") != 0, F.col("correct").cast("double") / F.col("checks")))


def analyst_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cycle-check transactions and distinct parts per analyst and month."""
    cfg = FactConfig()
    rows = join_part_plant(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "part_plant"),
                           cfg, resolve=False, **KW).where(rule_in("txn_rule_code", cfg.analyst_rules))
    return rows.groupBy(trim("analyst_code").alias("cycle_check_analyst"), month_of("source_business_date").alias(MONTH)).agg(
        F.count_distinct(F.struct(*group_key())).alias("txns"),
        F.count_distinct(F.struct("part_prefix_num_clean", "part_base_num_clean", "part_suffix_num_clean",
                                  "part_control_num_clean")).alias("parts"))


def cutover_day_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-80 transactions around the work-standard cutover and their treatment."""
    cfg = FactConfig()
    rows = join_part_plant(staged_messages(spark, source_dir), staged_dimension(spark, source_dir, "part_plant"),
                           cfg, resolve=False, **KW)
    rows = budgeted_work_standard_rows(rows, cfg).where(
        rule_in("txn_rule_code", cfg.cutover_rules)
        & F.col("business_event_effective_date").between(F.date_sub(F.lit(cfg.cutover_date), 1), F.date_add(F.lit(cfg.cutover_date), 1)))
    treatment = (F.when(F.col("rescaled").isNull(), F.lit("dropped"))
                 .when(F.col("rescaled") == F.col("budget_value"), F.lit("as_is"))
                 .otherwise(F.lit("divided")))
    return rows.select(trim("object_storage_id").alias("object_storage_id"), "txn_last_update_timestamp",
                       "part_prefix_num", "part_base_num", "part_suffix_num", "part_control_num",
                       F.col("business_event_effective_date").alias("event_date"), "receipt_date",
                       treatment.alias("treatment"), "final")
