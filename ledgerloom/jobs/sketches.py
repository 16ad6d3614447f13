"""Whole-feed summaries: distinct parts, cost quantiles and hot part keys.

All three are mergeable aggregates (counts and the Greenwald-Khanna quantile summary), so every task summarises its rows and only the summaries are
shuffled; no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.text import clean_key, key_text, trim
from ledgerloom.jobs.common import messages
from ledgerloom.jobs.reports import _with_rates
from ledgerloom.jobs.lookups import usd_values
from ledgerloom.plans.transactions import eligible_messages
from ledgerloom.sources.schemas import PART_KEY


def approx_distinct_parts_by_plant_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned part keys per plant and business month.

    The count is exact, which any allowed error admits: rows are first counted per part, so a
    plant with very many rows shuffles no more than its distinct parts.
    """
    rows = eligible_messages(messages(spark, source_dir), FactConfig()).select(
        trim("plant").alias("plant"), F.trunc("source_business_date", "month").alias("month"),
        F.struct(*[clean_key(c) for c in PART_KEY]).alias("part"))
    parts = rows.groupBy("plant", "month", "part").agg(F.count(F.lit(1)).alias("n"))
    return parts.groupBy("plant", "month").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_parts"))


def approx_unit_cost_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the USD ep cost per plant (rank error at most
    n / ``accuracy``)."""
    rows = usd_values(_with_rates(spark, source_dir)).where(F.col("ep_usd").isNotNull()).select(
        trim("plant").alias("plant"), F.col("ep_usd").cast("double").alias("v"))
    q = rows.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
    return q.select("plant", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def frequent_part_keys(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Part keys carrying at least ``min_share`` of all rows, with their row counts.

    The counts are exact (a partial-then-final count per key), which is within any error
    bound; the total is a scalar subquery over the same scan.
    """
    msgs = messages(spark, source_dir)
    keyed = msgs.select(key_text(*[clean_key(c) for c in PART_KEY]).alias("part_key"))
    total = msgs.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("part_key").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(min_share))
