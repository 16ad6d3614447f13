"""Jobs exposing each staging step: eligible messages, latest delivery, staged messages
and the seven staged dimensions.  Each writes its staging table (clustered as the fact
job lays it out) and returns what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.config import FactConfig
from ledgerloom.functions.text import trim
from ledgerloom.jobs.common import messages, staged_dimension, work_dir
from ledgerloom.plans import dimensions as dims
from ledgerloom.plans.transactions import (
    CLEAN_PART_KEY, STAGED_CLUSTER_KEYS, eligible_messages as eligible_rows, latest_delivery, row_spread,
    stage_transactions as stage_rows,
)
from ledgerloom.sources.schemas import PART_KEY
from ledgerloom.sources.store import StagingArea


def _staged(spark: SparkSession, job: str, step: str, build, cluster_by, spread=None) -> DataFrame:
    area = StagingArea(spark, work_dir(spark, job), run_id="run")
    return area.stage(step, build, cluster_by=cluster_by, spread=spread)


def eligible_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message rows the fact job processes, repeats kept, columns as delivered."""
    rows = eligible_rows(messages(spark, source_dir), FactConfig())
    return rows.select("id", "object_storage_id", "txn_rule_code", "ingest_ts")


def latest_delivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivery of each eligible message version."""
    rows = latest_delivery(eligible_rows(messages(spark, source_dir), FactConfig()))
    return rows.select(
        trim("object_storage_id").alias("object_storage_id"), "txn_last_update_timestamp", *PART_KEY,
        trim("txn_rule_code").alias("txn_rule_code"), "id", "ingest_ts",
    )


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated eligible messages with cleaned part keys and derived join keys,
    written as a staging table clustered by plant key and part key."""
    src = messages(spark, source_dir)
    staged = _staged(spark, "stage_transactions", "transactions", lambda: stage_rows(src, FactConfig()),
                     STAGED_CLUSTER_KEYS, row_spread(src))
    return staged.select(
        trim("object_storage_id").alias("object_storage_id"), "txn_last_update_timestamp", *PART_KEY,
        trim("txn_rule_code").alias("txn_rule_code"), *CLEAN_PART_KEY,
        "effective_plant_key", "effective_dept_key", "work_center_num_clean",
    )


def part_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """One timeline per part: which description and validity start hold on any date."""
    parts = staged_dimension(spark, source_dir, "part_master")
    return _staged(spark, "part_version_timeline", "timeline", lambda: dims.part_version_timeline(parts), PART_KEY)


def _stage_dimension_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _staged(spark, f"stage_{name}", f"dim_{name}",
                       lambda: staged_dimension(spark, source_dir, name), dims.CLUSTER_KEYS[name])
    job.__name__ = f"stage_{name}"
    job.__doc__ = f"The staged {name.replace('_', ' ')} dimension, written clustered by its join key."
    return job


stage_part_master = _stage_dimension_job("part_master")
stage_fx_rates = _stage_dimension_job("fx_rates")
stage_sites = _stage_dimension_job("sites")
stage_part_plant = _stage_dimension_job("part_plant")
stage_plants = _stage_dimension_job("plants")
stage_departments = _stage_dimension_job("departments")
stage_work_centers = _stage_dimension_job("work_centers")

