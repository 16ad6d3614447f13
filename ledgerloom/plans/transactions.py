"""Staging of the message feed: eligibility, latest delivery, cleaned and derived keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.rules import effective_plant
from ledgerloom.functions.text import blank_to_null, clean_key, department_key, trim
from ledgerloom.operators.dedup import content_hash, top1
from ledgerloom.operators.filters import eligible
from ledgerloom.sources.schemas import PART_KEY

CLEAN_PART_KEY = [f"{c}_clean" for c in PART_KEY]
# Key of one message version as the feed delivers it: trimmed storage id, version time,
# the raw part columns and the trimmed rule code.
DELIVERY_KEY_COLUMNS = ["object_storage_id", "txn_last_update_timestamp", *PART_KEY, "txn_rule_code"]
# Columns that tell deliveries of one version apart in reports.
REPORT_TIES = ["id", "object_storage_id", "txn_rule_code"]
STAGED_CLUSTER_KEYS = ["effective_plant_key", "part_prefix_num_clean", "part_base_num_clean", "part_control_num_clean"]


def delivery_key(raw_parts: bool = True) -> list[Column]:
    """Grouping key of a message version; ``raw_parts=False`` uses the cleaned part key."""
    parts = [F.col(c) for c in (PART_KEY if raw_parts else CLEAN_PART_KEY)]
    return [trim("object_storage_id"), F.col("txn_last_update_timestamp"), *parts, trim("txn_rule_code")]


def eligible_messages(messages: DataFrame, cfg: FactConfig) -> DataFrame:
    return eligible(messages, cfg.processed_status, cfg.rule_codes)


def latest_delivery(messages: DataFrame, ties: list[str] | None = None, raw_parts: bool = True) -> DataFrame:
    """Keep the latest delivery (greatest ingest_ts) of each message version.  With ``raw_parts=False``
    (the messages have their cleaned part key) deliveries whose part text differs only in padding are one version.

    Ties on ingest_ts are broken by a hash of the whole row, so reruns pick the same row, or
    of the columns ``ties`` only: then a report reads no columns but those it needs.
    """
    return top1(messages, delivery_key(raw_parts),
                [F.col("ingest_ts").desc_nulls_last(), content_hash(messages.select(*(ties or messages.columns))).desc()])


def with_clean_part_key(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_clean": clean_key(c) for c in PART_KEY})


def with_join_keys(df: DataFrame, cfg: FactConfig) -> DataFrame:
    """Add the effective plant, department and work-center keys used by every lookup."""
    return df.withColumns({
        "effective_plant_key": effective_plant("txn_rule_code", "plant", "shipped_from_code", cfg.plant_swap_rules),
        "effective_dept_key": department_key("dept_code"),
        "work_center_num_clean": blank_to_null("work_center_num"),
    })


def stage_transactions(messages: DataFrame, cfg: FactConfig, ties: list[str] | None = None, raw_parts: bool = True) -> DataFrame:
    """Eligible messages, latest delivery per version (see ``latest_delivery``), with cleaned part
    keys and the derived join keys; every raw column is kept."""
    keyed = with_clean_part_key(eligible_messages(messages, cfg))
    return with_join_keys(latest_delivery(keyed, ties or messages.columns, raw_parts), cfg)


def lookup_keys(messages: DataFrame, cfg: FactConfig) -> DataFrame:
    """Eligible messages with the keys that ``stage_transactions`` gives them, repeated deliveries included.

    Enough to tell which keys are frequent, and much less work than finding each version's latest delivery.
    """
    return with_join_keys(with_clean_part_key(eligible_messages(messages, cfg)), cfg)


def row_spread(df: DataFrame) -> Column:
    """A per-row hash used to spread hot keys over tasks."""
    return F.xxhash64(trim("object_storage_id"), F.col("txn_last_update_timestamp"),
                      *[F.col(c) for c in PART_KEY], F.col("txn_rule_code"), F.col("ingest_ts"))
