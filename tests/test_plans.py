"""Physical plans of the main jobs: filters reach the Parquet scan, the deduplication
windows prune before their shuffle, and there are no Python UDFs, cartesian products or
nested-loop joins."""

from __future__ import annotations

import pytest

from ledgerloom.config import FactConfig
from ledgerloom.jobs import lookups, quality, reports
from ledgerloom.jobs.common import FIRST_RUN_TS, inputs
from ledgerloom.operators.joins import with_size_bound
from ledgerloom.plans.fact import build_fact_rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fact_plan(spark, small_dir):
    return plan_text(build_fact_rows(inputs(spark, small_dir), FactConfig(run_ts=FIRST_RUN_TS), FIRST_RUN_TS))


def test_fact_plan_pushes_filters_and_prunes_before_shuffles(fact_plan):
    assert "IsNotNull(source_business_date)" in fact_plan
    assert fact_plan.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in fact_plan
    for op in FORBIDDEN:
        assert op not in fact_plan


def test_fact_moves_whole_messages_once(fact_plan):
    """One deduplication shuffles the messages; all lookups of the small tables are broadcast."""
    moved = [line for line in fact_plan.splitlines() if "Exchange hashpartitioning" in line and "txn_last_update_timestamp" in line]
    assert len(moved) == 1


def test_frequent_part_keys_are_counted_in_messages_not_in_deduplicated_rows(spark, small_dir, fact_plan):
    """Large part tables are joined by a shuffle that needs the frequent keys; finding them deduplicates nothing."""
    ins = inputs(spark, small_dir)
    for name in ("part_master", "part_plant"):
        with_size_bound(ins[name], 10 ** 12)
    text = plan_text(build_fact_rows(ins, FactConfig(run_ts=FIRST_RUN_TS), FIRST_RUN_TS))
    windows = lambda plan: sum("WindowGroupLimit" in line and "txn_last_update_timestamp" in line for line in plan.splitlines())
    assert text.count("SortMergeJoin") > fact_plan.count("SortMergeJoin")
    assert windows(text) == windows(fact_plan)


def test_cost_report_reads_only_the_message_columns_it_needs(spark, small_dir):
    read = [line for line in plan_text(reports.plant_month_extended_cost(spark, small_dir)).splitlines() if "ep_cost_amt" in line and "FileScan" in line]
    assert read and all("verification_crct_desc" not in line for line in read)


@pytest.mark.parametrize("job", [lookups.usd_conversion, reports.plant_part_running_balance, reports.top_parts_by_cost,
                                 quality.out_of_order_versions, quality.part_validity_overlaps, quality.late_arrival_lag])
def test_report_plans_have_no_slow_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text
