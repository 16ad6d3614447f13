"""The fact job end to end on the small tables: its columns, and the laws of reruns, restarts, reloads and incremental merges."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.parse import ntz_literal
from ledgerloom.jobs.common import FACT_SUMMARY_COLUMNS, inputs
from ledgerloom.plans.fact import FactJob, fact_column_names
from ledgerloom.sources.store import shared_dir

R1 = dt.datetime(2025, 7, 1, 6, 0, 0)
R2 = dt.datetime(2025, 10, 3, 6, 0, 0)


@pytest.fixture(scope="module")
def small_inputs(spark, small_dir):
    return inputs(spark, small_dir)


def new_job(spark) -> FactJob:
    return FactJob(spark, f"{shared_dir(spark)}/ledgerloom-tests/{uuid.uuid4().hex}")


def rows(df):
    return sorted((tuple(r) for r in df.select(*FACT_SUMMARY_COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def first_load(spark, small_inputs):
    job = new_job(spark)
    run = job.run(small_inputs, FactConfig(run_ts=R1), run_id="first")
    return job, run


def test_fact_has_165_columns_with_types(first_load):
    _, run = first_load
    assert run.fact.columns == fact_column_names() and len(run.fact.columns) == 165
    types = dict(run.fact.dtypes)
    assert types["ep_cost_amt_usd"] == "decimal(38,9)" and types["txn_qty_signed"] == "bigint"
    assert types["load_ts"] == "timestamp_ntz" and types["txn_timestamp_cdate"] == "timestamp_ntz"


def test_rerun_changes_only_duplicate_and_null_ids(spark, small_inputs, first_load):
    job, run1 = first_load
    before = rows(run1.fact)
    run2 = job.run(small_inputs, FactConfig(run_ts=R2, reload_date=None), run_id="second")
    after = rows(run2.fact)
    null_before = sum(1 for r in before if r[0] is None)
    null_after = sum(1 for r in after if r[0] is None)
    assert null_after == 2 * null_before
    # Every id keeps its number of rows; ids with one version are untouched.
    def per_id(rs):
        out = {}
        for r in rs:
            if r[0] is not None:
                out.setdefault(r[0], []).append(r)
        return out
    b, a = per_id(before), per_id(after)
    assert {k: len(v) for k, v in b.items()} == {k: len(v) for k, v in a.items()}
    for k, v in b.items():
        if len({r[2] for r in v}) == 1:
            assert sorted(v, key=repr) == sorted(a[k], key=repr)
        else:
            # Rows below the id's greatest version were replaced by the greatest one.
            greatest = max(r[2] for r in v if r[2] is not None)
            assert all(r[2] == greatest for r in a[k])
    # A third run changes nothing but adds further NULL-id copies.
    run3 = job.run(small_inputs, FactConfig(run_ts=R2, reload_date=None), run_id="third")
    third = rows(run3.fact)
    assert [r for r in third if r[0] is not None] == [r for r in after if r[0] is not None]
    assert sum(1 for r in third if r[0] is None) == 3 * null_before


def test_restart_reuses_steps_and_publishes_once(spark, small_inputs, first_load):
    _, reference = first_load
    job = new_job(spark)
    cfg = FactConfig(run_ts=R1)
    stopped = job.run(small_inputs, cfg, run_id="r", stop_after="source")
    assert stopped.version is None and job.current() is None
    run = job.run(small_inputs, cfg, run_id="r")
    again = job.run(small_inputs, cfg, run_id="r")
    assert again.reused_publish and again.version == run.version == 1
    assert rows(run.fact) == rows(reference.fact)


def test_reload_day_rebuilds_from_scratch(spark, small_inputs, first_load):
    _, reference = first_load
    job = new_job(spark)
    early = dict(small_inputs)
    early["txn_messages"] = small_inputs["txn_messages"].where(F.col("ingest_ts") < ntz_literal(dt.datetime(2025, 7, 1)))
    job.run(early, FactConfig(run_ts=R1), run_id="1")
    cfg = FactConfig(run_ts=R2, run_date=dt.date(2025, 10, 3))
    run = job.run(small_inputs, cfg, run_id="2")
    expected = [r[:-1] + (R2,) for r in rows(reference.fact)]
    assert rows(run.fact) == sorted(expected, key=repr)
    assert job.table.versions() == [1, 2]


def test_incremental_merge_rules(spark, small_inputs):
    job = new_job(spark)
    early = dict(small_inputs)
    early["txn_messages"] = small_inputs["txn_messages"].where(F.col("ingest_ts") < ntz_literal(dt.datetime(2025, 7, 1)))
    run1 = job.run(early, FactConfig(run_ts=R1, reload_date=None), run_id="1")
    run2 = job.run(small_inputs, FactConfig(run_ts=R2, reload_date=None), run_id="2")
    before, after = rows(run1.fact), rows(run2.fact)
    before_ids = {r[0] for r in before if r[0] is not None}
    # Target rows are never dropped: each keeps its place or is replaced by a newer version.
    kept = [r for r in after if r[-1] == R1]
    replaced_or_new = [r for r in after if r[-1] == R2]
    assert len(kept) + sum(1 for r in replaced_or_new if r[0] in before_ids) == sum(1 for r in before if r[0] is not None)
    for r in replaced_or_new:
        if r[0] in before_ids:
            old_versions = [b[2] for b in before if b[0] == r[0]]
            assert any(v is not None and r[2] is not None and r[2] > v for v in old_versions)
    # Unseen ids are inserted once each.
    new_ids = [r[0] for r in replaced_or_new if r[0] is not None and r[0] not in before_ids]
    assert len(new_ids) == len(set(new_ids))
    assert len(job.table.versions()) == 2


def test_results_do_not_depend_on_session_settings(spark, small_inputs, first_load):
    """The fact rows are the same under another session time zone and with ANSI mode off."""
    from ledgerloom.plans.fact import build_fact_rows
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        fact = build_fact_rows(small_inputs, FactConfig(run_ts=R1), R1)
        found = rows(fact)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert found == rows(first_load[1].fact)
