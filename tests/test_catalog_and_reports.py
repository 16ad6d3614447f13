"""Fact runs through catalog tables, and the reports and changes of runs, checked row by row."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.jobs.common import FACT_SUMMARY_COLUMNS, inputs, landed_early
from ledgerloom.plans.fact import FactJob
from ledgerloom.plans.transactions import eligible_messages
from ledgerloom.sources.store import shared_dir
from ledgerloom.sources.tables import SchemaError

R1 = dt.datetime(2025, 7, 1, 6, 0, 0)
R2 = dt.datetime(2025, 10, 4, 6, 0, 0)


def new_root(spark) -> str:
    return f"{shared_dir(spark)}/ledgerloom-tests/{uuid.uuid4().hex}"


def rows(df):
    return sorted((tuple(r) for r in df.select(*FACT_SUMMARY_COLUMNS).collect()), key=repr)


def test_missing_pass_through_column_stops_a_run_before_staging(spark, small_dir):
    ins = inputs(spark, small_dir)
    job = FactJob(spark, new_root(spark))
    with pytest.raises(SchemaError, match="carrier_code"):
        job.run({**ins, "txn_messages": ins["txn_messages"].drop("carrier_code")}, FactConfig(run_ts=R1), run_id="1")
    assert job.table._fs.list_dirs(f"{job.root}/_staging/1") == []


@pytest.fixture(scope="module")
def two_runs(spark, small_dir):
    ins = inputs(spark, small_dir)
    job = FactJob(spark, new_root(spark))
    job.run(landed_early(ins), FactConfig(run_ts=R1), run_id="1", report=True)
    job.run(ins, FactConfig(run_ts=R2), run_id="2", report=True)
    return ins, job


def test_reports_match_the_stored_rows(spark, two_runs):
    ins, job = two_runs
    first, second = job.reports().orderBy("version").collect()
    before, after = rows(job.table.read(1)), rows(job.table.read(2))
    assert (first.inserted, first.replaced, first.unchanged, first.fact_rows) == (len(before), 0, 0, len(before))
    assert second.received == ins["txn_messages"].count()
    assert second.eligible == eligible_messages(ins["txn_messages"], FactConfig()).count()
    assert second.unchanged == sum(r[-1] == R1 for r in after)
    assert second.replaced == len(before) - second.unchanged
    assert second.inserted == len(after) - len(before) and second.fact_rows == len(after)
    for r in (first, second):
        assert r.received >= r.eligible >= r.deduplicated >= r.source_rows
    # Asking again for a finished run's report leaves it as it is.
    job.run(ins, FactConfig(run_ts=R2), run_id="2", report=True)
    assert job.reports().count() == 2
