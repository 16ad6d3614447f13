"""Strict-format fields: malformed values are listed before a run and stop the fact run."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.jobs import quality
from ledgerloom.plans.fact import FactJob
from ledgerloom.sources.store import shared_dir
from ledgerloom.sources.tables import read_inputs, read_table


@pytest.fixture(scope="module")
def corrupted_dir(spark, small_dir):
    """A copy of the small tables in which three eligible messages carry malformed strict
    fields.  The corruption is made up for this test."""
    out = tempfile.mkdtemp(prefix="strict-")
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        if not path.endswith("txn_messages.parquet"):
            shutil.copy(path, out)
    msgs = read_table(spark, small_dir, "txn_messages")
    ranked = msgs.withColumn("_n", F.row_number().over(Window.orderBy("ingest_ts", "object_storage_id")))
    eligible = (F.trim("status") == "PROCESSED") & F.col("source_business_date").isNotNull() & (F.trim("txn_rule_code") == "51")
    target = ranked.where(eligible).select("_n").orderBy("_n").limit(3).collect()
    n1, n2, n3 = [r._n for r in target]
    bad = ranked.withColumns({
        "unit_current_work_std_num": F.when(F.col("_n") == n1, F.lit(" 12.5")).otherwise(F.col("unit_current_work_std_num")),
        "price_last_changed_date": F.when(F.col("_n") == n2, F.lit("2025-02-30")).otherwise(F.col("price_last_changed_date")),
        "txn_timestamp_cdate": F.when(F.col("_n") == n3, F.lit("2025-08-23")).otherwise(F.col("txn_timestamp_cdate")),
    }).drop("_n")
    bad.write.parquet(os.path.join(out, "txn_messages.parquet"))
    return out


def test_violations_are_listed(spark, corrupted_dir):
    got = sorted((r.field, r.value) for r in quality.strict_field_violations(spark, corrupted_dir).collect())
    assert got == [("price_last_changed_date", "2025-02-30"), ("txn_timestamp_cdate", "2025-08-23"),
                   ("unit_current_work_std_num", " 12.5")]


def test_fact_run_stops_and_publishes_nothing(spark, corrupted_dir):
    job = FactJob(spark, f"{shared_dir(spark)}/ledgerloom-tests/{uuid.uuid4().hex}")
    with pytest.raises(Exception, match="unreadable"):
        job.run(read_inputs(spark, corrupted_dir), FactConfig(run_ts=dt.datetime(2025, 7, 1)), run_id="bad")
    assert job.current() is None
