"""Overlapping periods turned into one timeline per key, compared day by day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerloom.config import FactConfig
from ledgerloom.jobs.common import inputs
from ledgerloom.jobs.lookups import fanout_rows
from ledgerloom.operators.intervals import latest_start_timeline
from ledgerloom.plans.dimensions import part_version_timeline
from ledgerloom.plans.enrich import enrich_transactions
from ledgerloom.plans.fact import stage_dimensions
from ledgerloom.plans.transactions import REPORT_TIES, stage_transactions
from ledgerloom.sources.schemas import PART_KEY

DAY_0 = dt.date(1969, 12, 20)


def day(n: int) -> dt.date:
    return DAY_0 + dt.timedelta(days=n)


def test_timeline_holds_the_latest_start_on_each_day(spark):
    rng = random.Random(5)
    rows = []
    for key in "abcdefgh":
        for _ in range(rng.choice([1, 4, 12])):
            start = rng.randrange(30)
            rows.append((key, day(start), day(start + rng.randrange(-1, 20)), rng.choice([None, "", "x", "y"])))
    rows += rows[:5] + [("n", None, day(3), "x"), ("n", day(3), None, "x"), ("o", dt.date(1, 1, 1), dt.date(9999, 12, 31), "all")]
    df = spark.createDataFrame(rows, "k string, a date, b date, v string")
    found = sorted(tuple(r) for r in latest_start_timeline(df, ["k"], "a", "b", "v")
                   .select("k", "valid_from", "valid_to", "a", "v").collect())
    expected = []
    for key in "abcdefgh":
        last = None
        for d in map(day, range(60)):
            valid = [r for r in rows if r[0] == key and r[1] <= d < r[2]]
            best = min(valid, key=lambda r: (-r[1].toordinal(), r[3] is None, r[3] or "")) if valid else None
            holder = best and (best[1], best[3])
            if holder and holder == last:
                expected[-1][2] = d + dt.timedelta(days=1)
            elif holder:
                expected.append([key, d, d + dt.timedelta(days=1), *holder])
            last = holder
    expected.append(["o", dt.date(1, 1, 1), dt.date(9999, 12, 31), dt.date(1, 1, 1), "all"])
    assert found == [tuple(r) for r in expected]


def test_null_part_keys_and_their_text_are_one_part(spark):
    schema = ", ".join(f"{c} string" for c in PART_KEY) + ", part_desc string, effective_in_date date, effective_out_date date"
    parts = spark.createDataFrame([(None, "b", "s", None, "old", day(0), day(9)), ("NULL", "b", "s", None, "new", day(3), day(5))], schema)
    found = part_version_timeline(parts).orderBy("valid_from").collect()
    assert [(r.part_prefix_num, r.part_desc, r.valid_from, r.valid_to) for r in found] == [
        (None, "old", day(0), day(3)), (None, "new", day(3), day(5)), (None, "old", day(5), day(9))]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fact_lookup_keeps_what_resolving_all_matches_keeps(spark, request, folder):
    """The timeline gives each message version the delivery and part version that remain when every
    match is joined first and the best one kept afterwards."""
    source = request.getfixturevalue(folder)
    ins, cfg = inputs(spark, source), FactConfig()
    staged = stage_transactions(ins["txn_messages"], cfg, REPORT_TIES, raw_parts=False)
    found = enrich_transactions(staged, stage_dimensions(ins, cfg, None), cfg)
    columns = ["object_storage_id", "txn_last_update_timestamp", *[f"{c}_clean" for c in PART_KEY], "txn_rule_code",
               "ingest_ts", "part_effective_in_date"]
    rows = lambda df: sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
    assert rows(found) == rows(fanout_rows(spark, source))


def test_timeline_never_broadcasts_its_blocks(spark, tmp_path):
    """A period is cut into many blocks, so the stored size of the versions says little about them."""
    spark.createDataFrame([("k", day(0), day(9), "x"), ("k", day(3), day(5), "y")], "k string, a date, b date, v string").write.parquet(
        str(tmp_path / "versions"))
    timeline = latest_start_timeline(spark.read.parquet(str(tmp_path / "versions")), ["k"], "a", "b", "v")
    assert "Broadcast" not in timeline._jdf.queryExecution().executedPlan().toString()
    assert timeline.count() == 3
