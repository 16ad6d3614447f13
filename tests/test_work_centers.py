"""Worked example of staged work centers; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans.dimensions import stage_work_centers

OLD, NEW = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
COLUMNS = ["site_code", "dept_code", "work_center", "universal_id", "zone_process_coach", "workcenter_name",
           "part_base_num", "part_prefix_num", "part_suffix_num", "snapshot_date"]


def test_newest_load_with_padded_departments_and_canonical_ids(spark):
    rows = [
        (" P1 ", " 12", "W1 ", "0042", "Coach", "Press", "B", "A", "C", NEW),
        ("P1", "12AB", "W2", "TBD", None, "Paint", "B", "A", "C", NEW),
        ("P1", "12345", "W3", "123", "", "Body", "B", "A", "C", NEW),
        ("P1", "7", "W9", "1", "Gone", "Old load", "B", "A", "C", OLD),
    ]
    schema = ", ".join(f"{c} {'date' if c == 'snapshot_date' else 'string'}" for c in COLUMNS)
    staged = stage_work_centers(spark.createDataFrame(rows, schema))
    got = {(r["site_code"], r["dept_code"], r["work_center"], r["universal_id"], r["zone_process_coach"]) for r in staged.collect()}
    assert got == {("P1", "0012", "W1", "0000000042", "Coach"), ("P1", "12AB", "W2", None, None), ("P1", "12345", "W3", "0000000123", "")}
