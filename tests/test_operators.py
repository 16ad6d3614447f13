"""Operators on hand-built tables: deduplication, snapshots, interval and as-of joins,
salted joins and the version-guarded upsert.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.operators.filters import latest_snapshot
from ledgerloom.operators.joins import lookup_join, salted_left_join
from ledgerloom.plans.dimensions import stage_fx_rates
from ledgerloom.plans.enrich import join_rates, join_part_master
from ledgerloom.plans.transactions import latest_delivery, with_clean_part_key

D = dt.date
TS = dt.datetime


def test_latest_snapshot_keeps_only_the_newest_load(spark):
    df = spark.createDataFrame([("A", D(2025, 1, 1)), ("B", D(2025, 2, 1)), ("C", D(2025, 2, 1))], "k string, snapshot_date date")
    assert sorted(r.k for r in latest_snapshot(df).collect()) == ["B", "C"]


def _msg(spark, rows):
    return spark.createDataFrame(rows, "object_storage_id string, txn_last_update_timestamp timestamp_ntz, "
                                 "part_prefix_num string, part_base_num string, part_suffix_num string, "
                                 "part_control_num string, txn_rule_code string, ingest_ts timestamp_ntz, id string")


def test_latest_delivery_keeps_raw_part_variants_apart(spark):
    v = TS(2025, 1, 1)
    df = _msg(spark, [
        ("o1", v, None, "A", None, None, "51", TS(2025, 1, 2), "x"),
        (" o1", v, None, "A", None, None, "51 ", TS(2025, 1, 3), "x"),
        ("o1", v, None, "A ", None, None, "51", TS(2025, 1, 4), "x"),
    ])
    got = latest_delivery(df).collect()
    assert len(got) == 2
    assert sorted(r.ingest_ts for r in got) == [TS(2025, 1, 3), TS(2025, 1, 4)]


def test_rate_intervals_and_asof_lookup(spark):
    rates = spark.createDataFrame([("EUR", D(2025, 1, 1), "1.1"), ("EUR", D(2025, 2, 1), " 1.2 "),
                                   ("EUR ", D(2025, 2, 1), "1.3")], "currency string, effective_date date, usd_ratio string")
    staged = stage_fx_rates(rates)
    rows = {(r.effective_date, r.usd_ratio): r.effective_out for r in staged.collect()}
    assert rows[(D(2025, 1, 1), Decimal("1.100000000"))] == D(2025, 2, 1)
    assert rows[(D(2025, 2, 1), Decimal("1.200000000"))] == D(9999, 12, 31)
    txns = spark.createDataFrame([(d, " EUR", "eur", None, None, None) for d in
                                  [D(2024, 12, 31), D(2025, 1, 31), D(2025, 2, 1), None]],
                                 "business_event_effective_date date, cusinv_currency_code string, ep_currency_code string, "
                                 "le_currency_code string, po_currency_code string, tp_currency_code string")
    txns = txns.withColumns({c: F.lit(None).cast("string") for c in
                             ["object_storage_id", "txn_rule_code", "part_prefix_num", "part_base_num",
                              "part_suffix_num", "part_control_num"]}).withColumn(
        "txn_last_update_timestamp", F.lit(None).cast("timestamp_ntz")).withColumn("ingest_ts", F.lit(None).cast("timestamp_ntz"))
    out = join_rates(txns, staged, FactConfig(), broadcast_rows=1000, hot_rows=1000).collect()
    by_date = {r.business_event_effective_date: (r.rate_cusinv, r.rate_ep) for r in out}
    assert by_date[D(2024, 12, 31)] == (None, None)
    assert by_date[D(2025, 1, 31)] == (Decimal("1.100000000"), None)
    # A same-day tie between the padded and the plain series takes the largest ratio.
    assert by_date[D(2025, 2, 1)] == (Decimal("1.300000000"), None)
    assert by_date[None] == (None, None)


def test_part_master_interval_and_null_safe_keys(spark):
    pm = spark.createDataFrame([
        ("P", "B", None, None, "desc", D(2025, 1, 1), D(2025, 2, 1)),
        ("P", "C", "NULL", None, "null text", D(2025, 1, 1), D(2025, 2, 1)),
        ("P", "E", None, None, "open", D(2025, 1, 1), None),
    ], "part_prefix_num string, part_base_num string, part_suffix_num string, part_control_num string, "
       "part_desc string, effective_in_date date, effective_out_date date")
    txns = spark.createDataFrame([
        ("P", "B", None, D(2025, 1, 1)), ("P", "B", None, D(2025, 2, 1)), ("P", "C", None, D(2025, 1, 15)),
        ("P", "E", None, D(2025, 1, 15)),
    ], "part_prefix_num string, part_base_num string, part_suffix_num string, business_event_effective_date date")
    txns = txns.withColumns({"part_control_num": F.lit(None).cast("string"), "txn_timestamp_cdate": F.lit(None).cast("string"),
                             "txn_last_update_timestamp": F.lit(None).cast("timestamp_ntz"),
                             "object_storage_id": F.lit("o"), "txn_rule_code": F.lit("51"),
                             "ingest_ts": F.lit(None).cast("timestamp_ntz")})
    out = join_part_master(with_clean_part_key(txns), pm, FactConfig(), broadcast_rows=100, hot_rows=100).collect()
    got = sorted((r.part_base_num, r.business_event_effective_date, r.part_desc) for r in out)
    assert got == [("B", D(2025, 1, 1), "desc"), ("B", D(2025, 2, 1), None), ("C", D(2025, 1, 15), "null text"),
                   ("E", D(2025, 1, 15), None)]


def test_salted_join_equals_broadcast_join(spark):
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id"), F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("x")).alias("n"))
    right = spark.range(0, 60).select(
        F.when(F.col("id") < 3, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("rk"),
        F.col("id").alias("rid"))
    plain = lookup_join(left, right, ["k"], ["rk"], broadcast_rows=1000, hot_rows=10)
    salted = salted_left_join(left, right, ["k"], ["rk"], None, hot_rows=100, spread=F.xxhash64("id"))
    a = sorted(map(tuple, plain.select("k", "id", "rid").collect()), key=repr)
    b = sorted(map(tuple, salted.select("k", "id", "rid").collect()), key=repr)
    assert a == b
    assert sum(1 for r in b if r[0] == "hot") == 1000 * 3
