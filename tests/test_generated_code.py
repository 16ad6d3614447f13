"""Money arithmetic: what it costs in generated code, and differences to the ninth place."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.money import divide_exact, minus, times_rate
from ledgerloom.operators.joins import BROADCAST_BYTES, fits_broadcast, memory_bytes

COMPILED = 8000  # bytes; the Java compiler leaves longer methods to the interpreter


def largest_method(df) -> int:
    debug = getattr(getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    plan = df._jdf.queryExecution().executedPlan()
    return max(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", debug.codegenString(plan))))


def test_money_is_compiled(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(10).select(*[F.col("id").cast("decimal(38,9)").alias(f"c{i}") for i in range(6)])
        df = rows.select(*[times_rate(f"c{i}", f"c{i + 1}").alias(f"p{i}") for i in range(5)], divide_exact("c0", "c1").alias("q"))
        assert 0 < largest_method(df) < COMPILED
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_short_and_long_division_agree(spark):
    cases = [("0.000000001", 2), ("0.000000005", 10), ("-1.000000015", 10), ("9999999999999.999999999", 999999999), ("10000000000000", 3),
             ("1", 0), ("7", -3), ("99999999999999999999999999999.999999999", 1), ("1.5", 10 ** 12)]
    rows = spark.createDataFrame([(Decimal(v), u) for v, u in cases], "v decimal(38,9), u long")
    for v, u, q in rows.select("v", "u", divide_exact("v", "u").alias("q")).collect():
        if not u:
            assert q is None
            continue
        nanos, by = abs(int(v.scaleb(9))), abs(u)
        want = (2 * nanos + by) // (2 * by) * (1 if (v < 0) == (u < 0) else -1)
        assert int(q.scaleb(9)) == want, (v, u, q)


def test_difference_keeps_nine_places(spark):
    row = spark.sql("SELECT CAST(1.000000005 AS DECIMAL(38,9)) a, CAST(0.000000001 AS DECIMAL(38,9)) b, CAST(NULL AS DECIMAL(38,9)) n")
    assert row.select(minus("a", "b"), minus("a", "n")).first() == (Decimal("1.000000004"), None)


def test_wide_tables_are_not_broadcast_by_row_count(spark):
    rows = spark.range(3000)
    wide = rows.select(*[F.col("id").alias(f"c{i}") for i in range(100)])
    assert fits_broadcast(rows, 10_000, stored_bytes=1_000_000)
    assert not fits_broadcast(wide, 10_000, stored_bytes=1_000_000)


def test_compressed_tables_are_measured_as_they_are_in_memory(spark):
    rows = spark.range(600_000).select("id", F.lit("x").alias("text"))
    assert memory_bytes(rows, 1_000_000) > 0.8 * BROADCAST_BYTES
    assert memory_bytes(rows.limit(10), 1_000_000) == 1_000_000
