"""Cleaning, typing, money and business-rule expressions on hand-built rows.

The rows are made up for these tests; they include padding, NUL characters, blanks and
malformed numbers and dates as the source systems send them.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import money, parse, rules, text

NUL = "\x00"

STRING_CASES = [
    # raw, clean_key, blank_to_null, pad_code, department_key, canonical_id
    (" AB ", "AB", "AB", "AB", "AB", None),
    ("", None, None, "", None, None),
    ("   ", None, "", "", "", None),
    (NUL + NUL, None, None, NUL + NUL, None, None),
    ("A" + NUL + "B", "AB", "A" + NUL + "B", "A" + NUL + "B", "A" + NUL + "B", None),
    ("A " + NUL, "A ", "A " + NUL, "A " + NUL, "A " + NUL, None),
    (" 42 ", "42", "42", "0042", "0042", "0000000042"),
    ("12" + NUL, "12", "12" + NUL, "12" + NUL, "12" + NUL, None),
    ("00042", "00042", "00042", "00042", "00042", "0000000042"),
    ("-5", "-5", "-5", "00-5", "00-5", "00000000-5"),
    ("1.0", "1.0", "1.0", "1.0", "1.0", None),
    ("12345678901", "12345678901", "12345678901", "12345678901", "12345678901", "1234567890"),
    ("NULL", "NULL", "NULL", "NULL", "NULL", None),
    (None, None, None, None, None, None),
]


def test_string_cleaners(spark):
    df = spark.createDataFrame([(c[0],) for c in STRING_CASES], "raw string")
    got = df.select(
        "raw", text.clean_key("raw"), text.blank_to_null("raw"), text.pad_code("raw"),
        text.department_key("raw"), text.canonical_id("raw"),
    ).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(STRING_CASES, key=repr)


def test_trim_strips_unicode_space_but_not_nul(spark):
    df = spark.createDataFrame([("\t x　 ",), (NUL + " x " + NUL,)], "raw string")
    assert [r[0] for r in df.select(text.trim("raw")).collect()] == ["x", NUL + " x " + NUL]


@pytest.mark.parametrize("raw,value", [
    (" 12 ", 12), ("-5", -5), ("+7", 7), ("0x1F", 31), ("-0x1F", -31), ("5.0", None), ("1e3", None),
    ("1,200", None), ("N/A", None), ("", None), ("12" + NUL, None), ("9223372036854775808", None), (None, None),
])
def test_safe_int(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(parse.safe_int("raw")).first()[0] == value


@pytest.mark.parametrize("raw,value", [
    ("19.4666", Decimal("19.466600000")), (" -1.5 ", Decimal("-1.500000000")), (".5", Decimal("0.500000000")),
    ("1e3", Decimal("1000.000000000")), ("1.2345678915", Decimal("1.234567892")),
    ("-1.2345678915", Decimal("-1.234567892")), ("1,200", None), ("$5", None), ("1.2.3", None),
    ("-", None), ("", None), ("N/A", None),
])
def test_safe_decimal(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(parse.safe_decimal("raw")).first()[0] == value


@pytest.mark.parametrize("raw,value", [
    ("2025-03-14", dt.date(2025, 3, 14)), (" 2025-3-4 ", dt.date(2025, 3, 4)), ("2025-02-30", None),
    ("14/03/2025", None), ("20250314", None), ("2025-13-01", None), ("", None),
])
def test_safe_date(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(parse.safe_date("raw")).first()[0] == value


def test_strict_date_fails_on_empty_text(spark):
    df = spark.createDataFrame([("",)], "raw string")
    with pytest.raises(Exception, match="unreadable date"):
        df.select(parse.strict_date("raw", "price_last_changed_date")).collect()
    ok = spark.createDataFrame([(None,), ("2025-01-02",)], "raw string")
    assert ok.select(parse.strict_date("raw", "x")).collect()[1][0] == dt.date(2025, 1, 2)


@pytest.mark.parametrize("raw,value", [
    ("2025-08-23-10.11.12.5", dt.datetime(2025, 8, 23, 10, 11, 12, 500000)),
    (" 2025-08-23-10.11.12.123456789 ", dt.datetime(2025, 8, 23, 10, 11, 12, 123456)),
    ("2025-08-23-10.11.12", dt.datetime(2025, 8, 23, 10, 11, 12)),
])
def test_text_timestamp(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(parse.strict_text_timestamp("raw", "t")).first()[0] == value


@pytest.mark.parametrize("raw", ["2025-08-23", "2025-02-30-10.11.12", "2025-08-23 10:11:12"])
def test_text_timestamp_strict_failure(spark, raw):
    df = spark.createDataFrame([(raw,)], "raw string")
    with pytest.raises(Exception, match="unreadable timestamp"):
        df.select(parse.strict_text_timestamp("raw", "txn_timestamp_cdate")).collect()


def test_strict_decimal_names_the_field(spark):
    df = spark.createDataFrame([(" 5",)], "raw string")
    with pytest.raises(Exception, match="unit_budgted_work_std_num"):
        df.select(parse.strict_decimal("raw", "unit_budgted_work_std_num")).collect()


def test_money_rounds_each_product_once(spark):
    df = spark.createDataFrame([(Decimal("1.234567891"), Decimal("0.123456789"), 1000)],
                               "a decimal(38,9), r decimal(38,9), q bigint")
    usd = money.times_rate("a", "r")
    row = df.select("q", usd.alias("usd"), money.times_quantity("a", "q").alias("ext")).withColumn(
        "ext_usd", money.times_quantity("usd", "q")).first()
    assert row.usd == Decimal("0.152415788")
    assert row.ext == Decimal("1234.567891000")
    assert row.ext_usd == Decimal("152.415788000")


def test_money_is_exact_over_the_whole_type(spark):
    draw, exact = random.Random(1), Context(prec=120, rounding=ROUND_HALF_UP)
    nine = lambda x: x.quantize(Decimal("1E-9"), context=exact)
    number = lambda digits: draw.choice([-1, 1]) * Decimal(draw.randrange(10 ** digits)).scaleb(-9, exact)
    rows = [(number(n), number(draw.randint(1, 47 - n)), draw.choice([-1, 1]) * draw.randrange(1, 10 ** draw.randint(1, 18)))
            for n in [draw.randint(9, 38) for _ in range(400)]]
    rows = [r for r in rows if abs(r[1]) < 10 ** 29 and abs(exact.multiply(r[0], r[1])) < 10 ** 29 - 1]
    df = spark.createDataFrame(rows, "a decimal(38,9), b decimal(38,9), u bigint")
    found = df.select("*", money.times_rate("a", "b").alias("p"), money.divide_exact("a", "u").alias("q")).collect()
    assert len(found) > 300
    for r in found:
        assert (r.p, r.q) == (nine(exact.multiply(r.a, r.b)), nine(exact.divide(r.a, Decimal(r.u))))


def test_money_fails_only_when_the_result_does_not_fit(spark):
    df = spark.createDataFrame([(Decimal(10) ** 20, Decimal(10) ** 9)], "a decimal(38,9), r decimal(38,9)")
    with pytest.raises(Exception, match="product beyond"):
        df.select(money.times_rate("a", "r")).collect()


def test_zero_padded_hexadecimal_is_read(spark):
    df = spark.createDataFrame([("0x" + "0" * 20 + "1F",), ("-0x0",), ("0x",)], "t string")
    assert [r[0] for r in df.select(parse.safe_int("t")).collect()] == [31, 0, None]


def test_divide_by_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.000000005"),), (Decimal("-0.000000005"),)], "v decimal(38,9)")
    assert [r[0] for r in df.select(money.divide_by("v", 10)).collect()] == [Decimal("1E-9"), Decimal("-1E-9")]


K = dt.date(2025, 8, 23)
BUDGET_CASES = [
    # rule, event, receipt, raw, part_plant value, rescaled, final
    ("80", K, K, "50", Decimal(7), Decimal(5), Decimal(5)),
    ("80", K, K + dt.timedelta(1), "50", Decimal(7), Decimal(50), Decimal(50)),
    ("80", K, K - dt.timedelta(1), "50", Decimal(7), None, Decimal(7)),
    ("80", K, None, "50", None, None, Decimal(0)),
    ("80", K + dt.timedelta(1), None, "50", Decimal(7), Decimal(50), Decimal(50)),
    ("80", K - dt.timedelta(1), None, "50", Decimal(7), Decimal(5), Decimal(5)),
    ("80", None, None, "50", Decimal(7), Decimal(5), Decimal(5)),
    ("80E", K + dt.timedelta(1), None, "50", Decimal(7), Decimal(5), Decimal(5)),
    ("51", None, None, "0", Decimal(7), Decimal(0), Decimal(7)),
]


def test_cutover_work_standard_and_fallback(spark):
    df = spark.createDataFrame(
        [c[:5] for c in BUDGET_CASES],
        "rule string, event date, receipt date, raw string, pp decimal(38,9)")
    budget = parse.strict_decimal("raw", "unit_budgted_work_std_num")
    rescaled = rules.cutover_work_standard("rule", budget, "event", "receipt", K)
    got = df.select("pp", rescaled.alias("r")).withColumn("f", rules.first_nonzero(F.col("r"), F.col("pp"))).collect()
    for case, row in zip(BUDGET_CASES, got):
        assert (row.r, row.f) == (case[5], case[6]), case


def test_plant_swap_and_signed_quantity(spark):
    df = spark.createDataFrame([("64", " P ", " Q "), ("64C", " P ", " Q "), (" 64 ", "P", "   ")],
                               "rule string, plant string, ship string")
    got = df.select(rules.effective_plant("rule", "plant", "ship"), rules.effective_ship_from("rule", "plant", "ship")).collect()
    assert [tuple(r) for r in got] == [("Q", "P"), ("P", "Q"), ("", "P")]
    q = spark.createDataFrame([("34", "5"), ("34", "-5"), ("34", "5.0"), ("51", "5")], "rule string, q string")
    got = q.select(rules.signed_quantity("rule", parse.safe_int("q"))).collect()
    assert [r[0] for r in got] == [-5, 5, None, 5]


def test_compose_part_number(spark):
    df = spark.createDataFrame([(None, "B", None), (None, None, None), ("A", "B", "C")], "p string, b string, s string")
    assert [r[0] for r in df.select(text.compose_part_number("p", "b", "s")).collect()] == ["-B-", "--", "A-B-C"]


def test_gate_by_rule(spark):
    df = spark.createDataFrame([("50", " AN "), (" 50", "X"), ("51", "AN")], "rule string, a string")
    assert [r[0] for r in df.select(rules.gate_by_rule("rule", "a")).collect()] == ["AN", "X", None]
