"""Jobs without an SQL statement, checked against brute-force computations in Python
on the small tables, or by held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_key, key_text
from ledgerloom.jobs import graph, models, quality, reports, sketches
from ledgerloom.jobs.common import messages, staged_messages
from ledgerloom.jobs.lookups import usd_values
from ledgerloom.jobs.reports import _with_rates
from ledgerloom.sources.schemas import PART_KEY


def test_part_families_match_union_find(spark, small_dir):
    links = graph.part_links(messages(spark, small_dir), __import__("ledgerloom.config", fromlist=["FactConfig"]).FactConfig())
    edges = [(r.src, r.dst) for r in links.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.part: (r.family, r.family_size) for r in graph.part_reference_components(spark, small_dir).collect()}
    assert got == expected


def test_large_family_is_spread_over_tasks(spark):
    edges = spark.createDataFrame([e for i in range(1, 2000) for e in ((0, i), (i, 0))] + [(5000, 5001), (5001, 5000)], "src long, dst long")
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in fixed}
    try:
        for k, v in fixed.items():
            spark.conf.set(k, v)
        labels = graph.connected_components(edges, broadcast_rows=0, hot_rows=50)
        assert max(r["count"] for r in labels.groupBy(F.spark_partition_id()).count().collect()) < 1000
        assert {(r.v, r.label) for r in labels.collect()} == {(i, 0) for i in range(2000)} | {(5000, 5000), (5001, 5000)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_approx_distinct_parts_error_bound(spark, small_dir):
    got = {(r.plant, r.month): r.distinct_parts for r in sketches.approx_distinct_parts_by_plant_month(spark, small_dir).collect()}
    rows = messages(spark, small_dir)
    from ledgerloom.plans.transactions import eligible_messages
    from ledgerloom.config import FactConfig
    from ledgerloom.functions.text import trim
    exact = (eligible_messages(rows, FactConfig())
             .select(trim("plant").alias("plant"), F.trunc("source_business_date", "month").alias("month"),
                     *[clean_key(c).alias(c) for c in PART_KEY]).distinct()
             .groupBy("plant", "month").count().collect())
    for r in exact:
        est = got[(r.plant, r.month)]
        if r["count"] < 100:
            assert est == r["count"]
        else:
            assert abs(est - r["count"]) <= 0.05 * r["count"]


def test_quantiles_rank_error(spark, small_dir):
    got = {r.plant: r for r in sketches.approx_unit_cost_quantiles(spark, small_dir).collect()}
    vals = defaultdict(list)
    from ledgerloom.functions.text import trim
    for r in usd_values(_with_rates(spark, small_dir)).where(F.col("ep_usd").isNotNull()).select(
            trim("plant").alias("plant"), F.col("ep_usd").cast("double").alias("v")).collect():
        vals[r.plant].append(r.v)
    for plant, vs in vals.items():
        vs.sort()
        n = len(vs)
        g = got[plant]
        assert g.n == n
        for q, est in ((0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_part_keys_exact(spark, small_dir):
    rows = messages(spark, small_dir).select(key_text(*[clean_key(c) for c in PART_KEY]).alias("k")).collect()
    counts = Counter(r.k for r in rows)
    total = len(rows)
    expected = {k: c for k, c in counts.items() if c >= 0.01 * total}
    got = {r.part_key: r.est_rows for r in sketches.frequent_part_keys(spark, small_dir).collect()}
    assert got == expected


def test_running_balance_is_cumulative(spark, small_dir):
    out = sorted(map(tuple, reports.plant_part_running_balance(spark, small_dir).collect()), key=repr)
    running = {}
    by_key = defaultdict(list)
    for plant, part, day, net, bal in out:
        by_key[(plant, part)].append((day, net, bal))
    for series in by_key.values():
        total = 0
        for day, net, bal in sorted(series):
            total += net
            assert bal == total


def test_top_parts_rank_order(spark, small_dir):
    out = reports.top_parts_by_cost(spark, small_dir).collect()
    groups = defaultdict(list)
    for r in out:
        groups[(r.effective_plant_key, r.month)].append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 10
        assert all((a.abs_cost_usd, b.part_num) >= (b.abs_cost_usd, a.part_num) or a.abs_cost_usd > b.abs_cost_usd
                   for a, b in zip(rs, rs[1:]))


def test_column_profile_brute_force(spark, small_dir):
    prof = {r.column_name: r for r in quality.column_quality_profile(spark, small_dir).collect()}
    pdf = messages(spark, small_dir).select("plant", "part_base_num", "verification_crct_desc").toPandas()
    for col in pdf.columns:
        vals = list(pdf[col])
        r = prof[col]
        non_null = [v for v in vals if v is not None]
        assert r.rows == len(vals) and r.nulls == len(vals) - len(non_null)
        assert r.empty == sum(v == "" for v in non_null)
        assert r.blank == sum(v != "" and v.strip() == "" for v in non_null)
        assert r.padded == sum(v.strip() != "" and v != v.strip() for v in non_null)
        assert r.with_nul == sum("\x00" in v for v in non_null)
        assert r.distinct_values == len(set(non_null))


def test_reconciliation_laws(spark, small_dir):
    for r in quality.message_reconciliation(spark, small_dir).collect():
        assert r.received >= r.eligible >= r.deduplicated >= r.in_fact >= 0
        assert r.duplicates_dropped == r.eligible - r.deduplicated


def test_correction_model_scores_every_transaction(spark, small_dir):
    scored = models.correction_likelihood_model(spark, small_dir)
    n = staged_messages(spark, small_dir).count()
    rows = scored.select("label", "held_out", "correction_score").collect()
    assert len(rows) == n and all(0.0 <= r.correction_score <= 1.0 for r in rows)
    held = [r for r in rows if r.held_out]
    train = [r for r in rows if not r.held_out]
    base = sum(r.label for r in train) / len(train)
    eps = 1e-9

    def logloss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(logloss(r.correction_score, r.label) for r in held) / len(held)
    base_loss = sum(logloss(base, r.label) for r in held) / len(held)
    # The held-out loss is no worse than predicting the training base rate (small slack).
    assert model_loss <= base_loss + 0.05


def test_anomaly_flags_use_robust_z(spark, small_dir):
    out = models.unit_cost_anomaly_flags(spark, small_dir).collect()
    for r in out:
        if r.is_anomaly:
            assert r.history >= 5 and abs(r.robust_z) > 3.5


def test_part_validity_overlaps_brute_force(spark, odd_dir):
    from ledgerloom.jobs.common import staged_dimension
    rows = staged_dimension(spark, odd_dir, "part_master").where(
        F.col("effective_in_date").isNotNull() & F.col("effective_out_date").isNotNull()).collect()
    expected = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            ka, kb = tuple(a[c] for c in PART_KEY), tuple(b[c] for c in PART_KEY)
            if ka != kb or not (a.effective_in_date < b.effective_out_date and b.effective_in_date < a.effective_out_date):
                continue
            order = lambda r: (r.effective_in_date, r.site_code or "", r.part_desc or "", r.effective_out_date, r.part_num or "")
            x, y = (a, b) if order(a) <= order(b) else (b, a)
            expected.append(("|".join(v or "" for v in ka), x.site_code, x.effective_in_date, x.effective_out_date,
                             y.site_code, y.effective_in_date, y.effective_out_date))
    got = [tuple(r) for r in quality.part_validity_overlaps(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
