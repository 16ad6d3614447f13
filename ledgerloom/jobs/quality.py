"""Data-quality and audit jobs: reconciliation through the job's stages, feed health,
dimension coverage and ambiguity, and checks that a run can proceed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.config import FactConfig
from ledgerloom.functions.parse import (
    DECIMAL_PATTERN, safe_date, safe_decimal, text_timestamp,
)
from ledgerloom.functions.text import WHITESPACE, NUL, clean_key, key_text, null_sentinel, trim
from ledgerloom.jobs.common import messages, staged_dimension, staged_messages
from ledgerloom.jobs.lookups import KW, fanout_rows
from ledgerloom.operators.dedup import content_hash
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.enrich import PART_JOIN_KEY, part_lookup_date, rate_lookup_table, with_part_join_key
from ledgerloom.plans.transactions import CLEAN_PART_KEY, REPORT_TIES, delivery_key, eligible_messages as eligible_rows, latest_delivery
from ledgerloom.sources.schemas import PART_KEY
from ledgerloom.sources.tables import input_schema_report, read_table

MONTH = "month"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def message_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message counts per raw plant and business day through each stage of the job.

    Each stage contributes tagged rows to one union, and a single aggregate counts them,
    so no stage output is joined to another.
    """
    cfg = FactConfig()
    msgs = messages(spark, source_dir)
    elig = eligible_rows(msgs, cfg)
    zero, one = F.lit(0), F.lit(1)

    def tag(df: DataFrame, received, eligible, dedup, fact) -> DataFrame:
        return df.select(trim("plant").alias("plant"), F.col("source_business_date").alias("business_date"),
                         received.alias("r"), eligible.alias("e"), dedup.alias("d"), fact.alias("f"))

    survivors = fanout_rows(spark, source_dir)
    stages = _union_all([
        tag(msgs, one, zero, zero, zero),
        tag(elig, zero, one, zero, zero),
        tag(latest_delivery(elig, REPORT_TIES), zero, zero, one, zero),
        tag(survivors, zero, zero, zero, one),
    ])
    agg = stages.groupBy("plant", "business_date").agg(
        F.sum("r").cast("bigint").alias("received"), F.sum("e").cast("bigint").alias("eligible"),
        F.sum("d").cast("bigint").alias("deduplicated"), F.sum("f").cast("bigint").alias("in_fact"))
    return agg.withColumn("duplicates_dropped", F.col("eligible") - F.col("deduplicated"))


def redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions delivered more than once, per plant and month of first landing."""
    msgs = messages(spark, source_dir)
    vkey = [c.alias(f"_k{i}") for i, c in enumerate(delivery_key(raw_parts=True))]
    row_hash = F.struct(content_hash(msgs), F.hash(*[part for c in msgs.columns for part in (F.col(c).isNull(), F.col(c))]))
    per_version = msgs.select(*vkey, "ingest_ts", trim("plant").alias("plant"), row_hash.alias("_row")).groupBy(
        *[f"_k{i}" for i in range(len(vkey))]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("_row").alias("distinct_rows"),
        F.min(F.struct("ingest_ts", "plant")).alias("first"))
    return per_version.groupBy(F.col("first.plant").alias("plant"), F.trunc(F.col("first.ingest_ts"), "month").alias(MONTH)).agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("n") > 1).alias("redelivered"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
        F.sum(F.col("n") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"))


def late_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing lag after the business date per plant and business month.

    The lower median comes from a per-group histogram of lag days (a bounded range), so
    no group's values are ever collected in one place.
    """
    rows = messages(spark, source_dir).where(F.col("source_business_date").isNotNull()).select(
        trim("plant").alias("plant"), F.trunc("source_business_date", "month").alias(MONTH),
        F.datediff(F.to_date("ingest_ts"), F.col("source_business_date")).alias("lag"))
    hist = rows.groupBy("plant", MONTH, "lag").agg(F.count(F.lit(1)).alias("n"))
    g = Window.partitionBy("plant", MONTH)
    running = Window.partitionBy("plant", MONTH).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"total": F.sum("n").over(g), "cum": F.sum("n").over(running)})
    median = F.min(F.when(F.col("cum") >= F.ceil(F.col("total") / 2), F.col("lag")))
    return hist.groupBy("plant", MONTH).agg(
        F.sum("n").cast("bigint").alias("rows"), F.max("lag").cast("int").alias("max_lag_days"),
        F.sum(F.when(F.col("lag") > 7, F.col("n")).otherwise(0)).cast("bigint").alias("late_7"),
        F.sum(F.when(F.col("lag") > 30, F.col("n")).otherwise(0)).cast("bigint").alias("late_30"),
        median.cast("int").alias("median_lag_days"))


def _hit(dim: DataFrame) -> DataFrame:
    return dim.withColumn("_hit", F.lit(True))


def unmatched_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join keys of deduplicated transactions that find no row in each lookup."""
    cfg = FactConfig()
    txns = with_part_join_key(staged_messages(spark, source_dir), CLEAN_PART_KEY, cfg).withColumn(
        "part_lookup_date", part_lookup_date(cfg))
    base_cols = [*PART_JOIN_KEY, *CLEAN_PART_KEY, "effective_plant_key", "effective_dept_key",
                 "work_center_num_clean", "part_lookup_date", "business_event_effective_date",
                 *[f"{r}_currency_code" for r in cfg.roles]]
    txns = txns.select(*base_cols)
    out = []

    def unmatched(name: str, joined: DataFrame, key: Column) -> None:
        out.append(joined.where(F.col("_hit").isNull()).select(F.lit(name).alias("lookup"), key.alias("key_text")))

    pm = staged_dimension(spark, source_dir, "part_master")
    pm = with_part_join_key(pm, PART_KEY, cfg, names=[f"_pm{i}" for i in range(4)]).select(
        *[f"_pm{i}" for i in range(4)], "effective_in_date", "effective_out_date")
    pm = _hit(pm.distinct())
    extra = (F.col("part_lookup_date") >= F.col("effective_in_date")) & (F.col("part_lookup_date") < F.col("effective_out_date"))
    # A transaction with any match gets only matched rows, so a NULL marker means no match.
    unmatched("part", lookup_join(txns, pm, PART_JOIN_KEY, [f"_pm{i}" for i in range(4)], extra, **KW),
              key_text(*CLEAN_PART_KEY))

    pp = staged_dimension(spark, source_dir, "part_plant")
    pp = _hit(with_part_join_key(pp, PART_KEY, cfg, names=[f"_pp{i}" for i in range(4)])
              .select(F.col("site_code").alias("_pp_site"), *[f"_pp{i}" for i in range(4)]).distinct())
    unmatched("part_plant", lookup_join(txns, pp, ["effective_plant_key", *PART_JOIN_KEY], ["_pp_site", *[f"_pp{i}" for i in range(4)]], **KW),
              key_text("effective_plant_key", *CLEAN_PART_KEY))

    sites = _hit(staged_dimension(spark, source_dir, "sites").select(F.col("site_code").alias("_s")).distinct())
    unmatched("site", lookup_join(txns, sites, ["effective_plant_key"], ["_s"], **KW), key_text("effective_plant_key"))
    plants = _hit(staged_dimension(spark, source_dir, "plants").select(F.col("site_code").alias("_p")).distinct())
    unmatched("plant", lookup_join(txns, plants, ["effective_plant_key"], ["_p"], **KW), key_text("effective_plant_key"))
    depts = _hit(staged_dimension(spark, source_dir, "departments").select(
        F.col("site_code").alias("_ds"), F.col("scrap_dept").alias("_dk")).distinct())
    unmatched("department", lookup_join(txns, depts, ["effective_plant_key", "effective_dept_key"], ["_ds", "_dk"], **KW),
              key_text("effective_plant_key", "effective_dept_key"))
    wcs = _hit(staged_dimension(spark, source_dir, "work_centers").select(
        F.col("site_code").alias("_ws"), F.col("work_center").alias("_wc"), F.col("dept_code").alias("_wd")).distinct())
    unmatched("work_center", lookup_join(txns, wcs, ["effective_plant_key", "work_center_num_clean", "effective_dept_key"],
                                         ["_ws", "_wc", "_wd"], **KW),
              key_text("effective_plant_key", "work_center_num_clean", "effective_dept_key"))
    rates = rate_lookup_table(staged_dimension(spark, source_dir, "fx_rates"))
    for role in cfg.roles:
        dim = _hit(rates.select(F.col("currency").alias("_rc"), F.col("effective_date").alias("_rf"),
                                F.col("effective_out").alias("_rt")))
        left = txns.withColumn("_code", trim(f"{role}_currency_code"))
        extra = (F.col("business_event_effective_date") >= F.col("_rf")) & (F.col("business_event_effective_date") < F.col("_rt"))
        unmatched(f"rate_{role}", lookup_join(left, dim, ["_code"], ["_rc"], extra, **KW), key_text("_code"))
    return _union_all(out).groupBy("lookup", "key_text").agg(F.count(F.lit(1)).alias("txns"))


def dimension_fanout_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension join keys that match more than one staged row."""
    def fanout(name: str, df: DataFrame, *key: str | Column) -> DataFrame:
        """Groups by the key columns themselves: a missing code and an empty one are different keys."""
        parts = [F.col(c).alias(f"_k{i}") if isinstance(c, str) else c.alias(f"_k{i}") for i, c in enumerate(key)]
        names = [f"_k{i}" for i in range(len(parts))]
        return df.select(*parts).groupBy(*names).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2).select(
            F.lit(name).alias("dimension"), key_text(*names).alias("key_text"), "rows")

    sentinel_key = [null_sentinel(c) for c in PART_KEY]
    return _union_all([
        fanout("part_master", staged_dimension(spark, source_dir, "part_master"), *sentinel_key),
        fanout("part_plant", staged_dimension(spark, source_dir, "part_plant"), "site_code", *sentinel_key),
        fanout("sites", staged_dimension(spark, source_dir, "sites"), "site_code"),
        fanout("plants", staged_dimension(spark, source_dir, "plants"), "site_code"),
        fanout("departments", staged_dimension(spark, source_dir, "departments"), "site_code", "scrap_dept"),
        fanout("work_centers", staged_dimension(spark, source_dir, "work_centers"), "site_code", "work_center", "dept_code"),
    ])


def overlapping_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate series whose raw codes differ but trim to the same code, with overlapping
    intervals.  Intervals are chained per raw code; the pair join is on the trimmed code
    and keeps only overlapping pairs of different raw codes."""
    cfg = FactConfig()
    rates = read_table(spark, source_dir, "fx_rates").select(F.col("currency").alias("raw"), "effective_date").distinct()
    w = Window.partitionBy("raw").orderBy("effective_date")
    iv = rates.withColumn("end", F.coalesce(F.lead("effective_date").over(w), F.lit(cfg.open_interval_end))).withColumn(
        "code", trim("raw"))
    a = iv.select(*[F.col(c).alias(f"a_{c}") for c in iv.columns])
    b = iv.select(*[F.col(c).alias(f"b_{c}") for c in iv.columns])
    pairs = a.join(b, (F.col("a_code") == F.col("b_code")) & (F.col("a_raw") < F.col("b_raw"))
                   & (F.col("a_effective_date") < F.col("b_end")) & (F.col("b_effective_date") < F.col("a_end")))
    return pairs.select(F.col("a_code").alias("currency"), F.col("a_raw").alias("raw_a"),
                        F.col("a_effective_date").alias("start_a"), F.col("b_raw").alias("raw_b"),
                        F.col("b_effective_date").alias("start_b"))


def part_master_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned part keys added, dropped or re-described between the two newest loads."""
    pm = read_table(spark, source_dir, "part_master")
    newest = pm.select(F.max("snapshot_date")).scalar()
    previous = pm.where(F.col("snapshot_date") < newest).select(F.max("snapshot_date")).scalar()
    rows = pm.where((F.col("snapshot_date") == newest) | (F.col("snapshot_date") == previous)).select(
        key_text(*[clean_key(c) for c in PART_KEY]).alias("part_key"), trim("part_desc").alias("desc"),
        (F.col("snapshot_date") == newest).alias("in_n"), (F.col("snapshot_date") == previous).alias("in_p"))
    per_desc = rows.groupBy("part_key", "desc").agg(F.max("in_n").alias("in_n"), F.max("in_p").alias("in_p"))
    per_key = per_desc.groupBy("part_key").agg(
        F.max("in_n").alias("in_n"), F.max("in_p").alias("in_p"),
        F.max(F.col("in_n") != F.col("in_p")).alias("differs"))
    change = (F.when(F.col("in_n") & ~F.col("in_p"), F.lit("added"))
              .when(F.col("in_p") & ~F.col("in_n"), F.lit("dropped"))
              .when(F.col("differs"), F.lit("changed")))
    return per_key.select("part_key", change.alias("change")).where(F.col("change").isNotNull())


def site_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site codes carrying more than one (name, country) across the two extracts."""
    sites = staged_dimension(spark, source_dir, "sites")
    agg = sites.groupBy("site_code").agg(
        F.count_distinct(F.struct("site_name", "country_alpha2")).alias("variants"),
        F.array_join(F.array_sort(F.collect_set("site_name")), " | ").alias("names"))
    return agg.where(F.col("variants") >= 2)


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, empty, blank, padded and NUL-bearing values of every string column."""
    msgs = messages(spark, source_dir)
    cols = [f.name for f in msgs.schema.fields if isinstance(f.dataType, StringType)]
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = msgs.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, v)"))
    # Values repeat, so each distinct one is counted first and examined once.
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    t = trim("v")
    ws_class = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"
    padded = F.col("v").rlike(f"^{ws_class}") | F.col("v").rlike(f"{ws_class}\\z")
    per_value = counts.select(
        "column_name", "v", "n",
        F.col("v").isNull().alias("is_null"), (F.col("v") == "").alias("is_empty"),
        ((F.col("v") != "") & (t == "")).alias("is_blank"),
        (padded & (t != "")).alias("is_padded"), F.col("v").contains(NUL).alias("has_nul"))
    n = F.col("n")
    return per_value.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("is_null"), n).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("is_empty"), n).otherwise(0)).cast("bigint").alias("empty"),
        F.sum(F.when(F.col("is_blank"), n).otherwise(0)).cast("bigint").alias("blank"),
        F.sum(F.when(F.col("is_padded"), n).otherwise(0)).cast("bigint").alias("padded"),
        F.sum(F.when(F.col("has_nul"), n).otherwise(0)).cast("bigint").alias("with_nul"),
        F.count("v").alias("distinct_values"),
        F.max(F.length("v")).cast("int").alias("max_length"))


def duplicate_merge_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids kept in more than one row after deduplication (the merge on id is ambiguous)."""
    rows = fanout_rows(spark, source_dir)
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("groups"), F.count_distinct("txn_last_update_timestamp").alias("versions"),
        F.max("txn_last_update_timestamp").alias("newest"))
    return agg.where(F.col("groups") >= 2)


def input_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared columns of every input table with presence and type checks."""
    return input_schema_report(spark, source_dir)


def part_validity_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of newest part-master rows of one cleaned part key with overlapping periods.

    Two periods overlap exactly when the later start lies inside both.  Each period is
    listed under the calendar years it covers (up to the latest start in the table), the
    join compares only periods sharing a year, and a pair is kept only in the year of its
    later start, so it appears once and no two periods of different years are compared.
    """
    pm = staged_dimension(spark, source_dir, "part_master").where(
        F.col("effective_in_date").isNotNull() & F.col("effective_out_date").isNotNull())
    last_start = pm.select(F.max("effective_in_date")).scalar()
    pm = pm.withColumn("_k", F.struct(*PART_KEY)).withColumn(
        "_order", F.struct("effective_in_date", "site_code", "part_desc", "effective_out_date", "part_num"))
    last_year = F.least(F.year(F.date_sub("effective_out_date", 1)), F.year(last_start))
    pm = pm.withColumn("_year", F.explode(F.sequence(F.year("effective_in_date"), F.greatest(F.year("effective_in_date"), last_year))))
    a = pm.select(*[F.col(c).alias(f"a_{c}") for c in pm.columns])
    b = pm.select(*[F.col(c).alias(f"b_{c}") for c in pm.columns])
    later_start = F.greatest("a_effective_in_date", "b_effective_in_date")
    pairs = a.join(b, F.col("a__k").eqNullSafe(F.col("b__k")) & (F.col("a__year") == F.col("b__year"))
                   & (F.col("a__order") < F.col("b__order"))
                   & (F.col("a_effective_in_date") < F.col("b_effective_out_date"))
                   & (F.col("b_effective_in_date") < F.col("a_effective_out_date"))
                   & (F.year(later_start) == F.col("a__year")))
    return pairs.select(
        key_text(*[F.col(f"a_{c}") for c in PART_KEY]).alias("part_key"),
        F.col("a_site_code").alias("site_a"), F.col("a_effective_in_date").alias("in_a"), F.col("a_effective_out_date").alias("out_a"),
        F.col("b_site_code").alias("site_b"), F.col("b_effective_in_date").alias("in_b"), F.col("b_effective_out_date").alias("out_b"))


def out_of_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that first landed after a newer version of the same id.

    For a version v, the greatest version that landed strictly earlier is a running
    maximum over the id's landing instants.  When it exceeds v it is the answer (it is
    the greatest newer version landed before v); otherwise no newer version landed
    earlier.  One sort per id, no pairs of versions are formed.
    """
    landed = messages(spark, source_dir).where(F.col("id").isNotNull() & F.col("txn_last_update_timestamp").isNotNull()).groupBy(
        "id", F.col("txn_last_update_timestamp").alias("version")).agg(F.min("ingest_ts").alias("landed"))
    per_instant = landed.groupBy("id", "landed").agg(F.max(F.struct("version", "landed")).alias("best"))
    earlier = Window.partitionBy("id").orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_instant.select("id", "landed", F.max("best").over(earlier).alias("before"))
    out = landed.join(prefix, ["id", "landed"]).where(F.col("before.version") > F.col("version"))
    return out.select("id", "version", "landed", F.col("before.version").alias("newer_version"),
                      F.col("before.landed").alias("newer_landed"))


def dimension_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct keys per load of each snapshot dimension."""
    def summary(name: str, key: list[Column]) -> DataFrame:
        df = read_table(spark, source_dir, name)
        newest = df.select(F.max("snapshot_date")).scalar()
        return df.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*key)).alias("keys")).select(
            F.lit(name).alias("dimension"), "snapshot_date", "rows", "keys",
            (F.col("snapshot_date") == newest).alias("is_newest"))

    return _union_all([
        summary("part_master", [clean_key(c) for c in PART_KEY]),
        summary("plants", [trim("site_code")]),
        summary("departments", [trim("site_code"), trim("scrap_dept")]),
        summary("work_centers", [trim("site_code"), trim("work_center"), trim("dept_code")]),
    ])


def strict_field_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible rows whose strict-format fields would stop the fact run."""
    rows = eligible_rows(messages(spark, source_dir), FactConfig())
    checks = [
        ("unit_current_work_std_num", F.col("unit_current_work_std_num").rlike(DECIMAL_PATTERN)
         & safe_decimal("unit_current_work_std_num", trimmed=False).isNotNull()),
        ("unit_budgted_work_std_num", F.col("unit_budgted_work_std_num").rlike(DECIMAL_PATTERN)
         & safe_decimal("unit_budgted_work_std_num", trimmed=False).isNotNull()),
        ("price_last_changed_date", safe_date("price_last_changed_date").isNotNull()),
        ("txn_timestamp_cdate", text_timestamp("txn_timestamp_cdate").isNotNull()),
    ]
    failing = [F.when(F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False)), F.struct(F.lit(c).alias("field"), F.col(c).alias("value")))
               for c, ok in checks]
    return rows.select("id", "object_storage_id", "ingest_ts", F.explode(F.array_compact(F.array(*failing))).alias("f")).select(
        "id", "object_storage_id", "ingest_ts", "f.field", "f.value")
