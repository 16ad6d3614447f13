"""Enrichment of staged messages with every dimension (the fact job's twelve lookups).

Each dimension is first reduced to what the lookup needs.  Dimensions that can hold
several rows per key (sites with two names, departments listed twice, work centers with
one row per part, part-plant repeats) are resolved to one deterministic row per key
before the join, so the large side is never multiplied by them; any one of those rows
is an allowed answer, because the fact's final deduplication does not order by them.
Part versions are looked up in a timeline on which the latest validity start holds, so a
date finds one version at most.  Every lookup therefore returns each message exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.config import FactConfig, ROLE_AMOUNT_COLUMNS
from ledgerloom.functions.parse import DATE_PATTERN
from ledgerloom.functions.text import null_sentinel, trim
from ledgerloom.operators.joins import bounded_like, lookup_join, one_row_per_key
from ledgerloom.plans.dimensions import DEPARTMENT_ATTRIBUTES, PLANT_ATTRIBUTES, site_countries
from ledgerloom.plans.transactions import CLEAN_PART_KEY, row_spread
from ledgerloom.sources.schemas import INT_TEXT_COLUMNS, PART_KEY, PASS_THROUGH_COLUMNS, REF_PART_KEY

PART_JOIN_KEY = [f"_pk{i}" for i in range(4)]
# Message columns that no lookup reads and that the fact needs, all of them.
CARRIED = "_carried"
CARRIED_COLUMNS = {
    *PASS_THROUGH_COLUMNS, *REF_PART_KEY, *INT_TEXT_COLUMNS, *ROLE_AMOUNT_COLUMNS.values(), "id", "status", "source_business_date",
    "receipt_date", "unit_current_work_std_num", "unit_budgted_work_std_num", "disbursed_date", "rejected_date", "price_last_changed_date",
}


def part_lookup_date(cfg: FactConfig) -> Column:
    """Date at which a transaction looks up its part version: the event date, else the
    text timestamp if it reads as a plain date, else the version date, else a default."""
    t = trim("txn_timestamp_cdate")
    as_date = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))
    return F.coalesce(
        F.col("business_event_effective_date"),
        as_date,
        F.to_date(F.col("txn_last_update_timestamp")),
        F.lit(cfg.part_lookup_default_date),
    )


def with_part_join_key(df: DataFrame, cols: list[str], cfg: FactConfig, names: list[str] = PART_JOIN_KEY) -> DataFrame:
    """Null-safe, hashable part key: NULL written as the sentinel text."""
    sentinel = cfg.part_key_null_sentinel or "NULL"
    return df.withColumns({n: null_sentinel(c, sentinel) for n, c in zip(names, cols)})


def rate_lookup_table(rates: DataFrame) -> DataFrame:
    """Staged rates with same-day ties resolved to the largest ratio, so each
    (currency, date) finds at most one rate."""
    return rates.groupBy("currency", "effective_date", "effective_out").agg(F.max("usd_ratio").alias("usd_ratio"))


def join_part_master(txns: DataFrame, part_master: DataFrame, cfg: FactConfig,
                     valid: tuple[str, str] = ("effective_in_date", "effective_out_date"), **kw) -> DataFrame:
    """Part description and validity start of every version valid on the lookup date.  ``valid`` names
    the columns that bound a version (the second exclusive)."""
    left = with_part_join_key(txns, CLEAN_PART_KEY, cfg).withColumn("part_lookup_date", part_lookup_date(cfg))
    dim = with_part_join_key(
        part_master.select(*PART_KEY, "part_desc", F.col("effective_in_date").alias("part_effective_in_date"),
                           F.col(valid[0]).alias("_pm_from"), F.col(valid[1]).alias("_pm_to")),
        PART_KEY, cfg, names=[f"_pm{i}" for i in range(4)],
    ).drop(*PART_KEY)
    dim = bounded_like(dim, part_master)
    extra = (F.col("part_lookup_date") >= F.col("_pm_from")) & (F.col("part_lookup_date") < F.col("_pm_to"))
    out = lookup_join(left, dim, PART_JOIN_KEY, [f"_pm{i}" for i in range(4)], extra, spread=row_spread(txns), **kw)
    return out.drop(*[f"_pm{i}" for i in range(4)], "_pm_from", "_pm_to")


def join_part_plant(txns: DataFrame, part_plant: DataFrame, cfg: FactConfig, resolve: bool = True, **kw) -> DataFrame:
    """Cycle-check analyst and fallback budgeted standard of the plant's part record."""
    keys = [f"_pp{i}" for i in range(4)]
    dim = with_part_join_key(part_plant, PART_KEY, cfg, names=keys).select(
        F.col("site_code").alias("_pp_site"), *keys, "analyst_code", "budget_work_std")
    if resolve:
        dim = one_row_per_key(dim, ["_pp_site", *keys])
    dim = bounded_like(dim, part_plant)
    left = txns if PART_JOIN_KEY[0] in txns.columns else with_part_join_key(txns, CLEAN_PART_KEY, cfg)
    out = lookup_join(left, dim, ["effective_plant_key", *PART_JOIN_KEY], ["_pp_site", *keys],
                      spread=row_spread(txns), **kw)
    return out.drop("_pp_site", *keys)


def join_rates(txns: DataFrame, rates: DataFrame, cfg: FactConfig, date_col: str = "business_event_effective_date", **kw) -> DataFrame:
    """``rate_<role>`` for each currency role: the rate in force on the event date for
    the role's trimmed currency code.  The same small rate table serves all roles."""
    table = bounded_like(rate_lookup_table(rates), rates)
    out = txns
    for role in cfg.roles:
        code = f"_cur_{role}"
        dim = table.select(F.col("currency").alias(f"_r_{role}"), F.col("effective_date").alias(f"_r_from_{role}"),
                           F.col("effective_out").alias(f"_r_to_{role}"), F.col("usd_ratio").alias(f"rate_{role}"))
        dim = bounded_like(dim, table)
        out = out.withColumn(code, trim(f"{role}_currency_code"))
        extra = (F.col(date_col) >= F.col(f"_r_from_{role}")) & (F.col(date_col) < F.col(f"_r_to_{role}"))
        out = lookup_join(out, dim, [code], [f"_r_{role}"], extra, spread=row_spread(txns), **kw)
        out = out.drop(code, f"_r_{role}", f"_r_from_{role}", f"_r_to_{role}")
    return out


def join_site(txns: DataFrame, sites: DataFrame, countries: DataFrame, resolve: bool = True, **kw) -> DataFrame:
    """Site name and two- and three-letter country of the effective plant."""
    dim = site_countries(sites, countries).withColumnRenamed("site_code", "_site")
    if resolve:
        dim = one_row_per_key(dim, ["_site"])
    dim = bounded_like(dim, sites, countries)
    return lookup_join(txns, dim, ["effective_plant_key"], ["_site"], spread=row_spread(txns), **kw).drop("_site")


def join_plant(txns: DataFrame, plants: DataFrame, resolve: bool = True, **kw) -> DataFrame:
    """Plant-hierarchy attributes (prefixed ``hier_plant_``) of the effective plant."""
    dim = plants.select(F.col("site_code").alias("_plant"), *[F.col(c).alias(f"hier_plant_{c}") for c in PLANT_ATTRIBUTES])
    if resolve:
        dim = one_row_per_key(dim, ["_plant"])
    dim = bounded_like(dim, plants)
    return lookup_join(txns, dim, ["effective_plant_key"], ["_plant"], spread=row_spread(txns), **kw).drop("_plant")


def join_department(txns: DataFrame, departments: DataFrame, resolve: bool = True, **kw) -> DataFrame:
    """Department-hierarchy attributes (prefixed ``hier_dept_``) by plant and padded scrap
    department."""
    dim = departments.select(F.col("site_code").alias("_dept_site"), F.col("scrap_dept").alias("_dept_key"),
                             *[F.col(c).alias(f"hier_dept_{c}") for c in DEPARTMENT_ATTRIBUTES])
    if resolve:
        dim = one_row_per_key(dim, ["_dept_site", "_dept_key"])
    dim = bounded_like(dim, departments)
    return lookup_join(txns, dim, ["effective_plant_key", "effective_dept_key"], ["_dept_site", "_dept_key"],
                       spread=row_spread(txns), **kw).drop("_dept_site", "_dept_key")


def join_work_center(txns: DataFrame, work_centers: DataFrame, resolve: bool = True, **kw) -> DataFrame:
    """Universal id, process coach and name of the work center by plant, work center and
    department key."""
    dim = work_centers.select(
        F.col("site_code").alias("_wc_site"), F.col("work_center").alias("_wc"), F.col("dept_code").alias("_wc_dept"),
        F.col("universal_id").alias("wc_universal_id"), F.col("zone_process_coach").alias("wc_zone_process_coach"),
        F.col("workcenter_name").alias("wc_workcenter_name"))
    if resolve:
        dim = one_row_per_key(dim, ["_wc_site", "_wc", "_wc_dept"])
    dim = bounded_like(dim, work_centers)
    return lookup_join(txns, dim, ["effective_plant_key", "work_center_num_clean", "effective_dept_key"],
                       ["_wc_site", "_wc", "_wc_dept"], spread=row_spread(txns), **kw).drop("_wc_site", "_wc", "_wc_dept")


def enrich_transactions(txns: DataFrame, dims: dict[str, DataFrame], cfg: FactConfig, counted: DataFrame | None = None,
                        whole: bool = True) -> DataFrame:
    """Staged messages with every dimension attached; no row is lost or multiplied.  Where ``txns`` are not stored,
    frequent keys can be counted in ``counted`` (see ``lookup_keys``), which takes less work.

    The many columns that no lookup reads pass all of them as one value, so a lookup copies one value and not a
    hundred.  Texts go in an array: Spark counts each field of a struct as a column, and generates no code for joins
    of more than a hundred.  ``whole=False`` is for results that need few of the columns: all go in a struct, of which
    Spark reads only the fields needed.

    What a dimension attaches is one value too, until all are there.  All lookups in a row become one generated method,
    and the JVM never compiles one of more than 8000 bytes: it would interpret every lookup of every message.
    """
    counted = with_part_join_key(txns if counted is None else counted, CLEAN_PART_KEY, cfg)
    kw = {"broadcast_rows": cfg.broadcast_row_limit, "hot_rows": cfg.hot_key_rows}
    carried = [c for c in txns.columns if c in CARRIED_COLUMNS and (not whole or isinstance(txns.schema[c].dataType, StringType))]
    pack = F.array if whole else F.struct
    out = txns.select(*[c for c in txns.columns if c not in carried], pack(*carried).alias(CARRIED)) if carried else txns
    out = join_part_master(out, dims["part_versions"], cfg, valid=("valid_from", "valid_to"), counted=counted, **kw)
    out = join_part_plant(out, dims["part_plant"], cfg, counted=counted, **kw)
    out = join_rates(out, dims["fx_rates"], cfg, **kw)
    out = join_site(out, dims["sites"], dims["countries"], counted=counted, pack="_of_site", **kw)
    out = join_plant(out, dims["plants"], counted=counted, pack="_of_plant", **kw)
    out = join_department(out, dims["departments"], counted=counted, pack="_of_department", **kw)
    out = join_work_center(out, dims["work_centers"], counted=counted, pack="_of_work_center", **kw)
    attached = [f"{c}.*" if c.startswith("_of_") else c for c in out.columns if c not in {*txns.columns, *PART_JOIN_KEY, CARRIED}]
    unpacked = {c: F.col(CARRIED)[i if whole else c].alias(c) for i, c in enumerate(carried)}
    return out.select(*[unpacked.get(c, F.col(c)) for c in txns.columns], *attached)
