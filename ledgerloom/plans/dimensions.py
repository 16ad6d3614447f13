"""Staging of the dimension tables: newest load, cleaned keys, typed values.

Each builder is a pure DataFrame -> DataFrame function.  The cluster keys say how the
staged table is laid out when it is written (see ``ledgerloom.sources.store``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parse import strict_decimal
from ledgerloom.functions.text import canonical_id, clean_key, pad_code, trim
from ledgerloom.operators.filters import latest_snapshot
from ledgerloom.operators.intervals import latest_start_timeline, validity_intervals
from ledgerloom.sources.schemas import PART_KEY

PLANT_ATTRIBUTES = [
    "oploc", "plant_name", "plant_code", "plant_subcode", "plant_type", "division_display_name",
    "unit_type", "region", "currency", "dom", "skilled_team", "profit_center",
]
DEPARTMENT_ATTRIBUTES = [
    "universal_id", "direct_indirect", "team_team_leader_level", "zone_process_coach", "area",
    "department", "global_common_area", "paypoint_department", "plant_subcode", "plant_code",
    "oploc", "timekeeping_system", "timekeeping_department", "scrap_dept", "crib_dept",
    "ext_ref_1", "ext_ref_2", "ext_ref_3", "ext_ref_4", "ext_ref_5", "ext_ref_6", "ext_ref_7",
]
PADDED_DEPARTMENT_CODES = ["timekeeping_department", "scrap_dept", "crib_dept"]

CLUSTER_KEYS = {
    "part_master": PART_KEY,
    "fx_rates": ["currency"],
    "sites": ["site_code"],
    "part_plant": ["site_code", "part_prefix_num", "part_base_num", "part_control_num"],
    "plants": ["site_code"],
    "departments": ["site_code", "scrap_dept"],
    "work_centers": ["site_code", "work_center", "dept_code"],
}


def stage_part_master(src: DataFrame) -> DataFrame:
    """Newest load; trimmed site, number and description; cleaned part key; distinct."""
    newest = latest_snapshot(src, "snapshot_date")
    return newest.select(
        trim("site_code").alias("site_code"),
        trim("part_num").alias("part_num"),
        *[clean_key(c).alias(c) for c in PART_KEY],
        trim("part_desc").alias("part_desc"),
        "effective_in_date",
        "effective_out_date",
    ).distinct()


def part_version_timeline(parts: DataFrame, null_key: str = "NULL") -> DataFrame:
    """Staged part versions as one timeline per part, whatever site they come from.

    Keys that are NULL and those that hold the text ``null_key`` are the same, as in the part lookup.
    """
    named = parts.withColumns({c: F.coalesce(F.col(c), F.lit(null_key)) for c in PART_KEY})
    timeline = latest_start_timeline(named, PART_KEY, "effective_in_date", "effective_out_date", "part_desc")
    return timeline.withColumns({c: F.nullif(F.col(c), F.lit(null_key)) for c in PART_KEY})


def stage_fx_rates(src: DataFrame, open_end: dt.date = dt.date(9999, 12, 31)) -> DataFrame:
    """Rates as [effective_date, effective_out) intervals per trimmed currency, with exact
    ratios; an unreadable ratio fails the run."""
    typed = src.select(
        trim("currency").alias("currency"),
        "effective_date",
        strict_decimal(trim("usd_ratio"), "usd_ratio").alias("usd_ratio"),
    )
    return (
        validity_intervals(typed, "currency", "effective_date", "effective_out", open_end)
        .select("currency", "effective_date", "effective_out", "usd_ratio")
        .distinct()
    )


def stage_sites(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union of the two site extracts, trimmed, whole-row distinct."""
    def pick(df: DataFrame) -> DataFrame:
        return df.select(*[trim(c).alias(c) for c in ["site_code", "site_name", "country_alpha2"]])
    return pick(a).unionByName(pick(b)).distinct()


def stage_part_plant(src: DataFrame) -> DataFrame:
    """Every row (no load filter): trimmed site and analyst, cleaned part key; distinct."""
    return src.select(
        trim("site_code").alias("site_code"),
        *[clean_key(c).alias(c) for c in PART_KEY],
        trim("analyst_code").alias("analyst_code"),
        "budget_work_std",
    ).distinct()


def stage_plants(src: DataFrame) -> DataFrame:
    """Newest load with trimmed attributes; no deduplication."""
    newest = latest_snapshot(src, "snapshot_date")
    return newest.select(*[trim(c).alias(c) for c in ["site_code"] + PLANT_ATTRIBUTES])


def stage_departments(src: DataFrame) -> DataFrame:
    """Newest load: canonical universal id, zero-padded department codes, trimmed rest."""
    newest = latest_snapshot(src, "snapshot_date")
    cols = [trim("site_code").alias("site_code")]
    for c in DEPARTMENT_ATTRIBUTES:
        if c == "universal_id":
            cols.append(canonical_id(c).alias(c))
        elif c in PADDED_DEPARTMENT_CODES:
            cols.append(pad_code(c).alias(c))
        else:
            cols.append(trim(c).alias(c))
    return newest.select(*cols)


def stage_work_centers(src: DataFrame) -> DataFrame:
    """Newest load: padded department code, canonical universal id, trimmed rest; a
    work center keeps one row per part it builds."""
    newest = latest_snapshot(src, "snapshot_date")
    return newest.select(
        trim("site_code").alias("site_code"),
        pad_code("dept_code").alias("dept_code"),
        trim("work_center").alias("work_center"),
        canonical_id("universal_id").alias("universal_id"),
        trim("zone_process_coach").alias("zone_process_coach"),
        trim("workcenter_name").alias("workcenter_name"),
        trim("part_base_num").alias("part_base_num"),
        trim("part_prefix_num").alias("part_prefix_num"),
        trim("part_suffix_num").alias("part_suffix_num"),
    )


def site_countries(sites: DataFrame, countries: DataFrame) -> DataFrame:
    """Staged sites with the three-letter country code of their two-letter code; the
    country table is used as stored."""
    c = countries.select(F.col("alpha2").alias("_alpha2"), F.col("alpha3").alias("country_alpha3"))
    return sites.join(c, sites["country_alpha2"] == c["_alpha2"], "left").drop("_alpha2")
