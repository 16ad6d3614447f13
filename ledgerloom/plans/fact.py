"""The transaction fact job: stage, enrich, derive, map to the fact columns, merge and
publish a new complete version.

A run is identified by a run id.  Staging tables are recorded per run id and the published
version carries it, so a run restarted with the same id reuses what it finished, merges into
the newest version there is, and publishes exactly once.  On the configured reload day the merge starts from an empty target
(the previous version stays readable until the new one is complete).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.parse import ntz_literal
from ledgerloom.operators.merge import latest_per_key, upsert_newer
from ledgerloom.plans import dimensions as dims
from ledgerloom.plans.enrich import enrich_transactions
from ledgerloom.plans.measures import derive_measures
from ledgerloom.plans.run_report import REPORT_SCHEMA, merge_counts, message_counts
from ledgerloom.plans.transactions import STAGED_CLUSTER_KEYS, lookup_keys, row_spread, stage_transactions
from ledgerloom.sources.schemas import PART_KEY, PASS_THROUGH_COLUMNS, fact_input_columns
from ledgerloom.operators.joins import bounded_like, memory_bytes, size_bound, with_size_bound
from ledgerloom.sources.store import StagingArea, VersionedTable, clustered, show_as_table
from ledgerloom.sources.tables import SchemaError, check_schema

FACT_KEY = "id"
FACT_VERSION = "txn_last_update_timestamp"
INGEST = "_ingest_ts"
# The published fact is laid out by these, so a query on a plant or part reads few files.
FACT_LAYOUT = ["plant", "part_base_num"]

# (fact column, column of the derived rows).  Pass-through columns keep their names.
_DERIVED = [
    ("id", "id"), ("object_storage_id", "object_storage_id"), ("status", "status"),
    ("txn_rule_code", "txn_rule_code"), ("txn_last_update_timestamp", "txn_last_update_timestamp"),
    ("source_business_date", "source_business_date"),
    ("business_event_effective_date", "business_event_effective_date"), ("receipt_date", "receipt_date"),
    ("plant", "effective_plant_key"), ("shipped_from_code", "ship_from_clean"),
    ("dept_code", "effective_dept_key"), ("work_center_num", "work_center_num_clean"),
    ("part_num", "part_num"),
    ("part_prefix_num", "part_prefix_num_clean"), ("part_base_num", "part_base_num_clean"),
    ("part_suffix_num", "part_suffix_num_clean"), ("part_control_num", "part_control_num_clean"),
    ("ref_part_prefix_num", "ref_part_prefix_num_clean"), ("ref_part_base_num", "ref_part_base_num_clean"),
    ("ref_part_suffix_num", "ref_part_suffix_num_clean"), ("ref_part_control_num", "ref_part_control_num_clean"),
    ("txn_qty_signed", "txn_qty_signed"),
    ("part_four_wall_variance_qty", "part_four_wall_variance_qty_int"),
    ("part_labor_hour_adj_qty", "part_labor_hour_adj_qty_int"),
    ("erp_material_doc_year", "erp_material_doc_year_int"),
    ("verification_cnt", "verification_cnt_int"), ("verification_crct_cnt", "verification_crct_cnt_int"),
    ("disbursed_date", "disbursed_date_parsed"), ("rejected_date", "rejected_date_parsed"),
    ("price_last_changed_date", "price_last_changed_date_parsed"),
    ("txn_timestamp_cdate", "txn_timestamp_cdate_parsed"),
    ("cusinv_cost_amt", "cusinv_cost_amt_num"), ("cusinv_currency_code", "cusinv_currency_code"),
    ("ep_cost_amt", "ep_cost_amt_num"), ("ep_currency_code", "ep_currency_code"),
    ("le_cost_amt", "le_cost_amt_num"), ("le_currency_code", "le_currency_code"),
    ("po_unit_cost_amt", "po_unit_cost_amt_num"), ("po_currency_code", "po_currency_code"),
    ("tp_unit_cost_amt", "tp_unit_cost_amt_num"), ("tp_currency_code", "tp_currency_code"),
    ("unit_current_work_std_num", "unit_current_work_std"),
    ("unit_budgted_work_std_num", "unit_budgted_work_std_final"),
    ("cusinv_cost_amt_usd", "cusinv_cost_amt_usd"), ("ep_cost_amt_usd", "ep_cost_amt_usd"),
    ("le_cost_amt_usd", "le_cost_amt_usd"), ("po_unit_cost_amt_usd", "po_unit_cost_amt_usd"),
    ("tp_unit_cost_amt_usd", "tp_unit_cost_amt_usd"),
    ("extended_actual_cost", "extended_actual_cost"), ("extended_actual_cost_usd", "extended_actual_cost_usd"),
    ("part_desc", "part_desc"), ("cycle_check_analyst", "cycle_check_analyst"),
    ("site_name", "site_name"), ("country_alpha2", "country_alpha2"), ("country_alpha3", "country_alpha3"),
]
_PLANT = [(f"hier_plant_{c}", f"hier_plant_{c}") for c in dims.PLANT_ATTRIBUTES]
_DEPT = [
    (f"hier_dept_{c}", f"hier_dept_{c}_final" if c in ("universal_id", "zone_process_coach") else f"hier_dept_{c}")
    for c in dims.DEPARTMENT_ATTRIBUTES
]
# The three-letter country code fills two columns: the site's and the standardised one.
_TAIL = [("country_alpha3_std", "country_alpha3")]

FACT_COLUMNS: list[tuple[str, str]] = (
    _DERIVED
    + [(c, c) for c in PASS_THROUGH_COLUMNS]
    + _PLANT + _DEPT + _TAIL
)


def map_fact_columns(df: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select and rename the derived rows into the fact columns, stamped with ``load_ts``."""
    cols = [F.col(src).alias(name) for name, src in FACT_COLUMNS]
    cols.append(ntz_literal(run_ts).alias("load_ts"))
    return df.select(*cols, *[F.col(k) for k in keep])


def fact_column_names() -> list[str]:
    return [n for n, _ in FACT_COLUMNS] + ["load_ts"]


def stage_dimensions(inputs: dict[str, DataFrame], cfg: FactConfig, staging: StagingArea | None) -> dict[str, DataFrame]:
    """The seven staged dimensions, the timeline of part versions, and the country table as stored."""
    builders = {
        "part_master": lambda: dims.stage_part_master(inputs["part_master"]),
        "fx_rates": lambda: dims.stage_fx_rates(inputs["fx_rates"], cfg.open_interval_end),
        "sites": lambda: dims.stage_sites(inputs["sites_a"], inputs["sites_b"]),
        "part_plant": lambda: dims.stage_part_plant(inputs["part_plant"]),
        "plants": lambda: dims.stage_plants(inputs["plants"]),
        "departments": lambda: dims.stage_departments(inputs["departments"]),
        "work_centers": lambda: dims.stage_work_centers(inputs["work_centers"]),
    }
    out = {}
    for name, build in builders.items():
        if staging is None:
            sources = [inputs["sites_a"], inputs["sites_b"]] if name == "sites" else [inputs[name]]
            out[name] = bounded_like(build(), *sources)
        else:
            out[name] = staging.stage(f"dim_{name}", build, cluster_by=dims.CLUSTER_KEYS[name])
            # The staged table's size bounds every lookup table derived from this dimension.
            out[name] = with_size_bound(out[name], memory_bytes(out[name], staging.size_bytes(f"dim_{name}")))
    timeline = lambda: dims.part_version_timeline(out["part_master"], cfg.part_key_null_sentinel or "NULL")
    if staging is None:
        stored = size_bound(out["part_master"])
        # Where versions interrupt each other, n of them make fewer than 2n periods.
        out["part_versions"] = with_size_bound(timeline(), stored and 2 * stored)
    else:
        versions = staging.stage("part_versions", timeline, cluster_by=PART_KEY)
        out["part_versions"] = with_size_bound(versions, memory_bytes(versions, staging.size_bytes("part_versions")))
    out["countries"] = inputs["countries"]
    return out


def fact_source_rows(txns: DataFrame, dimensions: dict[str, DataFrame], cfg: FactConfig, run_ts: dt.datetime,
                     counted: DataFrame | None = None, whole: bool = True) -> DataFrame:
    """Fact rows of one run, one for each of ``txns`` (an id may appear several times),
    with the surviving delivery's ingest time kept in ``_ingest_ts`` for the merge."""
    measured = derive_measures(enrich_transactions(txns, dimensions, cfg, counted, whole), cfg)
    return map_fact_columns(measured.withColumn(INGEST, F.col("ingest_ts")), run_ts, keep=(INGEST,))


def build_fact_rows(inputs: dict[str, DataFrame], cfg: FactConfig, run_ts: dt.datetime, ties: list[str] | None = None) -> DataFrame:
    """The whole first-load computation as one lazy plan (no staging, no merge).  With ``ties`` (see
    ``latest_delivery``) a report reads only the message columns it needs."""
    dimensions = stage_dimensions(inputs, cfg, None)
    txns = stage_transactions(inputs["txn_messages"], cfg, ties, raw_parts=False)
    return fact_source_rows(txns, dimensions, cfg, run_ts, lookup_keys(inputs["txn_messages"], cfg), whole=ties is None).drop(INGEST)


def merge_into_fact(prior: DataFrame | None, source: DataFrame, cfg: FactConfig,
                    reduce_source: bool | None = None) -> DataFrame:
    """The new fact: every source row into an empty target, else the version-guarded
    upsert of the source reduced to one row per id (``reduce_source=True`` reduces the
    source even into an empty target, as a stream of batches does)."""
    reduce_source = prior is not None if reduce_source is None else reduce_source
    if not reduce_source:
        return source.drop(INGEST)
    reduced = bounded_like(latest_per_key(source, FACT_KEY, FACT_VERSION, [INGEST]).drop(INGEST), source)
    if prior is None:
        return reduced
    return upsert_newer(prior, reduced, FACT_KEY, FACT_VERSION,
                        broadcast_rows=cfg.broadcast_row_limit, hot_rows=cfg.hot_key_rows)


@dataclass
class FactRun:
    version: int | None
    fact: DataFrame | None
    reused_publish: bool = False


class FactJob:
    """The fact job over a storage root holding the fact versions and run staging.

    With ``table_name``, that catalog table (it must exist, with the fact's columns) always shows
    the newest version.  Rows it holds before the first run are merged into like an earlier version.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/fact")
        self.table_name = table_name

    def run(self, inputs: dict[str, DataFrame], cfg: FactConfig, run_id: str,
            stop_after: str | None = None, reduce_source: bool | None = None, report: bool = False,
            dimensions_of: str | None = None) -> FactRun:
        """Build and publish the fact of one run.  With ``report``, what the run read, kept and
        changed is counted and stored with the version (see ``reports``).  Runs that name the same
        ``dimensions_of`` stage the dimensions once and share them."""
        staging = StagingArea(self.spark, f"{self.root}/_staging", run_id)
        done = self.table.version_of_run(run_id)
        reused = done is not None
        if not reused:
            done = self._publish(inputs, cfg, run_id, staging, stop_after, reduce_source, dimensions_of)
            if done is None:
                return FactRun(None, None)
        if self.table_name and done == self.table.latest_version():
            show_as_table(self.spark, self.table_name, self.table.location(done))
        if report and done not in self.table.notes():
            self._report(done, inputs, cfg, run_id, staging, reduce_source)
        return FactRun(done, self.table.read(done), reused_publish=reused)

    def _publish(self, inputs: dict[str, DataFrame], cfg: FactConfig, run_id: str, staging: StagingArea,
                 stop_after: str | None, reduce_source: bool | None, dimensions_of: str | None) -> int | None:
        # A missing column stops the run here, before anything is staged.
        check_schema(inputs["txn_messages"], "txn_messages", fact_input_columns())
        if self.table_name:
            self._check_table()
        # Whether the fact is rebuilt is settled when a run starts, also for its restarts.
        rebuild = self._rebuilds(staging, cfg)
        shared = StagingArea(self.spark, f"{self.root}/_staging", dimensions_of) if dimensions_of else staging
        dimensions = stage_dimensions(inputs, cfg, shared)
        txns = staging.stage("transactions", lambda: stage_transactions(inputs["txn_messages"], cfg, raw_parts=False),
                             cluster_by=STAGED_CLUSTER_KEYS, spread=row_spread(inputs["txn_messages"]))
        if stop_after == "staging":
            return None
        source = staging.stage("fact_source", lambda: fact_source_rows(txns, dimensions, cfg, cfg.resolved_run_ts()))
        source = with_size_bound(source, memory_bytes(source, staging.size_bytes("fact_source")))
        if stop_after == "source":
            return None
        # Merged into the newest version, whichever run published it: no run's rows are lost.
        prior = None if rebuild else self._stored_rows()
        merged = merge_into_fact(prior, source, cfg, reduce_source)
        return self.table.publish(clustered(merged, FACT_LAYOUT, spread=F.xxhash64(FACT_KEY)), run_id)

    def _rebuilds(self, staging: StagingArea, cfg: FactConfig) -> bool:
        return staging.recorded("base", lambda: {"empty": cfg.is_reload_day()})["empty"]

    def _check_table(self) -> None:
        lacking = set(fact_column_names()) - set(self.spark.table(self.table_name).columns)
        if lacking:
            raise SchemaError(f"table {self.table_name}: {', '.join(sorted(lacking))} (missing)")

    def _stored_rows(self) -> DataFrame | None:
        """The newest version; rows that the catalog table held before any run become the first one."""
        if self.table_name and self.table.latest_version() is None and not self.spark.table(self.table_name).isEmpty():
            self.table.publish(self.spark.table(self.table_name).select(*fact_column_names()))
        return self.table.read()

    def _report(self, version: int, inputs: dict[str, DataFrame], cfg: FactConfig, run_id: str,
                staging: StagingArea, reduce_source: bool | None) -> None:
        earlier = [v for v in self.table.versions() if v < version]
        prior = self.table.read(earlier[-1]) if earlier and not self._rebuilds(staging, cfg) else None
        counts = staging.recorded("message_counts", lambda: message_counts(inputs["txn_messages"], cfg))
        self.table.write_note(version, {
            "run_id": run_id, **counts,
            **merge_counts(prior, staging.read("fact_source"), self.table.read(version), FACT_KEY, FACT_VERSION, cfg,
                           prior is not None if reduce_source is None else reduce_source)})

    def reports(self) -> DataFrame:
        """The stored reports, one row per version published with one."""
        rows = [{"version": v, **note} for v, note in self.table.notes().items()]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def current(self) -> DataFrame | None:
        return self.table.read()
