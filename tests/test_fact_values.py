"""Every column of the fact on a made-up message whose values all differ, and two runs that overlap."""

import datetime as dt
import uuid
from decimal import Decimal

from ledgerloom.config import FactConfig
from ledgerloom.plans.dimensions import DEPARTMENT_ATTRIBUTES, PLANT_ATTRIBUTES
from ledgerloom.plans.fact import FactJob, build_fact_rows
from ledgerloom.sources.schemas import INPUT_SCHEMAS, PASS_THROUGH_COLUMNS, fact_input_columns
from ledgerloom.sources.store import shared_dir

DAY, START, END = dt.date(2025, 5, 1), dt.date(2025, 1, 1), dt.date(9999, 12, 31)
RUN = dt.datetime(2025, 7, 1, 6)
CODES = {"cusinv": "AAA", "ep": "BBB", "le": "CCC", "po": "DDD", "tp": "EEE"}
PARTS = {"part_prefix_num": "PRE", "part_base_num": "BASE", "part_suffix_num": "SUF", "part_control_num": "C"}

MESSAGE = PARTS | {
    "id": "T1", "object_storage_id": "store-1", "status": "PROCESSED", "txn_rule_code": "50", "plant": "P1", "shipped_from_code": "S9",
    "dept_code": "12", "work_center_num": "W7", "txn_last_update_timestamp": dt.datetime(2025, 5, 2), "ingest_ts": dt.datetime(2025, 5, 3),
    "source_business_date": dt.date(2025, 5, 4), "business_event_effective_date": DAY, "receipt_date": dt.date(2025, 5, 5),
    "ref_part_prefix_num": "RP", "ref_part_base_num": "RB", "ref_part_suffix_num": "RS", "ref_part_control_num": "RC",
    "txn_qty": "2", "part_four_wall_variance_qty": "3", "part_labor_hour_adj_qty": "4", "erp_material_doc_year": "2025",
    "verification_cnt": "6", "verification_crct_cnt": "7", "disbursed_date": "2025-02-01", "rejected_date": "2025-02-02",
    "price_last_changed_date": "2025-02-03", "txn_timestamp_cdate": "2025-02-04-05.06.07.5",
    "cusinv_cost_amt": "10", "ep_cost_amt": "20", "le_cost_amt": "30", "po_unit_cost_amt": "40", "tp_unit_cost_amt": "50",
    "unit_current_work_std_num": "70", "unit_budgted_work_std_num": "8",
} | {f"{role}_currency_code": code for role, code in CODES.items()}

DERIVED = {
    "txn_qty_signed": 2, "part_four_wall_variance_qty": 3, "part_labor_hour_adj_qty": 4, "erp_material_doc_year": 2025, "verification_cnt": 6,
    "verification_crct_cnt": 7, "dept_code": "0012", "disbursed_date": dt.date(2025, 2, 1), "rejected_date": dt.date(2025, 2, 2),
    "price_last_changed_date": dt.date(2025, 2, 3), "txn_timestamp_cdate": dt.datetime(2025, 2, 4, 5, 6, 7, 500000),
    "cusinv_cost_amt": 10, "ep_cost_amt": 20, "le_cost_amt": 30, "po_unit_cost_amt": 40, "tp_unit_cost_amt": 50,
    "cusinv_cost_amt_usd": 20, "ep_cost_amt_usd": 60, "le_cost_amt_usd": 120, "po_unit_cost_amt_usd": 200, "tp_unit_cost_amt_usd": 300,
    "extended_actual_cost": 40, "extended_actual_cost_usd": 120, "unit_current_work_std_num": 7, "unit_budgted_work_std_num": Decimal("0.8"),
    "part_desc": "a part", "cycle_check_analyst": "analyst", "site_name": "a site", "country_alpha2": "XX", "country_alpha3": "XXX",
    "country_alpha3_std": "XXX", "load_ts": RUN,
}


def table(spark, name, rows, schema=None):
    schema = schema or INPUT_SCHEMAS[name]
    types = ", ".join(f"{c} {'timestamp_ntz' if t == 'timestamp' else t}" for c, t in schema)
    return spark.createDataFrame([tuple(r.get(c) for c, _ in schema) for r in rows], types)


def pass_through(column):
    return {"created_ts": dt.datetime(2024, 1, 1), "updated_ts": dt.datetime(2024, 1, 2), "shipment_date": dt.date(2024, 1, 3),
            "erp_posting_date": dt.date(2024, 1, 4)}.get(column, f"own {column}")


def made_inputs(spark, **changes):
    message = {c: pass_through(c) for c in PASS_THROUGH_COLUMNS} | MESSAGE | changes
    named = lambda name: {c: f"{name} {c}" for c, t in INPUT_SCHEMAS[name] if t == "string"} | {"snapshot_date": START, "site_code": "P1"}
    rows = {
        "part_master": [PARTS | {"site_code": "P1", "part_desc": "a part", "effective_in_date": START, "effective_out_date": END, "snapshot_date": START}],
        "part_plant": [PARTS | {"site_code": "P1", "analyst_code": "analyst", "budget_work_std": Decimal(99)}],
        "fx_rates": [{"currency": code, "effective_date": START, "usd_ratio": str(i)} for i, code in enumerate(CODES.values(), 2)],
        "sites_a": [{"site_code": "P1", "site_name": "a site", "country_alpha2": "XX"}, {"site_code": "P1", "country_alpha2": "XX"}], "sites_b": [],
        "plants": [named("plants")], "departments": [named("departments") | {"scrap_dept": "12", "universal_id": "5"}],
        "work_centers": [], "countries": [{"alpha2": "XX", "alpha3": "XXX"}],
    }
    return {"txn_messages": table(spark, "", [message], fact_input_columns())} | {name: table(spark, name, r) for name, r in rows.items()}


def test_every_fact_column_holds_its_own_value(spark):
    row = build_fact_rows(made_inputs(spark), FactConfig(run_ts=RUN), RUN).first().asDict()
    expected = {c: pass_through(c) for c in PASS_THROUGH_COLUMNS} | {c: v for c, v in MESSAGE.items() if c in row} | DERIVED
    expected |= {f"hier_plant_{c}": f"plants {c}" for c in PLANT_ATTRIBUTES} | {f"hier_dept_{c}": f"departments {c}" for c in DEPARTMENT_ATTRIBUTES}
    expected |= {"hier_dept_universal_id": "0000000005", "hier_dept_scrap_dept": "0012", "part_num": row["part_num"]}
    assert len(row) == 165 and "BASE" in row["part_num"]
    assert {c: (v, expected.get(c, "no value")) for c, v in row.items() if v != expected.get(c, "no value")} == {}


def test_a_restarted_run_keeps_what_another_run_published_meanwhile(spark):
    for stop in ("staging", "source"):
        job = FactJob(spark, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}")
        first, second = made_inputs(spark, id="A"), made_inputs(spark, id="B")
        cfg = FactConfig(run_ts=RUN)
        job.run(first, cfg, run_id="a/1", stop_after=stop)
        job.run(second, cfg, run_id="b")
        assert job.run(first, cfg, run_id="a/1").version == 2
        assert sorted(r.id for r in job.current().collect()) == ["A", "B"]
        assert job.run(first, cfg, run_id="a/1").reused_publish and job.table.versions() == [1, 2]
