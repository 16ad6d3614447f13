"""Declared schemas of the job's input tables.

Each table lists the columns the jobs rely on, with the Spark type they must have.
Extra columns are allowed.  ``timestamp`` is satisfied by timestamps with or without a
time zone.
"""

from __future__ import annotations

S, D, TS = "string", "date", "timestamp"

PART_KEY = ["part_prefix_num", "part_base_num", "part_suffix_num", "part_control_num"]
REF_PART_KEY = ["ref_part_prefix_num", "ref_part_base_num", "ref_part_suffix_num", "ref_part_control_num"]
INT_TEXT_COLUMNS = [
    "txn_qty", "part_four_wall_variance_qty", "part_labor_hour_adj_qty",
    "erp_material_doc_year", "verification_cnt", "verification_crct_cnt",
]

# Columns of the message feed that the fact carries through untouched.
PASS_THROUGH_COLUMNS = [
    "adv_shipping_notice_num", "area_code", "authorization_num", "bill_of_lading_cnum",
    "burden_dept_num", "business_unit", "carrier_code", "division_code", "userid",
    "conveyance_num", "correction_ind", "correction_reason_code", "count_point_flag",
    "created_by", "created_ts", "cust_part_num", "dealer_id", "delivery_terms_code",
    "die_tryout_part_ind", "end_item_group_code", "engineering_change_cnum", "eod_missed_flag",
    "eod_recon_flag", "follow_up_analyst_code", "free_on_board_term_code", "freight_bill_num",
    "freight_payment_term_code", "actual_receipt_loc_code", "alter_shipped_to_code",
    "customer_location_code", "sold_to_code", "handling_charge_num", "cust_type_code",
    "inbound_freight_auth_num", "inbound_transit_mode_code", "interface_id", "lift_tag_cnum",
    "partner_asn_num", "order_group_cnum", "original_lift_tag_cnum", "outbound_transit_mode_code",
    "packing_slip_cnum", "pallet_charge_num", "part_status_code", "part_type_code",
    "part_weight_num", "payment_ind", "premium_freight_code", "product_group_code",
    "pur_order_intercompany_bu_code", "quality_reject_code", "reason_code",
    "received_from_warehouse_code", "request_for_shipper_rqstor_id", "rough_piece_weight_num",
    "erp_material_doc_number", "erp_plant", "erp_posting_date", "erp_production_order_number",
    "scrap_rate_num", "scrap_tag_cnum", "shift_code", "shipment_date", "shipment_type_code",
    "shipper_cnum", "sold_to_vat_cnum", "substitute_part_ind", "tolerance_ind",
    "txn_supplier_type_code", "uom_code", "updated_by", "updated_ts", "verification_crct_desc",
    "work_order_num",
]
PASS_THROUGH_TYPES = {"created_ts": TS, "updated_ts": TS, "shipment_date": D, "erp_posting_date": D}

TXN_MESSAGES = (
    [("id", S), ("object_storage_id", S), ("status", S), ("txn_rule_code", S),
     ("txn_last_update_timestamp", TS), ("ingest_ts", TS), ("source_business_date", D),
     ("business_event_effective_date", D), ("receipt_date", D), ("plant", S),
     ("shipped_from_code", S), ("dept_code", S), ("work_center_num", S)]
    + [(c, S) for c in PART_KEY + REF_PART_KEY + INT_TEXT_COLUMNS]
    + [("cusinv_cost_amt", S), ("cusinv_currency_code", S), ("ep_cost_amt", S), ("ep_currency_code", S),
       ("le_cost_amt", S), ("le_currency_code", S), ("po_unit_cost_amt", S), ("po_currency_code", S),
       ("tp_unit_cost_amt", S), ("tp_currency_code", S), ("unit_current_work_std_num", S),
       ("unit_budgted_work_std_num", S), ("disbursed_date", S), ("rejected_date", S),
       ("price_last_changed_date", S), ("txn_timestamp_cdate", S)]
    + [("shipment_date", D), ("erp_posting_date", D), ("created_ts", TS), ("updated_ts", TS),
       ("verification_crct_desc", S)]
)

INPUT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "txn_messages": TXN_MESSAGES,
    "part_master": [("site_code", S), ("part_num", S)] + [(c, S) for c in PART_KEY]
    + [("part_desc", S), ("effective_in_date", D), ("effective_out_date", D), ("snapshot_date", D)],
    "part_plant": [("site_code", S)] + [(c, S) for c in PART_KEY]
    + [("analyst_code", S), ("budget_work_std", "decimal(38,9)")],
    "fx_rates": [("currency", S), ("effective_date", D), ("usd_ratio", S)],
    "sites_a": [("site_code", S), ("site_name", S), ("country_alpha2", S)],
    "sites_b": [("site_code", S), ("site_name", S), ("country_alpha2", S)],
    "plants": [(c, S) for c in [
        "site_code", "oploc", "plant_name", "plant_code", "plant_subcode", "plant_type",
        "division_display_name", "unit_type", "region", "currency", "dom", "skilled_team",
        "profit_center"]] + [("snapshot_date", D)],
    "departments": [(c, S) for c in [
        "site_code", "universal_id", "direct_indirect", "team_team_leader_level",
        "zone_process_coach", "area", "department", "global_common_area", "paypoint_department",
        "plant_subcode", "plant_code", "oploc", "timekeeping_system", "timekeeping_department",
        "scrap_dept", "crib_dept", "ext_ref_1", "ext_ref_2", "ext_ref_3", "ext_ref_4",
        "ext_ref_5", "ext_ref_6", "ext_ref_7"]] + [("snapshot_date", D)],
    "work_centers": [(c, S) for c in [
        "site_code", "dept_code", "work_center", "universal_id", "zone_process_coach",
        "workcenter_name", "part_base_num", "part_prefix_num", "part_suffix_num"]]
    + [("snapshot_date", D)],
    "countries": [("alpha2", S), ("alpha3", S)],
}

INPUT_TABLES = list(INPUT_SCHEMAS)


def fact_input_columns() -> list[tuple[str, str]]:
    """Every message column the fact job reads: the declared ones plus pass-through."""
    declared = dict(TXN_MESSAGES)
    out = list(TXN_MESSAGES)
    for c in PASS_THROUGH_COLUMNS:
        if c not in declared:
            out.append((c, PASS_THROUGH_TYPES.get(c, S)))
    return out
