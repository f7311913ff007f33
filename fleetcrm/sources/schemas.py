"""Declared schemas of every CRM table; tables are never read with inferred types."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
D, TS, DBL = T.DateType(), T.TimestampNTZType(), T.DoubleType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRANCHES = _struct(("in_location_id", L), ("st_city", S), ("st_state_area", S), ("st_zipcode", S), ("is_active", B))

STAFF = _struct(
    ("in_user_id", L), ("st_first_name", S), ("st_last_name", S), ("st_location_access", S),
    ("is_sales_agent", I), ("in_user_type", I),
)

LEADGEN_CAMPAIGNS = _struct(
    ("id", L), ("assign_to", S), ("location", S), ("keywords", S), ("cityState", S), ("miles", I),
    ("hours", I), ("min", I), ("active", I), ("lead_amount", L), ("leads_count", L), ("run_time", TS),
)

CUSTOMER_ACCOUNTS = _struct(
    ("in_customer_id", L), ("in_customer_id__parent", L), ("in_franchise_id", L), ("in_location_id", L),
    ("in_source_id", L), ("assign_to", L), ("in_added_by", L), ("old_id", L),
    ("st_company_name", S), ("qb_company_name", S), ("st_name", S), ("st_first_name", S), ("st_last_name", S),
    ("st_email", S), ("st_phone", S), ("st_mobile_number", S), ("st_fax", S), ("st_website", S),
    ("st_customer_street1", S), ("st_customer_street2", S), ("st_customer_city", S), ("st_customer_state", S),
    ("st_customer_zip", S), ("st_account_manager", S), ("st_tags", S), ("external_id", S),
    ("flg_is_active", I), ("flg_is_sign", I), ("total_vehical", L), ("dt_acquired", D),
    ("dt_created", TS), ("dt_modified", TS),
)

SERVICE_ADDRESSES = _struct(
    ("in_customer_address_id", L), ("in_customer_id", L), ("in_location_id", L), ("old_id", L),
    ("st_service_address_name", S), ("st_service_street1", S), ("st_service_street2", S), ("st_service_city", S),
    ("st_service_state", S), ("st_service_zip", S), ("st_phone", S), ("latLng", S),
    ("flg_is_active", I), ("latlng_found", I), ("dt_created", TS), ("dt_modified", TS),
)

CUSTOMER_CONTACTS = _struct(
    ("in_customer_contact_id", L), ("in_customer_id", L), ("in_location_id", L), ("in_customer_address_id", L),
    ("old_id", L), ("st_name", S), ("st_first_name", S), ("st_last_name", S), ("st_email", S),
    ("st_phone_number", S), ("st_mobile_number", S), ("st_fax", S), ("st_street1", S), ("st_city", S),
    ("st_state", S), ("st_zip", S), ("flg_is_active", I), ("dt_created", TS), ("dt_modified", TS),
)

QUOTE_LINE_ITEMS = _struct(
    ("id", L), ("quote_service_address_id", L), ("units", L), ("unit_types_display_name", S),
    ("adjusted_price", MONEY), ("alternative_for_quote_service_address_line_item", L), ("quote_id", L),
    ("service_address_id", L), ("route_id", L), ("location_id", L), ("site_created_date", TS),
    ("quote_no", L), ("customer_id", L), ("added_by_user_id", L), ("is_deleted", I), ("external_id", S),
)

UNQUALIFIED_LEADS = _struct(
    ("in_customer_id", L), ("in_location_id", L), ("in_source_id", L), ("assign_to", L), ("in_added_by", L),
    ("number_units", L), ("status", S), ("st_company_name", S), ("st_name", S), ("st_first_name", S),
    ("st_last_name", S), ("st_email", S), ("st_phone", S), ("st_mobile_number", S), ("st_fax", S),
    ("st_website", S), ("st_customer_street1", S), ("st_customer_street2", S), ("st_customer_city", S),
    ("st_customer_state", S), ("st_customer_zip", S), ("st_tags", S), ("latLng", S), ("place_id", S),
    ("flg_is_active", I), ("show_today", I), ("from_google", I), ("dt_acquired", D), ("dt_created", TS),
    ("dt_modified", TS), ("assign_date", TS),
)

LEAD_ADDRESSES = _struct(
    ("in_customer_address_id", L), ("in_customer_id", L), ("in_location_id", L),
    ("st_service_address_name", S), ("st_service_street1", S), ("st_service_street2", S), ("st_service_city", S),
    ("st_service_state", S), ("st_service_zip", S), ("st_phone", S), ("latLng", S),
    ("flg_is_active", I), ("latlng_found", I), ("dt_created", TS), ("dt_modified", TS),
)

LEAD_CONTACTS = _struct(
    ("in_customer_contact_id", L), ("in_customer_id", L), ("in_location_id", L), ("in_customer_address_id", L),
    ("st_name", S), ("st_first_name", S), ("st_last_name", S), ("st_email", S), ("st_phone_number", S),
    ("st_mobile_number", S), ("st_fax", S), ("flg_is_active", I), ("dt_created", TS), ("dt_modified", TS),
)

ADDRESS_COMPONENT = _struct(("long_name", S), ("types", T.ArrayType(S)))
PLACE_DETAILS = _struct(
    ("result", _struct(
        ("name", S), ("formatted_phone_number", S), ("website", S),
        ("geometry", _struct(("location", _struct(("lat", DBL), ("lng", DBL))))),
        ("address_components", T.ArrayType(ADDRESS_COMPONENT)),
    )),
)
PLACE_RESULT = _struct(("result_name", S), ("result_place_id", S), ("details", PLACE_DETAILS))

PLACE_PAGES = _struct(
    ("run_id", L), ("campaign_id", L), ("location_id", L), ("keyword", S), ("page_no", I),
    ("next_page_token", S), ("fetched_at", TS), ("results", T.ArrayType(PLACE_RESULT)),
)

API_USAGE_LOG = _struct(
    ("app", S), ("location", S), ("keyword", S), ("miles", I), ("api_requests", L), ("leads", L),
    ("dt_acquired", TS),
)

INVOICES = _struct(
    ("invoice_id", L), ("customer_id", L), ("location_id", L), ("term_title", S), ("net_days", I), ("invoice_date", D),
    ("due_date", D), ("amount", MONEY), ("is_approved", I),
    ("unit_types", T.ArrayType(_struct(("id", L), ("title", S)))), ("billing_email", S),
)

# Payment requests, gateway answers and ledger postings; columns that a kind doesn't have are NULL.
PAYMENT_LOG = _struct(
    ("entry_id", L), ("kind", S), ("invoice_id", L), ("amount", MONEY), ("request_id", L), ("customer_id", L),
    ("logged_at", TS), ("card_name", S), ("card_last4", S), ("card_year", I), ("card_month", I), ("email", S),
    ("body", S), ("trans_id", S),
)

# Trucks, routes, visits, contact links and line-item upsells.
FIELD_OPERATIONS = _struct(
    ("id", L), ("kind", S), ("in_location_id", L), ("truck_id", L), ("st_title", S), ("flg_is_active", I),
    ("flg_is_delete", I), ("dt_created", TS), ("service_address_id", L), ("route_id", L), ("service_interval", I),
    ("weekdays", S), ("start_date", D), ("end_date", D), ("is_skipped", I), ("skipped_schedule_id", L),
    ("in_customer_contact_id", L), ("st_role", S), ("quote_service_address_line_item_id", L), ("service_id", L),
    ("adjusted_price", MONEY),
)

# Notes, changes, documents, tasks, lead notes and answers to exported records.
ACCOUNT_ACTIVITY = _struct(
    ("activity_id", L), ("kind", S), ("in_customer_id", L), ("st_text", S), ("dt_created", TS), ("in_user_id", L),
    ("st_type", S), ("lead_id", L), ("st_location", S), ("dt_due_date", D), ("flg_status", I), ("flg_is_delete", I),
    ("dt_modified", TS), ("quote_id", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "branches": BRANCHES,
    "staff": STAFF,
    "leadgen_campaigns": LEADGEN_CAMPAIGNS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "service_addresses": SERVICE_ADDRESSES,
    "customer_contacts": CUSTOMER_CONTACTS,
    "quote_line_items": QUOTE_LINE_ITEMS,
    "unqualified_leads": UNQUALIFIED_LEADS,
    "lead_addresses": LEAD_ADDRESSES,
    "lead_contacts": LEAD_CONTACTS,
    "place_pages": PLACE_PAGES,
    "api_usage_log": API_USAGE_LOG,
    "invoices": INVOICES,
    "payment_log": PAYMENT_LOG,
    "field_operations": FIELD_OPERATIONS,
    "account_activity": ACCOUNT_ACTIVITY,
}
