"""Declared schemas for all input tables. Quantities are in cases and monetary amounts are in dollars."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Per-site stock measures on the product record, stored in columns named ``<site label>_<measure>``.
STOCK_MEASURES = (
    "item_cost",
    "on_hand",
    "committed",
    "available",
    "inv_value",
    "on_order",
)


def _site_columns(prefix: str, *, places_orders: bool) -> Schema:
    return {
        f"{prefix}_{measure}": "double"
        for measure in STOCK_MEASURES
        if places_orders or measure != "on_order"
    }


SALES_HISTORY: Schema = {
    "invoice_id": "bigint",
    "account": "string",
    "product_family": "string",
    "size": "double",
    "warehouse": "string",
    "delivery_date": "string",
    "cases_sold": "double",
    "sample": "string",
}

HISTORY_CSV_LINES: Schema = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

PRODUCTS: Schema = {
    "product_id": "bigint",
    "product_code": "string",
    "product_family": "string",
    "description": "string",
    "current_vintage": "string",
    "country": "string",
    "size": "double",
    "bottles_per_case": "int",
    "total_on_hand": "double",
    "total_committed": "double",
    "total_inv_value": "double",
    "next_drop_cases": "double",
    "next_drop_date": "date",
    "is_active": "boolean",
    **_site_columns("nj", places_orders=True),
    **_site_columns("ca", places_orders=True),
    **_site_columns("il", places_orders=False),
    **_site_columns("va", places_orders=False),
}

WAREHOUSES: Schema = {
    "warehouse": "string",
    "wh_no": "bigint",
    "label": "string",
    "receives_drops": "boolean",
}

LINE_FIELDS: Schema = {
    "line_id": "bigint",
    "invoice_id": "bigint",
    "product_id": "bigint",
    "item_name": "string",
    "warehouse": "string",
    "delivery_date": "date",
    "cases_sold": "double",
}

INVOICE_LINES: Schema = {**LINE_FIELDS, "created_at": "timestamp_ntz"}

INVOICE_LINE_CHANGES: Schema = {
    "change_id": "bigint",
    "op": "string",
    **LINE_FIELDS,
    "changed_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
}

STOCK_UPDATES: Schema = {
    "update_id": "bigint",
    "product_id": "bigint",
    "warehouse": "string",
    "on_hand": "double",
    "committed": "double",
    "changed_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
}

AR_INVOICES: Schema = {
    "invoice_id": "bigint",
    "account": "string",
    "dba": "string",
    "status": "string",
    "doc_type": "string",
    "external_id": "string",
    "invoice_date": "date",
    "due_date": "date",
    "total": "double",
    "balance": "double",
    "paid_date": "date",
}

AP_INVOICES: Schema = {
    "bill_id": "bigint",
    "account": "string",
    "doc_type": "string",
    "status": "string",
    "currency": "string",
    "total": "double",
    "amount_paid": "double",
    "doc_rate": "double",
    "due_date": "date",
}

PO_LINES: Schema = {
    "po_line_id": "bigint",
    "po_number": "bigint",
    "account": "string",
    "product_family": "string",
    "terms": "string",
    "status": "string",
    "warehouse": "string",
    "active_product": "boolean",
    "currency": "string",
    "total": "double",
    "amount_paid": "double",
    "doc_rate": "double",
    "due_date": "date",
    "remarks": "string",
}

CRM_RESPONSES: Schema = {
    "response_id": "bigint",
    "object_name": "string",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

PRODUCT_LISTINGS: Schema = {
    "product_id": "bigint",
    "created_date": "date",
}

TABLES: Mapping[str, Schema] = {
    "sales_history": SALES_HISTORY,
    "history_csv_lines": HISTORY_CSV_LINES,
    "products": PRODUCTS,
    "product_listings": PRODUCT_LISTINGS,
    "warehouses": WAREHOUSES,
    "invoice_lines": INVOICE_LINES,
    "invoice_line_changes": INVOICE_LINE_CHANGES,
    "stock_updates": STOCK_UPDATES,
    "ar_invoices": AR_INVOICES,
    "ap_invoices": AP_INVOICES,
    "po_lines": PO_LINES,
    "crm_responses": CRM_RESPONSES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
