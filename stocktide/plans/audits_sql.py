"""DuckDB reference queries for the jobs in ``audits``."""

from stocktide.plans.loads_sql import PARSED_RESPONSES
from stocktide.plans.shared_sql import (
    AP,
    SALES_WITH_PRODUCT_CODE,
    COMPLETE_HISTORY,
    LINES,
    PAST_SALES,
    PRODUCTS,
    RAW_HISTORY,
    READINGS,
    SITE_STOCK,
    parse_export_date,
)


def _rule_query(rule_name: str, relation: str, failure_condition: str) -> str:
    return f"SELECT '{rule_name}' AS rule, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows FROM {relation} r"


_COMPLETE_ROW_COUNT = f"(SELECT count(*) FROM {COMPLETE_HISTORY})"
_HAS_DUPLICATE_CODE = "EXISTS (FROM products o WHERE o.product_code = r.product_code AND o.product_id <> r.product_id)"
_IS_UNKNOWN_PRODUCT = "NOT EXISTS (FROM products p WHERE p.product_id = r.product_id)"
_IS_UNKNOWN_SITE = "warehouse IS NULL OR (warehouse <> 'DSW' AND warehouse NOT IN (SELECT warehouse FROM warehouses))"
_IS_INVALID_DATE = (
    f"delivery_date IS NOT NULL AND {parse_export_date('delivery_date')} IS NULL"
)
_IS_UNKNOWN_FAMILY = """product_family IS NOT NULL AND size IS NOT NULL
    AND NOT EXISTS (FROM products p WHERE p.product_family = r.product_family AND p.size = r.size)"""

SOURCE_QUALITY_AUDIT = " UNION ALL ".join(
    [
        _rule_query("code_missing", "products", "product_code IS NULL"),
        _rule_query("code_shared", "products", _HAS_DUPLICATE_CODE),
        _rule_query("product_unknown", LINES, _IS_UNKNOWN_PRODUCT),
        _rule_query("site_unknown", LINES, _IS_UNKNOWN_SITE),
        _rule_query(
            "line_incomplete", LINES, "delivery_date IS NULL OR cases_sold IS NULL"
        ),
        f"SELECT 'history_incomplete', count(*), count(*) - {_COMPLETE_ROW_COUNT} FROM sales_history",
        _rule_query("date_unreadable", RAW_HISTORY, _IS_INVALID_DATE),
        _rule_query("family_unknown", RAW_HISTORY, _IS_UNKNOWN_FAMILY),
        _rule_query(
            "rate_unusable",
            AP,
            "currency IS DISTINCT FROM '$' AND (doc_rate IS NULL OR doc_rate = 0)",
        ),
        _rule_query(
            "due_date_missing", "ar_invoices", "status = 'O' AND due_date IS NULL"
        ),
        _rule_query(
            "terms_missing",
            "po_lines",
            "terms IS NULL OR terms = '_Refer To Remarks Feild'",
        ),
    ]
)

CRM_RESPONSE_AUDIT = f"""
SELECT response_id, object_name,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN records IS NULL THEN 'error'
            WHEN (answer -> 'done')::TEXT = 'false' OR promised > len(records) THEN 'capped'
            WHEN len(records) = 0 THEN 'empty' ELSE 'complete' END AS status,
       len(records) AS record_count,
       if(promised < len(records), 0, promised - len(records)) AS missing_records,
       CASE WHEN body IS NOT NULL
            THEN nullif(min(response_id) OVER (PARTITION BY object_name, body), response_id) END AS repeat_of
FROM (SELECT *, try_cast((answer -> 'totalSize')::TEXT AS BIGINT) AS promised FROM {PARSED_RESPONSES})
"""


def _mismatch_query(measure: str) -> str:
    site_sum = " + ".join(
        f"coalesce({site}_{measure}, 0)" for site in ("nj", "ca", "il", "va")
    )
    return f"""
    SELECT product_id, '{measure}' AS measure, total_{measure} AS stated, round({site_sum}, 2) AS site_sum,
           round(coalesce(stated, 0) - ({site_sum}), 2) AS difference
    FROM {PRODUCTS} WHERE difference <> 0
    """


STOCK_TOTAL_MISMATCHES = " UNION ALL ".join(
    map(_mismatch_query, ("on_hand", "committed", "inv_value"))
)

HISTORY_INVOICE_RECONCILIATION = f"""
SELECT *, coalesce(history_cases, 0) - coalesce(crm_cases, 0) AS difference,
       CASE WHEN crm_cases IS NULL THEN 'history_only' WHEN history_cases IS NULL THEN 'crm_only'
            ELSE 'differs' END AS finding
FROM (SELECT product_family, size, month, sum(cases_sold) AS history_cases FROM {PAST_SALES} GROUP BY ALL)
FULL JOIN (
    SELECT product_family, size, date_trunc('month', delivery_date)::DATE AS month, sum(cases_sold) AS crm_cases
    FROM {LINES} JOIN {PRODUCTS} USING (product_id)
    WHERE cases_sold IS NOT NULL AND warehouse IS DISTINCT FROM 'DSW'
        AND product_family IS NOT NULL AND size IS NOT NULL
    GROUP BY ALL
) USING (product_family, size, month)
WHERE month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01' AND (finding <> 'differs' OR abs(difference) > 0.005)
"""

STOCK_FEED_RECONCILIATION = f"""
SELECT product_id, warehouse, s.on_hand AS stated, r.on_hand AS last_reading, changed_at AS read_at,
       coalesce(stated, 0) - coalesce(last_reading, 0) AS difference
FROM {SITE_STOCK} s FULL JOIN (
    FROM {READINGS} SEMI JOIN warehouses USING (warehouse) WHERE changed_at < TIMESTAMP '2025-10-18'
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY product_id, warehouse)
) r USING (product_id, warehouse)
WHERE difference <> 0
"""

UNMARKED_SAMPLES = f"""
SELECT product_code, sum(cases_sold) AS cases, sum(cases_sold) FILTER (dba ILIKE '%sample%') AS sample_cases,
       sample_cases / cases AS sample_share
FROM {SALES_WITH_PRODUCT_CODE} LEFT JOIN ar_invoices USING (invoice_id)
WHERE delivery_date BETWEEN DATE '2025-09-17' AND DATE '2025-10-17' GROUP BY product_code HAVING sample_cases > 0
"""

DUPLICATE_INVOICE_LINES = f"""
SELECT line_id AS first_line_id, invoice_id, product_id, warehouse, delivery_date, count(*) OVER alike AS line_count,
       sum(cases_sold) OVER alike - cases_sold AS extra_cases
FROM {LINES} WHERE cases_sold > 0
WINDOW alike AS (PARTITION BY invoice_id, product_id, item_name, warehouse, delivery_date, cases_sold, created_at)
QUALIFY line_count > 1 AND line_id = min(line_id) OVER alike
"""

DUPLICATE_PAYABLES = f"""
WITH bills AS (FROM {AP} WHERE doc_type = 'IN')
SELECT b.bill_id, b.account, b.total, b.status, min(e.bill_id) AS first_bill_id, count(*) AS match_count
FROM bills b JOIN bills e
    ON b.account = e.account AND b.total = e.total AND b.currency IS NOT DISTINCT FROM e.currency
    AND abs(b.due_date - e.due_date) <= 7 AND e.bill_id < b.bill_id
GROUP BY ALL
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE marks AS MATERIALIZED (
    SELECT product_id, 'code' AS kind, product_code AS mark FROM products
    UNION SELECT product_id, 'name', lower(trim(description, ' ')) FROM products
    UNION SELECT product_id, 'name', lower(trim(item_name, ' ')) FROM invoice_lines JOIN products USING (product_id)
), links AS MATERIALIZED (
    SELECT DISTINCT a.product_id, b.product_id AS other FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''
), reach AS (
    SELECT product_id, product_id AS other FROM products
    UNION SELECT r.product_id, l.other FROM reach r JOIN links l ON r.other = l.product_id
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
"""
