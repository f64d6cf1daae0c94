"""DuckDB reference queries for the jobs in ``stages``."""

from stocktide.plans import cash_sql, shared_sql
from stocktide.plans.purchasing_sql import ELIGIBLE_LINES, FAMILY_TERMS
from stocktide.plans.sales_sql import POSITIONS_WITH_PACE, THIS_MONTH, TRAILING_SUMS
from stocktide.plans.shared_sql import (
    AP,
    AR,
    SALES_WITH_PRODUCT_CODE,
    LINES,
    PAST_SALES,
    PO,
    PRODUCTS,
    round_half_even,
)
from stocktide.plans.stock_sql import (
    LEGACY_PROJECTION,
    HISTORY_BY_REPORT,
    STOCK_BY_WAREHOUSE,
)

COMPLETE_HISTORY = f"FROM {shared_sql.COMPLETE_HISTORY}"
SOLD_HISTORY = f"""{COMPLETE_HISTORY} WHERE "sample" = 'N'"""
MANAGED_HISTORY = f"{SOLD_HISTORY} AND warehouse <> 'DSW'"
HISTORY_BY_SITE = f"SELECT s.* EXCLUDE (month), label AS report FROM {PAST_SALES} s JOIN warehouses USING (warehouse)"

DELIVERY_CALENDAR = f"""
SELECT *, year(delivery_date)::INT AS year, month(delivery_date)::INT AS month, week(delivery_date)::INT AS week,
       date_trunc('week', delivery_date)::DATE AS week_start, date_trunc('month', delivery_date)::DATE AS month_start,
       date_trunc('quarter', delivery_date)::DATE AS quarter_start, strftime(delivery_date, '%B %Y') AS month_name,
       date_diff('month', delivery_date, DATE '2025-10-17')::INT AS months_ago
FROM (SELECT warehouse, delivery_date, sum(cases_sold) AS cases FROM {PAST_SALES} GROUP BY ALL)
"""

TYPED_INVOICE_LINES = f"FROM {LINES}"
POSITIVE_SALES = f"FROM {LINES} WHERE cases_sold > 0"

SALES_WITH_CODES = f"""
SELECT l.*, product_code FROM ({POSITIVE_SALES}) l LEFT JOIN products USING (product_id)
"""

SALES_WITH_PERIODS = f"""
SELECT line_id, delivery_date, cases_sold, age BETWEEN 0 AND 7 AS in_t7, age BETWEEN 0 AND 30 AS in_t30,
       age BETWEEN 0 AND 60 AS in_t60, age BETWEEN 0 AND 90 AS in_t90, age BETWEEN 0 AND 120 AS in_t120,
       date_trunc('month', delivery_date) = DATE '2025-10-01' AS in_this_month,
       date_trunc('quarter', delivery_date) = DATE '2025-10-01' AS in_this_quarter
FROM (SELECT *, DATE '2025-10-17' - delivery_date AS age FROM ({POSITIVE_SALES}))
"""

TRAILING_SALES = f"SELECT product_code, {TRAILING_SUMS} FROM {SALES_WITH_PRODUCT_CODE} GROUP BY 1 HAVING t120 > 0"
MONTH_SALES = f"SELECT product_code, {THIS_MONTH} AS this_month FROM {SALES_WITH_PRODUCT_CODE} GROUP BY 1 HAVING this_month > 0"

TRAILING_SALES_BY_WAREHOUSE = f"""
SELECT product_code, warehouse, {TRAILING_SUMS} FROM {SALES_WITH_PRODUCT_CODE} GROUP BY 1, 2 HAVING t120 > 0
"""

MONTH_SALES_BY_WAREHOUSE = f"""
SELECT product_code, warehouse, {THIS_MONTH} AS this_month FROM {SALES_WITH_PRODUCT_CODE} GROUP BY 1, 2 HAVING this_month > 0
"""

_IDENTITY_COLUMNS = "product_id, product_code, description, current_vintage, country, size, bottles_per_case"
_WINDOW_COLUMNS = "t7, t30, t60, t90, t120, this_month"
_COMPANY_POSITIONS = f"{POSITIONS_WITH_PACE} WHERE report = 'Global'"
_SITE_POSITIONS = f"{POSITIONS_WITH_PACE} WHERE report <> 'Global'"

ACTIVE_PRODUCTS = f"FROM {PRODUCTS} WHERE is_active"
PRODUCT_INDEX = f"SELECT {_IDENTITY_COLUMNS} {ACTIVE_PRODUCTS} ORDER BY description, product_code, product_id"

COMPANY_STOCK = f"""
SELECT {_IDENTITY_COLUMNS}, nj_item_cost, total_on_hand, nj_on_hand, ca_on_hand, total_committed, total_inv_value,
       nj_on_order, next_drop_cases, next_drop_date
{ACTIVE_PRODUCTS}
"""

STOCKED_PRODUCTS = f"""
SELECT label AS report, product_id, description, on_hand, on_order
FROM ({STOCK_BY_WAREHOUSE}) JOIN products USING (product_id)
"""

PRODUCTS_WITH_SALES = (
    f"SELECT product_id, product_code, {_WINDOW_COLUMNS} FROM {_COMPANY_POSITIONS}"
)
STOCK_WITH_SALES = (
    f"SELECT report, product_id, product_code, {_WINDOW_COLUMNS} FROM {_SITE_POSITIONS}"
)
MONTHS_OF_COVER = (
    f"SELECT product_id, available, t30, months_cover FROM {_COMPANY_POSITIONS}"
)
MONTHS_OF_COVER_BY_WAREHOUSE = (
    f"SELECT report, product_id, available, t30, months_cover FROM {_SITE_POSITIONS}"
)
SALES_BANDS = f"SELECT report, product_id, t120, band_120_90, band_90_60, band_60_30, t30 FROM {POSITIONS_WITH_PACE}"
TREND_30D = (
    f"SELECT report, product_id, band_60_30, t30, trend_30d FROM {POSITIONS_WITH_PACE}"
)
TREND_7D = f"SELECT report, product_id, t30, t7, trend_7d FROM {POSITIONS_WITH_PACE}"
MONTH_RUN_RATE = (
    f"SELECT report, product_id, this_month, run_rate FROM {POSITIONS_WITH_PACE}"
)

_MONTH_LAGS = range(15, 0, -1)
_SALES_LAG_COLUMNS = ", ".join(f"sales_m{lag}" for lag in _MONTH_LAGS)
_SALES_LAG_SUMS = ", ".join(
    f"sum(if(date_diff('month', month, DATE '2025-10-01') = {lag}, cases_sold, 0)) AS sales_m{lag}"
    for lag in _MONTH_LAGS
)
_HISTORY_JOIN = f"""LEFT JOIN (SELECT report, product_family, size, {_SALES_LAG_SUMS} FROM {HISTORY_BY_REPORT} GROUP BY ALL)
    USING (report, product_family, size)"""

PRODUCTS_WITH_HISTORY = f"SELECT product_id, product_family, size, {_SALES_LAG_COLUMNS} FROM (FROM {_COMPANY_POSITIONS}) {_HISTORY_JOIN}"

STOCK_WITH_HISTORY = f"""
SELECT report, product_id, product_family, size, {_SALES_LAG_COLUMNS} FROM (FROM {_SITE_POSITIONS}) {_HISTORY_JOIN}
"""

TREND_YOY = f"""
SELECT report, product_id, sales_m15, sales_m14, sales_m13, sales_m3, sales_m2, sales_m1, trend_yoy
FROM {LEGACY_PROJECTION} {_HISTORY_JOIN} WHERE horizon = 1
"""

PROJECTED_STOCK_WITH_DROPS = f"""
SELECT report, product_id, on_hand, next_drop_date, next_drop_cases, horizon, month, forecast, opening_stock
FROM {LEGACY_PROJECTION} WHERE receives_drops
"""

_HORIZON_COLUMNS = ", ".join(
    f"max({metric}) FILTER (horizon = {horizon}) AS {metric}_{horizon}"
    for horizon in range(1, 7)
    for metric in ("forecast", "opening_stock")
)
WHOLE_HORIZON = f"SELECT report, product_id, {_HORIZON_COLUMNS} FROM {LEGACY_PROJECTION} GROUP BY 1, 2"

PRODUCTS_WITH_TERMS = f"""
SELECT product_id, p.product_family, terms
FROM ({ACTIVE_PRODUCTS}) p LEFT JOIN ({FAMILY_TERMS}) t ON p.product_family IS NOT DISTINCT FROM t.product_family
"""

COMMITMENT_RATIOS = f"""
SELECT product_id,
       CASE WHEN total_on_hand <> 0 THEN
           greatest(0, least(1, {round_half_even("coalesce(total_committed, 0) / total_on_hand", 2)})) END AS share_committed,
       {round_half_even("total_inv_value / nullif(total_on_hand, 0)", 2)} AS value_per_case
{ACTIVE_PRODUCTS}
"""

LEDGER_DOCUMENTS = f"""
SELECT 'Accounts Receivable' AS type, invoice_id AS item_id, account, status, due_date, total FROM {AR}
UNION ALL SELECT 'Accounts Payable', bill_id, account, status, due_date, total FROM {AP}
UNION ALL SELECT 'Purchase Order', po_line_id, account, status, due_date, total FROM {PO}
"""

OPEN_PAYABLES = f"FROM {AP} WHERE status = 'O' AND doc_type = 'IN'"
OPEN_PURCHASE_ORDERS = f"FROM {PO} WHERE status = 'O' AND total > 0"
LINES_WITH_TERMS = f"SELECT po_line_id, po_number, account, product_family, terms FROM {ELIGIBLE_LINES}"

RECEIVABLE_SCREENING = """
SELECT invoice_id, dba, external_id, coalesce(dba ILIKE '%sample%', false) AS is_sample_account,
       coalesce(external_id ILIKE 'FQZ%', false) AS is_current_booking
FROM ar_invoices
"""

OPEN_ITEMS = f"FROM {cash_sql.OPEN_ITEMS}"
DUE_CALENDAR = f"SELECT *, year(due_date)::INT AS due_year, month(due_date)::INT AS due_month {OPEN_ITEMS}"
AGING_BUCKETS = f"SELECT *, {cash_sql.BUCKET} AS bucket, {cash_sql.ACCOUNT_BUCKET} AS account_bucket {OPEN_ITEMS}"
