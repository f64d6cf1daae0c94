"""DuckDB reference queries for the jobs in ``reports``."""

from stocktide.plans.cash_sql import BUCKET, OPEN_ITEMS
from stocktide.plans.loads_sql import on_current_tables
from stocktide.plans.purchasing_sql import FAMILY_TERMS, LATEST_TERMS
from stocktide.plans.sales_sql import POSITIONS_WITH_PACE
from stocktide.plans.shared_sql import sum_cases_between, sum_money
from stocktide.plans.stock_sql import (
    CALENDAR_PROJECTION,
    LEGACY_PROJECTION,
    HISTORY_BY_REPORT,
)

_IDENTITY_COLUMNS = "product_id, product_code, description, current_vintage, country, size, bottles_per_case"
_SITE_STOCK_COLUMNS = "item_cost, on_hand, committed, inv_value, on_order"
_METRIC_COLUMNS = """sales_m13, sales_m12, sales_m11, sales_m10, band_120_90, band_90_60, band_60_30, t30, t7, this_month,
    trend_yoy, trend_30d, trend_7d, months_cover, run_rate, forecast_1, forecast_2, forecast_3,
    opening_stock_1, opening_stock_2, opening_stock_3, opening_stock_4"""


def _rows(projection_query: str) -> str:
    """Pivot the projected months to one row per report and product, and join last year's September-December sales."""
    return f"""(
        SELECT * FROM (
            SELECT *, forecast AS forecast_1, lead(forecast, 1) OVER ahead AS forecast_2,
                   lead(forecast, 2) OVER ahead AS forecast_3, opening_stock AS opening_stock_1,
                   lead(opening_stock, 1) OVER ahead AS opening_stock_2,
                   lead(opening_stock, 2) OVER ahead AS opening_stock_3,
                   lead(opening_stock, 3) OVER ahead AS opening_stock_4
            FROM {projection_query} WINDOW ahead AS (PARTITION BY report, product_id ORDER BY horizon)
            QUALIFY horizon = 1
        ) LEFT JOIN (
            SELECT report, product_family, size,
                   {sum_cases_between("2024-09-01", "2024-09-30")} AS sales_m13,
                   {sum_cases_between("2024-10-01", "2024-10-31")} AS sales_m12,
                   {sum_cases_between("2024-11-01", "2024-11-30")} AS sales_m11,
                   {sum_cases_between("2024-12-01", "2024-12-31")} AS sales_m10
            FROM {HISTORY_BY_REPORT} GROUP BY ALL
        ) USING (report, product_family, size)
    )"""


def _company_report_query(projection_query: str, terms_query: str) -> str:
    return f"""
    SELECT {_IDENTITY_COLUMNS}, nj_item_cost, total_on_hand, nj_on_hand, ca_on_hand, total_committed, total_inv_value,
           nj_on_order, next_drop_cases, next_drop_date, {_METRIC_COLUMNS}, terms
    FROM {_rows(projection_query)} r LEFT JOIN ({terms_query}) t ON r.product_family IS NOT DISTINCT FROM t.product_family
    WHERE report = 'Global'
    """


GLOBAL_REPORT = _company_report_query(LEGACY_PROJECTION, FAMILY_TERMS)
GLOBAL_REPORT_CORRECTED = _company_report_query(CALENDAR_PROJECTION, LATEST_TERMS)

RECEIVING_WAREHOUSE_REPORT = f"""
SELECT {_IDENTITY_COLUMNS}, {_SITE_STOCK_COLUMNS}, next_drop_date, {_METRIC_COLUMNS} FROM {_rows(LEGACY_PROJECTION)} WHERE report = 'NJ'
"""

TRANSFER_WAREHOUSE_REPORTS = f"""
SELECT report, {_IDENTITY_COLUMNS}, {_SITE_STOCK_COLUMNS}, {_METRIC_COLUMNS} FROM {_rows(LEGACY_PROJECTION)} WHERE NOT receives_drops
"""

CASH_FLOW_REPORT = f"""
SELECT type, {BUCKET} AS bucket, {sum_money("balance")}::DOUBLE AS balance FROM {OPEN_ITEMS} GROUP BY 1, 2
"""

FULL_REFRESH = f"""
SELECT report, DATE '2025-10-17' AS as_of, count(product_id) AS row_count, coalesce(sum(t30), 0) AS control_total
FROM (SELECT unnest(['Global', 'NJ', 'CA', 'IL', 'VA']) AS report)
LEFT JOIN (
    SELECT p.* FROM {POSITIONS_WITH_PACE} p
    LEFT JOIN (SELECT *, 'Global' AS report FROM ({FAMILY_TERMS})) t
        ON p.report = t.report AND p.product_family IS NOT DISTINCT FROM t.product_family
) USING (report)
GROUP BY report
UNION ALL
SELECT 'Cash Flow', DATE '2025-10-17', 3, {sum_money("balance")}::DOUBLE FROM {OPEN_ITEMS}
"""

REFRESH_FROM_FEEDS = on_current_tables(FULL_REFRESH)
