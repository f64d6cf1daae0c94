"""DuckDB reference queries for the jobs in ``sales``."""

from stocktide.plans.shared_sql import (
    SALES_WITH_PRODUCT_CODE,
    PRODUCTS,
    SITE_STOCK,
    sum_cases_between,
    round_half_even,
)

T7 = sum_cases_between("2025-10-10", "2025-10-17")
T30 = sum_cases_between("2025-09-17", "2025-10-17")
T60 = sum_cases_between("2025-08-18", "2025-10-17")
T90 = sum_cases_between("2025-07-19", "2025-10-17")
T120 = sum_cases_between("2025-06-19", "2025-10-17")
THIS_MONTH = sum_cases_between("2025-10-01", "2025-10-31")
TRAILING_SUMS = f"{T7} AS t7, {T30} AS t30, {T60} AS t60, {T90} AS t90, {T120} AS t120"

_ITEM_NAME = "min(item_name) FILTER (delivery_date BETWEEN DATE '2025-06-19' AND DATE '2025-10-17')"
_TREND_30D = round_half_even("(t30 - (t60 - t30)) / nullif(t60 - t30, 0)", 1)
_TREND_7D = round_half_even("(t7 - t30 * (7e0 / 30)) / nullif(t30 * (7e0 / 30), 0)", 1)

SALES_WINDOWS = f"""
SELECT product_code, {_ITEM_NAME} AS item_name, {TRAILING_SUMS}, {THIS_MONTH} AS this_month
FROM {SALES_WITH_PRODUCT_CODE} GROUP BY product_code HAVING t120 > 0
"""

SALES_WINDOWS_BY_WAREHOUSE = f"""
SELECT product_code, warehouse, {_ITEM_NAME} AS item_name, {TRAILING_SUMS}, {THIS_MONTH} AS this_month
FROM {SALES_WITH_PRODUCT_CODE} GROUP BY product_code, warehouse HAVING t120 > 0
"""

POSITIONS_WITH_PACE = f"""(
    WITH matched AS (
        SELECT 'Global' AS report, p.*, true AS receives_drops, total_on_hand AS on_hand,
               total_on_hand - total_committed AS available, t7, t30, t60, t90, t120, this_month
        FROM {PRODUCTS} p LEFT JOIN ({SALES_WINDOWS}) USING (product_code)
        WHERE is_active
        UNION ALL BY NAME
        SELECT label AS report, s.*, t7, t30, t60, t90, t120, this_month
        FROM {SITE_STOCK} s LEFT JOIN ({SALES_WINDOWS_BY_WAREHOUSE}) USING (product_code, warehouse)
        WHERE is_active AND (on_hand > 0 OR on_order > 0)
    ), filled AS (
        SELECT * REPLACE (coalesce(t7, 0) AS t7, coalesce(t30, 0) AS t30, coalesce(t60, 0) AS t60,
                          coalesce(t90, 0) AS t90, coalesce(this_month, 0) AS this_month)
        FROM matched
    )
    SELECT *, t120 - t90 AS band_120_90, t90 - t60 AS band_90_60, t60 - t30 AS band_60_30,
           {_TREND_30D} AS trend_30d, {_TREND_7D} AS trend_7d,
           {round_half_even("available / nullif(t30, 0)", 1)} AS months_cover, this_month / (17e0 / 31) AS run_rate
    FROM filled
)"""

SALES_PACE = f"""
SELECT report, product_id, t7, t30, this_month, band_120_90, band_90_60, band_60_30,
       trend_30d, trend_7d, months_cover, run_rate
FROM {POSITIONS_WITH_PACE}
"""

SALES_PACE_BACKFILL = f"""
SELECT product_code, as_of,
       coalesce(sum(cases_sold) FILTER (delivery_date >= as_of - 7), 0) AS t7,
       coalesce(sum(cases_sold) FILTER (delivery_date >= as_of - 30), 0) AS t30,
       sum(cases_sold) AS t60
FROM (SELECT DATE '2025-07-01' + n::INT AS as_of FROM range(92) days(n))
JOIN {SALES_WITH_PRODUCT_CODE} ON delivery_date BETWEEN as_of - 60 AND as_of AND created_at::DATE <= as_of
GROUP BY ALL
"""

GROWTH_DECLINE_FLAGS = f"""
WITH trends AS (
    SELECT *, {_TREND_30D} AS trend_30d, {_TREND_7D} AS trend_7d
    FROM (
        SELECT product_code, warehouse, {T7} AS t7, {T30} AS t30, {T60} AS t60
        FROM {SALES_WITH_PRODUCT_CODE} JOIN warehouses USING (warehouse) GROUP BY ALL
    )
)
SELECT *,
       CASE WHEN trend_30d >= 1 THEN 'growth' WHEN trend_30d <= -0.5 THEN 'decline' END AS flag_30d,
       CASE WHEN trend_7d >= 1 THEN 'growth' WHEN trend_7d <= -0.5 THEN 'decline' END AS flag_7d
FROM trends WHERE t60 >= 50 AND (flag_30d IS NOT NULL OR flag_7d IS NOT NULL)
"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT product_code, cases, row_number() OVER best_first AS sales_rank,
           sum(cases) OVER best_first AS running, sum(cases) OVER () AS total
    FROM (
        SELECT product_code, sum(cases_sold) AS cases FROM {SALES_WITH_PRODUCT_CODE}
        WHERE delivery_date BETWEEN DATE '2024-10-18' AND DATE '2025-10-17' GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY cases DESC, product_code)
)
SELECT product_code, cases, sales_rank, running / total AS cumulative_share,
       CASE WHEN (running - cases) / total < 0.8 THEN 'A'
            WHEN (running - cases) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

TOP_SELLERS_BY_WAREHOUSE = f"""
WITH ranked AS (
    SELECT warehouse, product_code, delivery_date >= DATE '2025-09-17' AS recent, sum(cases_sold) AS cases,
           row_number() OVER (PARTITION BY warehouse, recent ORDER BY cases DESC, product_code)::INT AS place,
           cases / sum(cases) OVER (PARTITION BY warehouse, recent) AS share
    FROM {SALES_WITH_PRODUCT_CODE} JOIN warehouses USING (warehouse)
    WHERE delivery_date BETWEEN DATE '2025-08-18' AND DATE '2025-10-17'
    GROUP BY warehouse, product_code, recent
)
SELECT warehouse, product_code, late.place AS sales_rank, late.cases AS t30, late.share,
       early.place AS previous_rank
FROM (FROM ranked WHERE recent AND place <= 20) late
LEFT JOIN (FROM ranked WHERE NOT recent) early USING (warehouse, product_code)
"""

RUN_RATE_BACKTEST = f"""
WITH per_code AS (
    SELECT month, day_of_month, product_code, sum(cases_sold) AS actual,
           coalesce(sum(cases_sold) FILTER (created_at::DATE < month + day_of_month), 0)
               / (day_of_month / day(last_day(month))) AS estimate
    FROM (
        SELECT *, date_trunc('month', delivery_date)::DATE AS month, unnest([7, 14, 21, 28]) AS day_of_month
        FROM {SALES_WITH_PRODUCT_CODE} WHERE delivery_date BETWEEN DATE '2024-10-01' AND DATE '2025-09-30'
    )
    GROUP BY month, day_of_month, product_code
)
SELECT month, day_of_month, count(*) AS product_count, sum(actual) AS actual, sum(estimate) AS estimate,
       sum(abs(estimate - actual)) AS abs_error
FROM per_code GROUP BY month, day_of_month
"""
