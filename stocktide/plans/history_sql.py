"""DuckDB reference queries for the expected output of the ``history`` jobs."""

from stocktide.plans.loads_sql import HISTORY_CSV_LOAD
from stocktide.plans.shared_sql import (
    AR,
    DATED_HISTORY,
    PAST_SALES,
    RAW_HISTORY,
    parse_export_date,
    month_columns,
    round_half_even,
)

_ALL_MONTHS = f"(SELECT list(DISTINCT month) FROM {PAST_SALES})"
_THREE_YEAR_SALES = f"(FROM {PAST_SALES} WHERE delivery_date BETWEEN DATE '2022-10-01' AND DATE '2025-09-30')"

TREND_YOY = f"""CASE WHEN year_ago <> 0
    THEN greatest(-1, least(1, {round_half_even("(recent - year_ago) / year_ago", 2)})) END"""

MONTHLY_HISTORY = f"""
SELECT product_family, size, month, coalesce(sum(cases_sold), 0) AS cases
FROM (SELECT *, unnest({_ALL_MONTHS}) AS month FROM (SELECT DISTINCT product_family, size FROM {PAST_SALES}))
LEFT JOIN {PAST_SALES} USING (product_family, size, month)
GROUP BY ALL
"""

MONTHLY_HISTORY_BY_WAREHOUSE = f"""
SELECT product_family, size, warehouse, month, coalesce(sum(cases_sold), 0) AS cases
FROM (
    SELECT *, unnest({_ALL_MONTHS}) AS month
    FROM (SELECT DISTINCT product_family, size, warehouse FROM {PAST_SALES} JOIN warehouses USING (warehouse))
)
LEFT JOIN {PAST_SALES} USING (product_family, size, warehouse, month)
GROUP BY ALL
"""

_MATRIX_COLUMNS = {
    "earlier": "month < DATE '2022-10-01'",
    **month_columns("month", 2022, 10, count=37),
    "later": "month > DATE '2025-10-01'",
}

MONTHLY_HISTORY_MATRIX_BY_WAREHOUSE = f"""
SELECT product_family, size, warehouse,
       {", ".join(f"sum(if({condition}, cases_sold, 0)) AS {name}" for name, condition in _MATRIX_COLUMNS.items())}
FROM {PAST_SALES} JOIN warehouses USING (warehouse) GROUP BY 1, 2, 3
"""

WEEKLY_SALES = f"""
WITH weeks AS (
    SELECT product_family, size, date_trunc('week', delivery_date)::DATE AS week_start, sum(cases_sold) AS cases
    FROM {PAST_SALES} GROUP BY ALL
)
SELECT product_family, size, w.week_start, isoyear(w.week_start)::INT AS iso_year,
       week(w.week_start)::INT AS iso_week, w.cases,
       coalesce(sum(o.cases) FILTER (o.week_start = w.week_start - 7), 0) AS previous_cases,
       sum(o.cases) / 4 AS average_4w
FROM weeks w JOIN weeks o USING (product_family, size)
WHERE o.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY ALL
"""

YOY_TREND_SERIES = f"""
SELECT *, {TREND_YOY} AS trend_yoy FROM (
    SELECT product_family, size, origin::DATE AS month,
           coalesce(sum(cases_sold) FILTER (date_diff('month', s.month, origin) IN (1, 2, 3)), 0) AS recent,
           coalesce(sum(cases_sold) FILTER (date_diff('month', s.month, origin) IN (13, 14, 15)), 0) AS year_ago
    FROM (
        SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS origin
        FROM {PAST_SALES}
    ) s
    GROUP BY product_family, size, origin
)
"""

SEASONAL_INDEX = f"""
WITH by_month AS (
    SELECT product_family, size, month_of_year::INT AS month_of_year, sum(cases_sold) AS total,
           coalesce(sum(cases_sold) FILTER (month(delivery_date) = month_of_year), 0) AS cases
    FROM (SELECT *, unnest(range(1, 13)) AS month_of_year FROM {_THREE_YEAR_SALES})
    GROUP BY 1, 2, 3
)
SELECT product_family, size, month_of_year, cases, 12 * cases / total AS seasonal_index,
       row_number() OVER (PARTITION BY product_family, size ORDER BY cases DESC, month_of_year) = 1 AS is_peak
FROM by_month WHERE total > 0
"""

DEMAND_TREND_FIT = f"""
WITH calendar AS (
    SELECT product_family, size, min(month) AS first_month,
           unnest(generate_series(min(month), DATE '2025-09-01', INTERVAL 1 MONTH))::DATE AS month
    FROM {_THREE_YEAR_SALES} GROUP BY product_family, size
), series AS (
    SELECT product_family, size, date_diff('month', first_month, month) AS x, coalesce(sum(cases_sold), 0) AS y
    FROM calendar LEFT JOIN {_THREE_YEAR_SALES} USING (product_family, size, month) GROUP BY ALL
)
SELECT product_family, size, count(*)::INT AS months,
       CASE WHEN count(*) >= 3 THEN round(regr_slope(y, x), 8) END AS slope,
       CASE WHEN count(*) >= 3 THEN round(regr_intercept(y, x), 8) END AS intercept,
       CASE WHEN count(*) >= 3 AND min(y) < max(y) THEN round(regr_r2(y, x), 8) END AS r2
FROM series GROUP BY product_family, size
"""

SALES_ANOMALIES = f"""
WITH weeks AS (
    SELECT product_family, DATE '2024-09-30' + 7 * n::INT AS week_start,
           coalesce(sum(cases_sold) FILTER (delivery_date - DATE '2024-09-30' BETWEEN 7 * n AND 7 * n + 6), 0) AS cases
    FROM (SELECT product_family, delivery_date, cases_sold, unnest(range(52)) AS n FROM {PAST_SALES})
    GROUP BY product_family, n
), centred AS (
    SELECT *, median(cases) OVER (PARTITION BY product_family) AS median_cases FROM weeks
), spread AS (
    SELECT *, median(abs(cases - median_cases)) OVER (PARTITION BY product_family) AS deviation FROM centred
)
SELECT *, (cases - median_cases) / deviation AS score FROM spread WHERE deviation <> 0 AND abs(score) > 5
"""

RETURNS_AND_SAMPLES = f"""
SELECT *, returned_cases / nullif(sold_cases, 0) AS return_rate FROM (
    SELECT product_family, date_trunc('quarter', delivery_date)::DATE AS quarter,
           sum(if("sample" <> 'N', cases_sold, 0)) AS sample_cases,
           sum(if("sample" = 'N' AND warehouse = 'DSW', cases_sold, 0)) AS direct_cases,
           sum(if("sample" = 'N' AND warehouse <> 'DSW' AND cases_sold < 0, -cases_sold, 0)) AS returned_cases,
           sum(if("sample" = 'N' AND warehouse <> 'DSW' AND cases_sold >= 0, cases_sold, 0)) AS sold_cases
    FROM {DATED_HISTORY} GROUP BY ALL
)
"""

LAPSED_CUSTOMERS = f"""
WITH habits AS (
    SELECT account, count(DISTINCT delivery_date) AS order_days, sum(cases_sold) AS cases,
           (max(delivery_date) - min(delivery_date)) / (order_days - 1) AS usual_gap_days
    FROM {PAST_SALES} WHERE cases_sold > 0 AND delivery_date <= DATE '2025-10-17' GROUP BY account
), orders AS (
    SELECT account, delivery_date AS day FROM (
        SELECT * REPLACE ({parse_export_date("delivery_date")} AS delivery_date) FROM {RAW_HISTORY}
        UNION ALL BY NAME FROM ({HISTORY_CSV_LOAD})
    ) WHERE cases_sold > 0 AND upper(trim("sample", ' ')) IS DISTINCT FROM 'Y'
    UNION ALL
    SELECT account, invoice_date FROM {AR} WHERE status IS DISTINCT FROM 'V' AND coalesce(total > 0, true)
)
SELECT account, order_days, cases, last_order, usual_gap_days, (DATE '2025-10-17' - last_order)::INT AS silent_days
FROM habits
JOIN (SELECT account, max(day) AS last_order FROM orders WHERE day <= DATE '2025-10-17' GROUP BY 1) USING (account)
WHERE order_days >= 5 AND silent_days > 30 AND silent_days > 3 * usual_gap_days
"""

FAMILIES_SOLD_TOGETHER = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_family) AS invoices
    FROM (SELECT DISTINCT invoice_id, product_family FROM {PAST_SALES} WHERE cases_sold > 0)
)
SELECT *, invoices_both * (SELECT count(DISTINCT invoice_id) FROM held) / (invoices_a * invoices_b) AS lift
FROM (
    SELECT a.product_family AS family_a, b.product_family AS family_b, count(*) AS invoices_both,
           a.invoices AS invoices_a, b.invoices AS invoices_b
    FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.product_family < b.product_family
    GROUP BY ALL HAVING count(*) >= 10
)
"""

FORECAST_BACKTEST = f"""
WITH months AS (
    SELECT product_family, size, month, sum(cases_sold) AS cases FROM {PAST_SALES} GROUP BY ALL
), replayed AS (
    SELECT t.month AS origin, horizon::INT AS horizon, trend_yoy,
           coalesce(sum(cases) FILTER (date_diff('month', t.month, m.month) = horizon), 0) AS actual,
           coalesce(sum(cases) FILTER (date_diff('month', t.month, m.month) = horizon - 12), 0) AS last_year
    FROM (SELECT *, unnest(range(1, 7)) AS horizon FROM ({YOY_TREND_SERIES})) t
    JOIN months m USING (product_family, size)
    WHERE t.month <= DATE '2025-03-01' AND year_ago <> 0
    GROUP BY product_family, size, t.month, horizon, trend_yoy
)
SELECT origin, horizon, count(*) AS series_count, sum(actual) AS actual, sum(forecast) AS forecast,
       sum(abs(forecast - actual)) AS abs_error, sum(abs(last_year - actual)) AS naive_abs_error
FROM (SELECT *, {round_half_even("trend_yoy * last_year + last_year", 2)} AS forecast FROM replayed)
GROUP BY origin, horizon
"""
