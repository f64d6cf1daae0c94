"""DuckDB reference queries for the expected output of the ``forecasts`` jobs.

For a fixed recurrence, the query reproduces the full result. For a fitted model, the queries cover every column
except the prediction, plus the actuals that the prediction is scored against.
"""

from stocktide.plans.shared_sql import (
    AR,
    PAST_SALES,
    COMPLETE_SALES,
    READINGS,
    sum_cases_between,
    sum_money,
)

SMOOTHED_DEMAND_FORECAST = f"""
WITH RECURSIVE series AS (
    SELECT product_family, size, list(cases ORDER BY t) AS y FROM (
        SELECT product_family, size, t,
               coalesce(sum(cases_sold) FILTER (date_diff('month', DATE '2022-09-01', month) = t), 0) AS cases
        FROM (SELECT *, unnest(range(1, 37)) AS t FROM {PAST_SALES}) GROUP BY ALL
    ) GROUP BY ALL
), smoothed AS (
    SELECT product_family, size, y, 12 AS t, mean AS level, (list_avg(y[13:24]) - mean) / 12 AS slope,
           [cases - mean FOR cases IN y[1:12]] AS seasons
    FROM (SELECT *, list_avg(y[1:12]) AS mean FROM series)
    UNION ALL
    SELECT product_family, size, y, t + 1, next_level, 0.1 * (next_level - level) + 0.9 * slope,
           list_append(seasons, 0.2 * (y[t + 1] - next_level) + 0.8 * seasons[t - 11])
    FROM (SELECT *, 0.3 * (y[t + 1] - seasons[t - 11]) + 0.7 * (level + slope) AS next_level FROM smoothed)
    WHERE t < 36
)
SELECT product_family, size, step, level + step * slope + seasons[24 + step] AS forecast
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM smoothed WHERE t = 36)
"""

INTERMITTENT_DEMAND_FORECAST = f"""
WITH demands AS (
    SELECT *, week - lag(week, 1, 0) OVER in_order AS gap,
           if(row_number() OVER in_order = 1, 1, 0.1e0)
               * pow(0.9e0, count(*) OVER (PARTITION BY product_id, warehouse) - row_number() OVER in_order) AS weight
    FROM (
        SELECT product_id, warehouse, (delivery_date - DATE '2024-10-07') // 7 + 1 AS week, sum(cases_sold) AS cases
        FROM {COMPLETE_SALES} JOIN warehouses USING (warehouse)
        WHERE delivery_date BETWEEN DATE '2024-10-07' AND DATE '2025-10-12' GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY product_id, warehouse ORDER BY week)
)
SELECT product_id, warehouse, count(*)::INT AS demand_weeks, sum(weight * cases) AS demand_size,
       sum(weight * gap) AS demand_interval, demand_size / demand_interval AS weekly_forecast
FROM demands GROUP BY product_id, warehouse HAVING count(*) <= 26
"""

HELD_OUT_MONTHLY_DEMAND = f"""
SELECT product_family, size, held_out::DATE AS month, sum(if(s.month = held_out, cases_sold, 0)) AS actual,
       sum(if(s.month + INTERVAL 1 YEAR = held_out, cases_sold, 0)) AS naive
FROM (SELECT *, unnest(range(DATE '2025-04-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS held_out FROM {PAST_SALES}) s
GROUP BY product_family, size, held_out HAVING min(delivery_date) < DATE '2025-04-01'
"""

HELD_OUT_QUARTERLY_DEMAND = f"""
SELECT product_family, size, {sum_cases_between("2025-07-01", "2025-09-30")} AS actual,
       {sum_cases_between("2024-07-01", "2024-09-30")} AS naive
FROM {PAST_SALES} GROUP BY ALL HAVING min(delivery_date) < DATE '2025-07-01'
"""

CLUSTERED_FAMILIES = f"""
SELECT product_family, {sum_cases_between("2022-10-01", "2025-09-30")} AS cases
FROM {PAST_SALES} WHERE cases_sold > 0 GROUP BY ALL HAVING cases >= 100
"""

HELD_OUT_STOCKOUTS = f"""
FROM (
    SELECT product_id, warehouse, arg_max(on_hand, changed_at) FILTER (changed_at < '2025-09-01') AS on_hand,
           bool_or(r.on_hand <= 0 AND date_trunc('month', changed_at) = '2025-09-01') AS ran_out
    FROM {READINGS} r GROUP BY 1, 2
)
WHERE on_hand > 0
"""

HELD_OUT_LATE_PAYMENTS = f"""
SELECT invoice_id, account, paid_date IS NULL OR paid_date - due_date > 10 AS late FROM {AR}
WHERE status IN ('O', 'C') AND total > 0 AND account IS NOT NULL AND invoice_date >= '2025-07-01'
    AND due_date BETWEEN '2025-07-01' AND '2025-09-30'
"""

HELD_OUT_RECEIPTS = f"""
SELECT week_start, {sum_money("total", "date_trunc('week', due_date) = week_start")}::DOUBLE AS due,
       {sum_money("total", "date_trunc('week', paid_date) = week_start")}::DOUBLE AS actual
FROM (SELECT DATE '2025-08-04' + 7 * n::INT AS week_start FROM range(8) weeks(n))
LEFT JOIN {AR} ON status IN ('O', 'C') AND total > 0 AND due_date IS NOT NULL
    AND invoice_date < '2025-08-04' AND (paid_date IS NULL OR paid_date >= '2025-08-04')
GROUP BY week_start
"""

SITE_WEIGHTS = f"""
SELECT product_family, site AS warehouse,
       1 + greatest(0, sum(cases_sold) FILTER (
           s.warehouse = site AND delivery_date BETWEEN '2025-07-01' AND '2025-09-30')) AS weight
FROM (SELECT *, unnest((SELECT list(warehouse) FROM warehouses)) AS site FROM {PAST_SALES}) s
GROUP BY product_family, site HAVING {sum_cases_between("2024-11-01", "2025-01-31")} > 0
"""

WINTER_DEMAND = f"SELECT product_family, {sum_cases_between('2024-11-01', '2025-01-31')} FROM {PAST_SALES} GROUP BY 1"

CASES_BY_CALENDAR_MONTH = f"""
SELECT product_family, month(month), {sum_cases_between("2022-10-01", "2025-09-30")}
FROM {PAST_SALES} WHERE cases_sold > 0 GROUP BY ALL
"""

DAILY_PRODUCT_SALES = f"SELECT product_id, delivery_date, sum(cases_sold) FROM {COMPLETE_SALES} GROUP BY ALL"
