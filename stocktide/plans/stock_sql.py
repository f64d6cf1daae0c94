"""DuckDB SQL for the expected results of the ``stock`` jobs."""

from stocktide.plans.history_sql import TREND_YOY
from stocktide.plans.purchasing_sql import LATEST_TERMS
from stocktide.plans.sales_sql import POSITIONS_WITH_PACE, T30
from stocktide.plans.shared_sql import (
    LINES,
    PAST_SALES,
    COMPLETE_SALES,
    PRODUCTS,
    READINGS,
    SITE_STOCK,
    sum_cases_between,
    sum_money,
    round_half_even,
)

STOCK_BY_WAREHOUSE = f"""
SELECT product_id, warehouse, label, product_code, item_cost, on_hand, committed, available, inv_value, on_order
FROM {SITE_STOCK} WHERE is_active AND (on_hand > 0 OR on_order > 0)
"""

STOCK_VALUE_ROLLUP = f"""
SELECT grain, CASE WHEN grain LIKE 'site%' THEN label END AS label,
       CASE WHEN grain LIKE '%country' THEN country END AS country, count(DISTINCT product_id) AS product_count,
       sum(on_hand) AS on_hand, coalesce(sum(committed), 0) AS committed, coalesce(sum(inv_value), 0) AS inv_value
FROM (SELECT *, unnest(['site_country', 'site', 'country', 'all']) AS grain FROM {SITE_STOCK} WHERE on_hand > 0)
GROUP BY 1, 2, 3
"""

HISTORY_BY_REPORT = f"""(
    SELECT 'Global' AS report, * FROM {PAST_SALES}
    UNION ALL SELECT label, s.* FROM {PAST_SALES} s JOIN warehouses USING (warehouse)
)"""

_FORECASTS = f"""(
    WITH quarters AS (
        SELECT report, product_family, size, {sum_cases_between("2025-07-01", "2025-09-30")} AS recent,
               {sum_cases_between("2024-07-01", "2024-09-30")} AS year_ago
        FROM {HISTORY_BY_REPORT} GROUP BY ALL
    ), year_before AS (
        SELECT report, product_family, size, (month + INTERVAL 1 YEAR)::DATE AS month, sum(cases_sold) AS cases
        FROM {HISTORY_BY_REPORT} GROUP BY ALL
    ), ahead AS (
        SELECT *, (DATE '2025-10-01' + to_months(horizon))::DATE AS month
        FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon FROM {POSITIONS_WITH_PACE})
    )
    SELECT ahead.*, {TREND_YOY} AS trend_yoy,
           coalesce({round_half_even("trend_yoy * coalesce(cases, 0) + coalesce(cases, 0)", 2)}, t30) AS forecast
    FROM ahead
    LEFT JOIN quarters USING (report, product_family, size)
    LEFT JOIN year_before USING (report, product_family, size, month)
)"""

DEMAND_FORECAST = f"""
SELECT report, product_id, horizon, month, strftime(month, '%B %Y') AS month_name, trend_yoy, forecast
FROM {_FORECASTS}
"""


def _build_projection_sql(
    arrives_this_month: str, arrives_in_forecast_month: str
) -> str:
    """Build SQL that projects monthly opening stock, given predicates for when the inbound shipment arrives."""
    opening_stock_sql = """on_hand - (run_rate - this_month) + first_drop
        + coalesce(sum(later_drop - forecast) OVER earlier, 0)
        + if(bool_or(later_drop IS NULL) OVER earlier, NULL, 0)"""
    return f"""(
        SELECT *, round({opening_stock_sql}, 6) AS opening_stock FROM (
            SELECT *, if(receives_drops AND {arrives_this_month}, next_drop_cases, 0) AS first_drop,
                   if(receives_drops AND {arrives_in_forecast_month}, next_drop_cases, 0) AS later_drop
            FROM {_FORECASTS}
        )
        WINDOW earlier AS (
            PARTITION BY report, product_id ORDER BY horizon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )"""


LEGACY_PROJECTION = _build_projection_sql(
    "month(next_drop_date) = 10", "month(next_drop_date) = month(month - 1)"
)
CALENDAR_PROJECTION = _build_projection_sql(
    "date_trunc('month', next_drop_date) = DATE '2025-10-01'",
    "date_trunc('month', next_drop_date) = month",
)

PROJECTED_STOCK = (
    f"SELECT report, product_id, horizon, month, opening_stock FROM {LEGACY_PROJECTION}"
)
PROJECTED_STOCK_CALENDAR = f"SELECT report, product_id, horizon, month, opening_stock FROM {CALENDAR_PROJECTION}"

DROP_TIMING_IMPACT = f"""
SELECT report, product_id, l.next_drop_date, horizon, l.month, l.opening_stock AS published,
       c.opening_stock AS by_calendar, coalesce(published >= 0 AND by_calendar < 0, false) AS hides_shortage
FROM {LEGACY_PROJECTION} l JOIN {CALENDAR_PROJECTION} c USING (report, product_id, horizon)
WHERE published IS DISTINCT FROM by_calendar
"""

STOCKOUT_OUTLOOK = f"""
SELECT report, product_id, min(month) FILTER (opening_stock < 0) AS first_short_month,
       count(*) FILTER (opening_stock < 0)::INT AS short_months, -min(opening_stock) AS worst_shortfall,
       count(*) FILTER (horizon = 6 AND opening_stock >= 0) > 0 AS recovers
FROM {CALENDAR_PROJECTION} GROUP BY report, product_id HAVING min(opening_stock) < 0
"""

FORECAST_SPLIT_BY_PRODUCT = f"""
SELECT product_id, horizon, share, share * forecast AS split_forecast FROM (
    SELECT *, CASE WHEN trend_yoy IS NULL THEN 1
                   WHEN sum(t120) OVER alike > 0 THEN coalesce(t120, 0) / sum(t120) OVER alike
                   ELSE 1 / count(*) OVER alike END AS share
    FROM {_FORECASTS} WHERE report = 'Global'
    WINDOW alike AS (PARTITION BY product_family, size, horizon)
)
"""


def _build_replenishment_sql(demand_expr: str) -> str:
    return f"""
    WITH RECURSIVE needs AS MATERIALIZED (
        SELECT product_id, horizon, month, greatest(floor(opening_stock), 0)::BIGINT AS projected,
               greatest(ceil({demand_expr}), 0)::BIGINT AS demand,
               if(date_trunc('month', next_drop_date) = month, greatest(floor(next_drop_cases), 0), 0)::BIGINT
                   AS drop_cases
        FROM {CALENDAR_PROJECTION} JOIN ({FORECAST_SPLIT_BY_PRODUCT}) USING (product_id, horizon)
        WHERE report = 'Global'
    ), planned AS (
        SELECT product_id, horizon, month, projected AS opening, demand, drop_cases, 0::BIGINT AS purchase
        FROM needs WHERE horizon = 1
        UNION ALL
        SELECT n.product_id, n.horizon, n.month,
               greatest(p.opening + p.drop_cases + p.purchase - p.demand, 0) AS carried, n.demand, n.drop_cases,
               if(n.horizon >= 3, (greatest(n.demand - carried - n.drop_cases, 0) + 13) // 14 * 14, 0)
        FROM planned p JOIN needs n ON n.product_id = p.product_id AND n.horizon = p.horizon + 1
    )
    SELECT *, greatest(demand - opening - drop_cases - purchase, 0) AS lost,
           greatest(opening + drop_cases + purchase - demand, 0) AS closing
    FROM planned
    """


REPLENISHMENT_PLAN = _build_replenishment_sql("forecast")

PURCHASE_CASH_PLAN = f"""
SELECT date_trunc('month', due)::DATE AS payment_month, count(*) AS purchases, sum(purchase)::BIGINT AS cases,
       sum(if(nj_item_cost IS NULL, purchase, 0))::BIGINT AS uncosted_cases,
       {sum_money("purchase * nj_item_cost")}::DOUBLE AS amount
FROM (
    SELECT *, CASE WHEN terms ILIKE '%prepaid%' THEN month - INTERVAL 2 MONTH
                   WHEN lower(terms) GLOB '*net [0-9]*'
                       THEN month + regexp_extract(lower(terms), 'net ([0-9][0-9]?[0-9]?)', 1)::INT
                   ELSE month END AS due
    FROM ({_build_replenishment_sql(round_half_even("split_forecast", 6))})
    JOIN {PRODUCTS} USING (product_id) LEFT JOIN ({LATEST_TERMS}) USING (product_family)
    WHERE purchase > 0
)
GROUP BY 1
"""

ORDER_ALLOCATION = f"""
SELECT line_id, product_id, warehouse, delivery_date, cases_sold,
       greatest(0, least(cases_sold, coalesce(on_hand, 0) + cases_sold - sum(cases_sold) OVER queue)) AS allocated,
       cases_sold - allocated AS short
FROM {COMPLETE_SALES} SEMI JOIN warehouses USING (warehouse) LEFT JOIN {SITE_STOCK} USING (product_id, warehouse)
WHERE delivery_date > DATE '2025-10-17'
WINDOW queue AS (PARTITION BY product_id, warehouse ORDER BY delivery_date, created_at, line_id)
"""

TRANSFER_PLAN = f"""
WITH cover AS (
    SELECT product_id, warehouse, label, wh_no, coalesce(available, 0) AS available, {T30} AS t30
    FROM {SITE_STOCK} LEFT JOIN {COMPLETE_SALES} USING (product_id, warehouse)
    WHERE is_active GROUP BY 1, 2, 3, 4, 5
), needs AS (
    SELECT product_id, s.warehouse, s.wh_no, ceil(2 * s.t30 - s.available)::BIGINT AS need,
           greatest(floor(nj.available - 2 * nj.t30), 0)::BIGINT AS spare
    FROM cover s JOIN cover nj USING (product_id) WHERE nj.label = 'NJ' AND s.label <> 'NJ' AND need > 0
)
SELECT *, need - transfer_cases AS unmet_cases FROM (
    SELECT product_id, warehouse, need,
           least(need, greatest(spare + need - sum(need) OVER served, 0))::BIGINT AS transfer_cases
    FROM needs WINDOW served AS (PARTITION BY product_id ORDER BY need DESC, wh_no)
)
"""

DEAD_STOCK = f"""
WITH sales AS (FROM {COMPLETE_SALES} WHERE delivery_date <= DATE '2025-10-17')
SELECT product_id, h.warehouse, on_hand, inv_value,
       max(delivery_date) FILTER (s.warehouse = h.warehouse) AS last_sale_date,
       (DATE '2025-10-17' - last_sale_date)::INT AS idle_days,
       count(*) FILTER (s.warehouse <> h.warehouse AND delivery_date >= DATE '2025-06-19') > 0 AS sells_elsewhere
FROM {SITE_STOCK} h LEFT JOIN sales s USING (product_id)
WHERE on_hand > 0 GROUP BY 1, 2, 3, 4
HAVING last_sale_date IS NULL OR last_sale_date < DATE '2025-06-19'
"""

SAFETY_STOCK = f"""
WITH weeks AS (
    SELECT product_id, warehouse, n,
           coalesce(sum(cases_sold) FILTER ((delivery_date - DATE '2025-04-14') // 7 = n), 0) AS cases
    FROM (SELECT *, unnest(range(26)) AS n FROM {COMPLETE_SALES})
    WHERE delivery_date BETWEEN DATE '2025-04-14' AND DATE '2025-10-12' GROUP BY ALL
)
SELECT product_id, warehouse, avg(cases) AS weekly_mean, stddev_samp(cases) AS weekly_sd,
       1.65 * weekly_sd * 2 AS safety_stock, 4 * weekly_mean + safety_stock AS reorder_point,
       coalesce(available, 0) < reorder_point AS reorder_now
FROM weeks JOIN {SITE_STOCK} USING (product_id, warehouse)
WHERE is_active GROUP BY product_id, warehouse, available
"""

_EARLIER_SAFETY_STOCK = SAFETY_STOCK.replace("2025-04-14", "2024-10-14").replace(
    "2025-10-12", "2025-04-13"
)

REORDER_POLICY_REPLAY = f"""
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT product_id, warehouse, (delivery_date - DATE '2025-04-13')::INT AS n, sum(cases_sold) AS cases
    FROM {COMPLETE_SALES} GROUP BY ALL
), days AS (
    SELECT product_id, warehouse, ceil(round(reorder_point, 6))::BIGINT AS reorder_level,
           ceil(round(reorder_point + 4 * weekly_mean, 6))::BIGINT AS top_level, 0 AS n, 0e0 AS wanted, 0e0 AS short,
           top_level::DOUBLE AS stock, [0e0 FOR day IN range(28)] AS orders
    FROM ({_EARLIER_SAFETY_STOCK})
    UNION ALL
    SELECT product_id, warehouse, reorder_level, top_level, n + 1, asked, greatest(asked - supply, 0), rest,
           orders[2:] || [if(covered <= reorder_level, top_level - covered, 0)]
    FROM (
        SELECT d.*, coalesce(cases, 0) AS asked, stock + orders[1] AS supply, greatest(supply - asked, 0) AS rest,
               rest + list_sum(orders[2:]) AS covered
        FROM days d LEFT JOIN daily s ON s.product_id = d.product_id AND s.warehouse = d.warehouse AND s.n = d.n + 1
        WHERE d.n < 182
    )
)
SELECT product_id, warehouse, reorder_level, top_level, sum(wanted) AS demand, sum(short) AS lost,
       count(*) FILTER (orders[28] > 0)::INT AS order_count, count(*) FILTER (short > 0)::INT AS short_days,
       avg(stock) AS average_stock, (demand - lost) / nullif(demand, 0) AS fill_rate
FROM days WHERE n > 0 GROUP BY 1, 2, 3, 4
"""

STOCK_ROLL_FORWARD = f"""
WITH steps AS (
    SELECT *, lag(day) OVER timeline AS since, lag(level) OVER timeline AS earlier FROM (
        SELECT product_id, warehouse, changed_at::DATE AS day, arg_max(on_hand, changed_at) AS level
        FROM {READINGS} WHERE changed_at < TIMESTAMP '2025-10-18' GROUP BY ALL
    ) WINDOW timeline AS (PARTITION BY product_id, warehouse ORDER BY day) QUALIFY since IS NOT NULL
), explained AS (
    SELECT *, (
        SELECT coalesce(sum(cases_sold), 0) FROM {LINES} l
        WHERE l.product_id = s.product_id AND l.warehouse = s.warehouse AND delivery_date BETWEEN since + 1 AND day
    ) AS sales
    FROM steps s
)
SELECT product_id, warehouse, date_trunc('month', day)::DATE AS month, arg_min(earlier, day) AS opening,
       round(sum(greatest(level - earlier + sales, 0)), 6) AS received, round(sum(sales), 6) AS depleted,
       round(sum(greatest(earlier - level - sales, 0)), 6) AS lost, arg_max(level, day) AS closing
FROM explained GROUP BY 1, 2, 3
"""


def _build_value_runs_sql(value_expr: str) -> str:
    """Build SQL that groups consecutive readings with the same ``value_expr`` into runs (gaps and islands)."""
    return f"""(
        SELECT product_id, warehouse, state, min(changed_at) AS valid_from, count(*) AS reading_count,
               lead(min(changed_at)) OVER (PARTITION BY product_id, warehouse ORDER BY min(changed_at)) AS valid_to
        FROM (
            SELECT *, {value_expr} AS state,
                   row_number() OVER (PARTITION BY product_id, warehouse ORDER BY changed_at)
                   - row_number() OVER (PARTITION BY product_id, warehouse, {value_expr} ORDER BY changed_at) AS run
            FROM {READINGS}
        )
        GROUP BY product_id, warehouse, state, run
    )"""


STOCK_LEVEL_HISTORY = f"""
SELECT product_id, warehouse, valid_from, valid_to, state AS on_hand, reading_count FROM {_build_value_runs_sql("on_hand")}
"""

STOCKOUT_SPELLS = f"""
SELECT s.product_id, s.warehouse, valid_from AS started_at, valid_to AS ended_at,
       count(line_id) AS order_lines, coalesce(sum(cases_sold), 0) AS cases_ordered
FROM {_build_value_runs_sql("on_hand <= 0")} s
LEFT JOIN {LINES} l ON l.product_id = s.product_id AND l.warehouse = s.warehouse AND cases_sold > 0
    AND created_at >= valid_from AND created_at < coalesce(valid_to, 'infinity')
WHERE state GROUP BY ALL
"""

LOST_SALES_ESTIMATE = f"""
WITH phases AS (
    SELECT product_id, warehouse, state AS is_out,
           if(state, greatest(valid_from, TIMESTAMP '2025-07-01'), valid_from) AS since,
           least(valid_to, if(state, TIMESTAMP '2025-10-01', TIMESTAMP '2025-10-18')) AS till,
           (epoch_us(till) - epoch_us(since)) / 86400e6 AS days
    FROM {_build_value_runs_sql("on_hand <= 0")} WHERE since < till
), ordered AS (
    SELECT *, (
        SELECT coalesce(sum(cases_sold), 0) FROM {LINES} l
        WHERE l.product_id = p.product_id AND l.warehouse = p.warehouse AND cases_sold > 0
            AND created_at >= since AND created_at < till
    ) AS cases
    FROM phases p
)
SELECT product_id, warehouse, sum(if(is_out, 0, days)) AS days_in_stock, sum(if(is_out, days, 0)) AS days_out,
       sum(if(is_out, 0, cases)) AS ordered_in_stock, sum(if(is_out, cases, 0)) AS ordered_while_out,
       CASE WHEN days_in_stock > 0
            THEN greatest(0, ordered_in_stock / days_in_stock * days_out - ordered_while_out) END AS lost_cases
FROM ordered GROUP BY product_id, warehouse HAVING days_out > 0
"""

STOCK_AGING = f"""
WITH moves AS (
    SELECT *, greatest(on_hand, 0) - greatest(lag(on_hand) OVER timeline, 0) AS move
    FROM {READINGS} WHERE changed_at < TIMESTAMP '2025-10-18'
    WINDOW timeline AS (PARTITION BY product_id, warehouse ORDER BY changed_at)
), layers AS (
    SELECT product_id, warehouse, DATE '2025-10-17' - changed_at::DATE AS age,
           least(move, sum(greatest(move, 0)) OVER (PARTITION BY product_id, warehouse ORDER BY changed_at)
                       + sum(least(move, 0)) OVER (PARTITION BY product_id, warehouse)) AS unsold
    FROM moves
)
SELECT product_id, warehouse, sum(unsold) AS on_hand, sum(if(age <= 30, unsold, 0)) AS cases_0_30,
       sum(if(age BETWEEN 31 AND 90, unsold, 0)) AS cases_31_90, sum(if(age > 90, unsold, 0)) AS cases_over_90,
       sum(unsold * age) / sum(unsold) AS average_age_days
FROM layers WHERE unsold > 0 GROUP BY product_id, warehouse
"""

SALES_AGAINST_STOCK = f"""
SELECT line_id, cases_sold, update_id, on_hand - coalesce(committed, 0) AS available,
       cases_sold > available AS oversold
FROM (FROM {LINES} WHERE cases_sold > 0) l
ASOF LEFT JOIN {READINGS} r
    ON l.product_id = r.product_id AND l.warehouse = r.warehouse AND l.created_at >= r.changed_at
"""

STOCK_TURNOVER = f"""
WITH held AS (
    SELECT product_id, warehouse, greatest(on_hand, 0) AS level,
           greatest(0, epoch_us(lead(changed_at, 1, TIMESTAMP '2025-10-01') OVER timeline)
                       - epoch_us(greatest(changed_at, TIMESTAMP '2025-07-01'))) AS duration
    FROM {READINGS} WHERE changed_at < TIMESTAMP '2025-10-01'
    WINDOW timeline AS (PARTITION BY product_id, warehouse ORDER BY changed_at)
), sold AS (
    SELECT product_id, warehouse, {sum_cases_between("2025-07-01", "2025-09-30")} AS cases
    FROM {COMPLETE_SALES} GROUP BY ALL
)
SELECT product_id, warehouse, sum(level * duration) / sum(duration) AS average_on_hand,
       coalesce(cases, 0) AS cases_sold, cases_sold / nullif(average_on_hand, 0) AS turns
FROM held LEFT JOIN sold USING (product_id, warehouse) GROUP BY product_id, warehouse, cases
"""
