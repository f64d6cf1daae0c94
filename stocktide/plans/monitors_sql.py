"""DuckDB reference queries for the jobs in ``monitors``, after all available input has been processed."""

from stocktide.plans.cash_sql import BUCKET, IS_OPEN_RECEIVABLE
from stocktide.plans.loads_sql import (
    CRM_RECEIVABLE_EXTRACT,
    EXPORTED_SALES,
    INVOICE_LINE_MERGE,
    select_latest_records,
)
from stocktide.plans.sales_sql import T30
from stocktide.plans.shared_sql import (
    AR,
    SALES_WITH_PRODUCT_CODE,
    IS_COMPLETE_SALE,
    LINES,
    COMPLETE_SALES,
    READINGS,
    sum_cases_between,
    sum_money,
    round_half_even,
)

STREAM_DAILY_SALES = f"""
SELECT product_code, warehouse, delivery_date, sum(cases_sold) AS cases, count(*) AS line_count
FROM {SALES_WITH_PRODUCT_CODE} GROUP BY ALL
"""

STREAM_ORDER_INTAKE = f"""
SELECT warehouse, date_trunc('hour', created_at) AS hour_start, count(*) AS line_count, sum(cases_sold) AS cases,
       count(*) FILTER (created_at::DATE > delivery_date) AS keyed_late
FROM {LINES} JOIN warehouses USING (warehouse) WHERE cases_sold > 0 GROUP BY ALL
"""

STREAM_HISTORY_FILES = f"""
SELECT product_family, size, month, sum(cases_sold) AS cases, count(*) AS line_count, max(file_id) AS last_file_id
FROM {EXPORTED_SALES} GROUP BY ALL
"""

STREAM_SALES_WINDOWS = f"""
SELECT product_id, warehouse, {sum_cases_between("2025-10-24", "2025-10-31")} AS t7,
       {sum_cases_between("2025-10-01", "2025-10-31")} AS t30, {sum_cases_between("2025-07-03", "2025-10-31")} AS t120
FROM ({INVOICE_LINE_MERGE}) WHERE {IS_COMPLETE_SALE} GROUP BY product_id, warehouse HAVING t120 > 0
"""

STREAM_SURGE_ALERTS = f"""
WITH windows AS (
    SELECT product_id, warehouse, delivery_date + age::INT AS alert_date,
           coalesce(sum(cases_sold) FILTER (age <= 7), 0) AS t7, sum(cases_sold) AS t30
    FROM (SELECT *, unnest(range(31)) AS age FROM {COMPLETE_SALES}) GROUP BY ALL
), states AS (
    SELECT product_id, warehouse, alert_date,
           CASE WHEN 10 * t7 >= 7 * t30 THEN 'growth' WHEN t7 = 0 THEN 'decline' END AS alert, t7, t30
    FROM windows WHERE t30 >= 20 AND alert IS NOT NULL AND alert_date <= DATE '2025-10-17'
)
FROM states
ANTI JOIN (SELECT * REPLACE (alert_date + 1 AS alert_date) FROM states) USING (product_id, warehouse, alert_date, alert)
"""

STREAM_SELLING_SPELLS = f"""
SELECT product_id, warehouse, min(delivery_date) AS first_sale, max(delivery_date) AS last_sale,
       count(*) AS line_count, sum(cases_sold) AS cases
FROM (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY product_id, warehouse ORDER BY delivery_date) AS spell
    FROM (
        SELECT *, delivery_date - lag(delivery_date) OVER timeline AS gap FROM {COMPLETE_SALES}
        WINDOW timeline AS (PARTITION BY product_id, warehouse ORDER BY delivery_date)
    )
)
GROUP BY product_id, warehouse, spell
"""

STREAM_STOCK_COVER = f"""
SELECT *, {round_half_even("available / nullif(t30, 0)", 1)} AS months_cover, t30 > 0 AND available < t30 AS low_cover
FROM (
    SELECT product_id, warehouse, update_id, changed_at, on_hand - coalesce(committed, 0) AS available, {T30} AS t30
    FROM (FROM {READINGS} QUALIFY changed_at = max(changed_at) OVER (PARTITION BY product_id, warehouse))
    LEFT JOIN {COMPLETE_SALES} USING (product_id, warehouse)
    GROUP BY ALL
)
"""

STREAM_FEED_HEALTH = """
SELECT warehouse, date_trunc('hour', changed_at) AS hour_start, count(*) AS update_count,
       count(*) FILTER (delay > 3600) AS late_count, max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT ON (update_id) *, floor((epoch_us(published_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM stock_updates
)
GROUP BY ALL
"""

STREAM_UNPOSTED_DELIVERIES = f"""
SELECT line_id, product_id, warehouse, delivery_date, cases_sold
FROM {COMPLETE_SALES} s JOIN warehouses USING (warehouse)
WHERE delivery_date BETWEEN DATE '2025-04-01' AND DATE '2025-10-17' AND NOT EXISTS (
    FROM stock_updates u WHERE u.product_id = s.product_id AND u.warehouse = s.warehouse
        AND u.changed_at::DATE BETWEEN s.delivery_date AND s.delivery_date + 1
)
"""

STREAM_RECEIVABLE_BUCKETS = f"""
WITH winners AS {select_latest_records(CRM_RECEIVABLE_EXTRACT, "invoice_id")}
SELECT {BUCKET} AS bucket, count(*) AS open_invoices, {sum_money("balance")}::DOUBLE AS balance
FROM (FROM winners UNION ALL BY NAME FROM {AR} ANTI JOIN winners USING (invoice_id))
WHERE {IS_OPEN_RECEIVABLE} GROUP BY 1
"""
