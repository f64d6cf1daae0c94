"""DuckDB reference queries for the exact values that the ``estimates`` jobs approximate."""

from stocktide.plans.shared_sql import AR, LINES, PAST_SALES

EXACT_FAMILY_BUYERS = f"""
SELECT product_family, date_trunc('quarter', month)::DATE AS quarter, sum(cases_sold) AS cases,
       count(DISTINCT account) AS buyers
FROM {PAST_SALES} WHERE cases_sold > 0 GROUP BY ALL ORDER BY ALL
"""

EXACT_ROLLING_REACH = f"""
WITH buyers AS (
    SELECT DISTINCT warehouse, month, account FROM {PAST_SALES} JOIN warehouses USING (warehouse) WHERE cases_sold > 0
)
SELECT warehouse, m.month, count(DISTINCT account) FILTER (b.month = m.month) AS buyers_month,
       count(DISTINCT account) AS buyers_12m
FROM (SELECT DISTINCT warehouse, month FROM buyers) m JOIN buyers b USING (warehouse)
WHERE date_diff('month', b.month, m.month) BETWEEN 0 AND 11 GROUP BY ALL ORDER BY ALL
"""

ALL_ORDER_SIZES = f"""
SELECT warehouse, month, list(cases) AS sizes FROM (
    SELECT invoice_id, warehouse, date_trunc('month', delivery_date)::DATE AS month, sum(cases_sold) AS cases
    FROM {LINES} JOIN warehouses USING (warehouse) WHERE cases_sold > 0 GROUP BY ALL
)
WHERE invoice_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL ORDER BY 1, 2
"""

ALL_PAYMENT_DELAYS = f"""
SELECT date_trunc('month', paid_date)::DATE AS month, list(paid_date - due_date) AS delays
FROM {AR} WHERE total > 0 AND paid_date - due_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

EXACT_LINE_COUNTS = f"""
SELECT product_id, count(*) AS line_count FROM {LINES} WHERE cases_sold > 0 AND product_id IS NOT NULL GROUP BY 1
"""
