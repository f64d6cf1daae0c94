"""DuckDB reference queries for the expected output of the ``cash`` jobs."""

from stocktide.plans.shared_sql import (
    AP,
    AR,
    LINES,
    PO,
    PRODUCTS,
    SITE_STOCK,
    sum_money,
    month_columns,
    round_half_even,
)

IS_OPEN_RECEIVABLE = """status = 'O' AND due_date IS NOT NULL AND external_id ILIKE 'FQZ%'
    AND (dba IS NULL OR dba NOT ILIKE '%sample%') AND balance IS DISTINCT FROM 0"""
BUCKET = (
    "if(due_date >= DATE '2025-08-01', strftime(due_date, '%Y-%m'), '3+ Months Ago')"
)
ACCOUNT_BUCKET = (
    "if(due_date < DATE '2025-07-01', '3+ Months Ago', strftime(due_date, '%Y-%m'))"
)

_UNPAID_AMOUNT_USD = "if(currency = '$', total - amount_paid, ((total - amount_paid) / nullif(doc_rate, 0)) * 1.22e0)"
_AMOUNTS_OWED = f"""(
    SELECT *, {round_half_even(_UNPAID_AMOUNT_USD, 2)} AS balance FROM (
        SELECT 'Accounts Payable' AS type, bill_id AS item_id, * FROM {AP} WHERE status = 'O' AND doc_type = 'IN'
        UNION ALL BY NAME
        SELECT 'Purchase Order' AS type, po_line_id AS item_id, * FROM {PO} WHERE status = 'O' AND total > 0
    )
)"""
OPEN_ITEMS = f"""(
    SELECT type, item_id, account, due_date, balance FROM {_AMOUNTS_OWED}
    UNION ALL
    SELECT 'Accounts Receivable', invoice_id, account, due_date, balance FROM {AR} WHERE {IS_OPEN_RECEIVABLE}
)"""

PAYABLE_BALANCES = f"""
SELECT type, item_id, account, due_date, year(due_date)::INT AS due_year, month(due_date)::INT AS due_month,
       balance, {BUCKET} AS bucket
FROM {_AMOUNTS_OWED}
"""

OPEN_RECEIVABLES = f"""
SELECT invoice_id, account, dba, due_date, balance,
       CASE WHEN due_date < DATE '2025-10-01' THEN 'before'
            WHEN due_date > DATE '2025-12-31' THEN 'after' ELSE 'current' END AS due_quarter,
       {BUCKET} AS bucket
FROM {AR} WHERE {IS_OPEN_RECEIVABLE}
"""

LEDGER_BY_ACCOUNT = f"""
SELECT type, account, {ACCOUNT_BUCKET} AS bucket, {sum_money("balance")}::DOUBLE AS balance
FROM {OPEN_ITEMS} WHERE account IS NOT NULL GROUP BY 1, 2, 3
"""

_STATEMENT_COLUMNS = {
    "months_ago_3_plus": "due_date < DATE '2025-07-01'",
    **month_columns("due_date", 2025, 7, count=11),
    "later": "due_date >= DATE '2026-06-01'",
    "undated": "due_date IS NULL",
}
_STATEMENT_CELLS = ", ".join(
    f"if(bool_or({condition}), {sum_money('balance', condition)}, NULL)::DOUBLE AS {name}"
    for name, condition in _STATEMENT_COLUMNS.items()
)

ACCOUNT_STATEMENT_SHEET = f"""
SELECT type, account, {_STATEMENT_CELLS} FROM {OPEN_ITEMS} WHERE account IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_MARGIN = f"""
WITH costs AS (
    SELECT invoice_id, l.cases_sold * coalesce(s.item_cost, p.nj_item_cost) AS line_cost
    FROM {LINES} l LEFT JOIN {SITE_STOCK} s USING (product_id, warehouse) LEFT JOIN {PRODUCTS} p USING (product_id)
), costed AS (
    SELECT invoice_id, sum(line_cost) AS goods FROM costs GROUP BY 1 HAVING bool_and(line_cost IS NOT NULL)
)
SELECT account, date_trunc('quarter', invoice_date)::DATE AS quarter, count(*) AS invoice_count,
       round(sum(if(goods IS NULL, 0, total)), 4) AS revenue, round(coalesce(sum(goods), 0), 4) AS cost,
       round(coalesce(sum(total - goods), 0), 4) AS margin,
       round(sum(if(goods IS NULL, total, 0)), 4) AS uncosted_revenue
FROM {AR} LEFT JOIN costed USING (invoice_id)
WHERE status IN ('O', 'C') AND total IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
"""

NET_CASH_POSITION = f"""
SELECT bucket, receivable::DOUBLE AS receivable, payable::DOUBLE AS payable,
       purchase_order::DOUBLE AS purchase_order, net::DOUBLE AS net,
       sum(net) OVER (ORDER BY nullif(bucket, '3+ Months Ago') NULLS FIRST)::DOUBLE AS running_net
FROM (
    SELECT {BUCKET} AS bucket, {sum_money("balance", "type = 'Accounts Receivable'")} AS receivable,
           {sum_money("balance", "type = 'Accounts Payable'")} AS payable,
           {sum_money("balance", "type = 'Purchase Order'")} AS purchase_order,
           receivable - payable - purchase_order AS net
    FROM {OPEN_ITEMS} GROUP BY 1
)
"""

RECEIVABLE_AGING = f"""
SELECT account, count(*) AS open_invoices, {sum_money("balance", "days <= 0")}::DOUBLE AS not_due,
       {sum_money("balance", "days BETWEEN 1 AND 30")}::DOUBLE AS late_1_30,
       {sum_money("balance", "days BETWEEN 31 AND 60")}::DOUBLE AS late_31_60,
       {sum_money("balance", "days BETWEEN 61 AND 90")}::DOUBLE AS late_61_90,
       {sum_money("balance", "days > 90")}::DOUBLE AS late_over_90,
       min(due_date) AS oldest_due, rank() OVER (ORDER BY {sum_money("balance", "days > 0")} DESC) AS collection_rank
FROM (SELECT *, DATE '2025-10-17' - due_date AS days FROM {AR} WHERE {IS_OPEN_RECEIVABLE})
GROUP BY account
"""

DAYS_SALES_OUTSTANDING = f"""
SELECT month, {sum_money("total", "invoice_date >= month")}::DOUBLE AS billed,
       {sum_money("total", "NOT unpaid AND greatest(invoice_date, paid_date) >= month")}::DOUBLE AS collected,
       {sum_money("total", "unpaid")}::DOUBLE AS outstanding,
       {sum_money("total", "unpaid AND due_date <= last_day(month)")}::DOUBLE AS overdue,
       outstanding / nullif(billed, 0) * day(last_day(month)) AS days_outstanding
FROM (
    SELECT *, coalesce(paid_date > last_day(month), true) AS unpaid
    FROM (SELECT unnest(range(DATE '2024-10-01', DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS month)
    JOIN {AR} ON invoice_date <= last_day(month)
    WHERE status IN ('O', 'C') AND total > 0 AND due_date IS NOT NULL
)
GROUP BY month
"""

CURRENCY_EXPOSURE = f"""
WITH valued AS (
    SELECT account, scenario, {round_half_even("((total - amount_paid) / nullif(doc_rate, 0)) * rate", 2)} AS worth,
           balance AS base
    FROM (
        SELECT *, unnest(['low', 'base', 'high']) AS scenario, unnest([1.10e0, 1.22e0, 1.34e0]) AS rate
        FROM {_AMOUNTS_OWED} WHERE currency IS DISTINCT FROM '$'
    )
)
SELECT account, scenario, count(*) AS item_count, count(*) - count(worth) AS unvalued_count,
       {sum_money("worth")}::DOUBLE AS balance, ({sum_money("worth")} - {sum_money("base")})::DOUBLE AS change
FROM valued GROUP BY account, scenario
"""
