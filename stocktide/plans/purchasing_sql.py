"""DuckDB reference queries for the jobs in ``purchasing``."""

from stocktide.plans.shared_sql import PO

ELIGIBLE_LINES = f"""(
    FROM {PO} WHERE active_product AND total > 0 AND warehouse IS DISTINCT FROM 'DSW1'
        AND status IS DISTINCT FROM 'C' AND terms IS DISTINCT FROM '_Refer To Remarks Feild'
)"""

FAMILY_TERMS = f"SELECT DISTINCT product_family, terms FROM {ELIGIBLE_LINES}"

LATEST_TERMS = f"""
SELECT product_family, po_number, terms, count(DISTINCT [terms]) OVER (PARTITION BY product_family) AS terms_count
FROM {ELIGIBLE_LINES}
QUALIFY row_number() OVER (PARTITION BY product_family ORDER BY po_number DESC NULLS LAST, terms NULLS LAST) = 1
"""

TERMS_CHANGES = f"""
SELECT *, lag(po_number) OVER orders AS previous_po_number, lag(terms) OVER orders AS previous_terms
FROM (
    SELECT account, product_family, po_number, min(lower(trim(terms, ' '))) AS terms FROM {PO}
    WHERE total > 0 AND account IS NOT NULL AND product_family IS NOT NULL AND po_number IS NOT NULL
        AND terms <> '_Refer To Remarks Feild'
    GROUP BY 1, 2, 3
)
WINDOW orders AS (PARTITION BY account, product_family ORDER BY po_number)
QUALIFY terms <> previous_terms
"""

SUPPLY_GROUPS = f"""
WITH RECURSIVE supplies AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_family) AS suppliers FROM (
        SELECT DISTINCT account, product_family FROM {PO}
        WHERE total > 0 AND account IS NOT NULL AND product_family IS NOT NULL
    )
), links AS MATERIALIZED (
    SELECT DISTINCT a.account, b.account AS other FROM supplies a JOIN supplies b USING (product_family)
), reach AS (
    FROM links UNION SELECT r.account, l.other FROM reach r JOIN links l ON r.other = l.account
), members AS (
    FROM supplies JOIN (SELECT account, min(other) AS group_account FROM reach GROUP BY account) USING (account)
)
SELECT account, group_account, group_suppliers, group_families, count(*) FILTER (suppliers = 1) AS sole_families
FROM members JOIN (
    SELECT group_account, count(DISTINCT account) AS group_suppliers,
           count(DISTINCT product_family) AS group_families
    FROM members GROUP BY group_account
) USING (group_account)
GROUP BY ALL
"""
