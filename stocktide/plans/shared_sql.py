"""Shared DuckDB SQL fragments for the reference queries.

The queries define each job's expected result under the default settings, with all dates and codes
hardcoded. They favour readability over performance and share no logic with the Spark code.
"""

from stocktide.sources.schemas import TABLES


def table(name: str) -> str:
    """Return a subquery that reads a source table and replaces NaN with null.

    NaN is detected by casting to text, because DuckDB evaluates ``isnan`` from Parquet statistics, which omit NaN.
    """
    columns = (
        (
            f"if({column}::TEXT LIKE '%nan', NULL, {column}) AS {column}"
            if data_type == "double"
            else f'"{column}"'
        )
        for column, data_type in TABLES[name].items()
    )
    return f"(SELECT {', '.join(columns)} FROM {name})"


def round_half_even(value: str, digits: int) -> str:
    """Return SQL that scales a double by a power of ten, rounds half to even, and scales it back."""
    return f"(round_even(({value}) * 1e{digits}, 0) / 1e{digits})"


def sum_money(amount: str, condition: str = "true") -> str:
    """Return SQL for the decimal sum of ``amount`` rounded to cents, or 0 if no rows match."""
    return (
        f"round(coalesce(sum(({amount})::DECIMAL(28, 6)) FILTER ({condition}), 0), 2)"
    )


def sum_cases_between(start_date: str, end_date: str) -> str:
    """Return SQL for the total cases delivered in an inclusive date range, or 0 if no rows match."""
    return f"coalesce(sum(cases_sold) FILTER (delivery_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'), 0)"


def month_columns(
    date_expr: str, start_year: int, start_month: int, count: int
) -> dict[str, str]:
    """Map column names (e.g. m2025_07) to month predicates on ``date_expr`` for ``count`` consecutive months."""
    names = (
        f"m{start_year + index // 12}_{index % 12 + 1:02}"
        for index in range(start_month - 1, start_month - 1 + count)
    )
    return {name: f"strftime({date_expr}, 'm%Y_%m') = '{name}'" for name in names}


def parse_export_date(column: str) -> str:
    """Return SQL that parses an M/d/yyyy or yyyy-MM-dd date, yielding null for invalid values."""
    return rf"""CASE
        WHEN regexp_matches({column}, '^0000|0000$') THEN NULL
        WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime({column}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({column}, '%Y-%m-%d')::DATE
    END"""


PRODUCTS = table("products")
LINES = table("invoice_lines")
AR = table("ar_invoices")
AP = table("ap_invoices")
PO = table("po_lines")
UPDATES = table("stock_updates")
RAW_HISTORY = table("sales_history")

COMPLETE_HISTORY = f"(SELECT * FROM {RAW_HISTORY} WHERE COLUMNS(*) IS NOT NULL)"

DATED_HISTORY = f"""(
    SELECT * FROM (SELECT * REPLACE ({parse_export_date("delivery_date")} AS delivery_date) FROM {COMPLETE_HISTORY})
    WHERE delivery_date IS NOT NULL
)"""

PAST_SALES = f"""(
    SELECT *, date_trunc('month', delivery_date)::DATE AS month
    FROM {DATED_HISTORY} WHERE "sample" = 'N' AND warehouse <> 'DSW'
)"""

SALES_WITH_PRODUCT_CODE = f"""(
    SELECT l.*, p.product_code FROM {LINES} l JOIN products p USING (product_id)
    WHERE cases_sold > 0 AND product_code IS NOT NULL AND delivery_date IS NOT NULL
)"""

IS_COMPLETE_SALE = "cases_sold > 0 AND product_id IS NOT NULL AND warehouse IS NOT NULL AND delivery_date IS NOT NULL"
COMPLETE_SALES = f"(SELECT * FROM {LINES} WHERE {IS_COMPLETE_SALE})"

READINGS = f"""(
    SELECT * FROM {UPDATES} WHERE on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse, changed_at ORDER BY update_id DESC) = 1
)"""

SITE_STOCK = f"""(
    SELECT * FROM (
        SELECT *, 'NJ' AS label, nj_item_cost AS item_cost, nj_on_hand AS on_hand, nj_committed AS committed,
               nj_available AS available, nj_inv_value AS inv_value, nj_on_order AS on_order
        FROM {PRODUCTS}
        UNION ALL SELECT *, 'CA', ca_item_cost, ca_on_hand, ca_committed, ca_available, ca_inv_value, ca_on_order
        FROM {PRODUCTS}
        UNION ALL SELECT *, 'IL', il_item_cost, il_on_hand, il_committed, il_available, il_inv_value, NULL
        FROM {PRODUCTS}
        UNION ALL SELECT *, 'VA', va_item_cost, va_on_hand, va_committed, va_available, va_inv_value, NULL
        FROM {PRODUCTS}
    ) JOIN warehouses USING (label)
)"""
