"""DuckDB reference queries for the jobs in ``loads``."""

from stocktide.plans.shared_sql import (
    LINES,
    PAST_SALES,
    PRODUCTS,
    RAW_HISTORY,
    READINGS,
    parse_export_date,
    table,
)

_CSV_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_DECIMAL = r"-?(\d+\.?\d*|\.\d+)"


def _read(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def _parse_bigint(expr: str) -> str:
    return _read(expr, r"-?\d+", "BIGINT")


def _parse_iso_date(expr: str) -> str:
    return _read(expr, r"\d{4}-\d\d-\d\d", "DATE")


def _parse_iso_timestamp(expr: str) -> str:
    return _read(expr, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", "TIMESTAMP")


HISTORY_CSV_LOAD = f"""
WITH split AS (
    SELECT file_id, line_no, regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD}),){{8}}') AS well_formed,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)] AS f
    FROM history_csv_lines WHERE line_no <> 1 AND line <> ''
), typed AS (
    SELECT *, {_parse_bigint("f[1]")} AS invoice_id, f[2] AS account, f[3] AS product_family,
           {_read("f[4]", _DECIMAL, "DOUBLE")} AS size, f[5] AS warehouse, {parse_export_date("f[6]")} AS delivery_date,
           {_read("f[7]", _DECIMAL, "DOUBLE")} AS cases_sold, f[8] AS "sample",
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_contains(f, '') THEN 'incomplete'
                WHEN invoice_id IS NULL OR size IS NULL OR delivery_date IS NULL OR cases_sold IS NULL
                    THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM split
)
SELECT file_id, line_no, status, invoice_id, account, product_family, size, warehouse, delivery_date,
       cases_sold, "sample"
FROM typed WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM typed WHERE status <> 'ok'
"""

EXPORTED_SALES = f"""(
    SELECT *, date_trunc('month', delivery_date)::DATE AS month
    FROM ({HISTORY_CSV_LOAD}) WHERE status = 'ok' AND "sample" = 'N' AND warehouse <> 'DSW'
)"""

HISTORY_CLEAN = f"""
SELECT invoice_id, account, product_family, size, warehouse, delivery_date, cases_sold,
       year(delivery_date)::INT AS year, month(delivery_date)::INT AS month, week(delivery_date)::INT AS week
FROM {PAST_SALES}
"""

_HISTORY_COLUMNS = 'invoice_id, account, product_family, size, warehouse, delivery_date, cases_sold, "sample"'


def _impute_from_invoice(column: str) -> str:
    unique_value = f"if(count(DISTINCT {column}) OVER invoice = 1 AND invoice_id IS NOT NULL, max({column}) OVER invoice, NULL)"
    return f"coalesce({column}, {unique_value}) AS {column}"


HISTORY_REPAIR = f"""
WITH dated AS (
    SELECT * REPLACE ({parse_export_date("delivery_date")} AS delivery_date) FROM {RAW_HISTORY}
), spelled AS (
    SELECT * REPLACE (upper(trim(warehouse, ' ')) AS warehouse, upper(trim("sample", ' ')) AS "sample", coalesce((
        SELECT if(count(DISTINCT p.product_family) = 1, max(p.product_family), NULL) FROM products p
        WHERE lower(trim(p.product_family, ' ')) = lower(trim(dated.product_family, ' '))
    ), product_family) AS product_family), dated AS as_read
    FROM dated
), filled AS (
    SELECT * REPLACE ({", ".join(map(_impute_from_invoice, ["account", "warehouse", "delivery_date"]))}, coalesce(size, (
        SELECT if(count(DISTINCT p.size) = 1, max(p.size), NULL) FROM {PRODUCTS} p
        WHERE p.product_family = spelled.product_family
    )) AS size)
    FROM spelled WINDOW invoice AS (PARTITION BY invoice_id)
)
SELECT {_HISTORY_COLUMNS},
       CASE WHEN {_HISTORY_COLUMNS.replace(",", " IS NULL OR")} IS NULL THEN 'incomplete'
            WHEN struct_pack({_HISTORY_COLUMNS}) IS DISTINCT FROM as_read THEN 'repaired' ELSE 'intact' END AS status
FROM filled
"""

HISTORY_RESTATE = f"""
SELECT product_family, size, warehouse, month, sum(cases_sold) AS cases, count(*) AS row_count
FROM (
    FROM {PAST_SALES} WHERE month < DATE '2025-09-01'
    UNION ALL BY NAME
    FROM {EXPORTED_SALES} WHERE month >= DATE '2025-09-01'
)
GROUP BY ALL
"""

PARSED_RESPONSES = """(
    SELECT *, CASE WHEN json_type(answer, '$.records') = 'ARRAY' THEN answer -> '$.records[*]' END AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer FROM crm_responses)
)"""


def _json_string_field(field: str) -> str:
    return f"if(json_type(record, '{field}') = 'VARCHAR', record ->> '{field}', NULL)"


def _json_raw_field(field: str) -> str:
    return f"(record -> '{field}')::TEXT"


_RECORDS = f"""(
    SELECT *, {_parse_bigint(_json_raw_field("Id"))} AS id, {_parse_iso_timestamp(_json_string_field("ModifiedAt"))} AS modified_at
    FROM (
        SELECT response_id, object_name, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
        FROM {PARSED_RESPONSES}
    )
)"""

CRM_PRODUCT_EXTRACT = f"""
SELECT response_id, record_no, id AS product_id, modified_at, {_json_string_field("ProductCode")} AS product_code,
       {_json_string_field("Product_Family__c")} AS product_family, {_json_string_field("Description")} AS description,
       {_read(_json_string_field("Size__c"), _DECIMAL, "DOUBLE")} AS size,
       try_cast({_json_raw_field("Cases_On_Hand__c")} AS DOUBLE) AS total_on_hand,
       {_parse_iso_date(_json_string_field("Next_Drop_Date__c"))} AS next_drop_date,
       {_read(_json_raw_field("IsActive"), "true|false", "BOOLEAN")} AS is_active
FROM {_RECORDS} WHERE object_name = 'product'
"""

CRM_RECEIVABLE_EXTRACT = f"""
SELECT response_id, record_no, id AS invoice_id, modified_at, {_json_string_field("Account__c")} AS account,
       {_json_string_field("DBA__c")} AS dba, {_json_string_field("Invoice_Status__c")} AS status, {_json_string_field("External_ID__c")} AS external_id,
       {_parse_iso_date(_json_string_field("Due_Date__c"))} AS due_date, try_cast({_json_raw_field("Balance__c")} AS DOUBLE) AS balance
FROM {_RECORDS} WHERE object_name = 'receivable'
"""


def select_latest_records(query: str, id_column: str) -> str:
    """Build a subquery that selects the latest version of each CRM record."""
    return f"""(
        FROM ({query}) WHERE {id_column} IS NOT NULL AND modified_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {id_column} ORDER BY modified_at DESC, response_id DESC, record_no DESC
        ) = 1
    )"""


_PRODUCT_FIELDS = "product_code, product_family, description, size, total_on_hand, next_drop_date, is_active"

PRODUCT_UPSERT = f"""
WITH winners AS (
    SELECT product_id, struct_pack({_PRODUCT_FIELDS}) AS answered
    FROM {select_latest_records(CRM_PRODUCT_EXTRACT, "product_id")}
)
SELECT product_id, unnest(coalesce(answered, extracted)), country,
       CASE WHEN extracted IS NULL THEN 'inserted'
            WHEN coalesce(answered, extracted) IS DISTINCT FROM extracted THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT product_id, country, struct_pack({_PRODUCT_FIELDS}) AS extracted FROM {PRODUCTS})
FULL JOIN winners USING (product_id)
"""

INVOICE_LINE_MERGE = f"""
SELECT line_id, invoice_id, product_id, item_name, warehouse, delivery_date, cases_sold, change_id AS last_change_id
FROM (
    FROM {LINES} WHERE line_id NOT IN (SELECT line_id FROM invoice_line_changes)
    UNION ALL BY NAME
    FROM {table("invoice_line_changes")}
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
)
"""


_SITES = ("nj", "ca", "il", "va")
_LAST_CHANGE_DATE = """(
    SELECT greatest(max(changed_at)::DATE, DATE '2025-10-17') FROM (
        SELECT changed_at FROM invoice_line_changes UNION ALL SELECT changed_at FROM stock_updates
        UNION ALL SELECT fetched_at FROM crm_responses
    )
)"""


def _render_for_sites(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", site) for site in _SITES)


def _total_stock_delta(measure: str) -> str:
    return _render_for_sites(
        f"(coalesce(new_@_{measure}, 0) - coalesce(@_{measure}, 0))", " + "
    )


def on_current_tables(query: str) -> str:
    """Rewrite ``query`` to read the tables with all feeds applied and end its date windows on the last change date."""
    day_offsets = {
        "10-17": 0,
        "10-10": 7,
        "09-17": 30,
        "08-18": 60,
        "07-19": 90,
        "06-19": 120,
    }
    for month_day, days_back in day_offsets.items():
        query = query.replace(
            f"DATE '2025-{month_day}'", f"((FROM last_change) - {days_back})"
        )
    query = query.replace("17e0", "day((FROM last_change))::DOUBLE")
    return f"""
    WITH last_change AS {_LAST_CHANGE_DATE}, readings AS (
        SELECT product_id AS read_id,
               {_render_for_sites("any_value(struct_pack(on_hand, committed)) FILTER (lower(label) = '@') AS @")}
        FROM (
            FROM {READINGS} JOIN warehouses USING (warehouse) WHERE changed_at >= TIMESTAMP '2025-10-18'
            QUALIFY changed_at = max(changed_at) OVER (PARTITION BY product_id, warehouse)
        ) GROUP BY product_id
    ), answered_products AS (
        SELECT *, {_render_for_sites("coalesce(@.on_hand, @_on_hand) AS new_@_on_hand")},
               {_render_for_sites("coalesce(@.committed, @_committed) AS new_@_committed")},
               {_render_for_sites("coalesce(@.on_hand * @_item_cost, @_inv_value) AS new_@_inv_value")}
        FROM ({PRODUCT_UPSERT})
        LEFT JOIN (
            SELECT * EXCLUDE (country, {_PRODUCT_FIELDS}), total_on_hand AS extracted FROM {PRODUCTS}
        ) USING (product_id)
        LEFT JOIN readings ON read_id = product_id
    ), merged_products AS (
        SELECT * REPLACE (
            {_render_for_sites("new_@_on_hand AS @_on_hand, new_@_committed AS @_committed, new_@_inv_value AS @_inv_value")},
            {_render_for_sites("coalesce(@.on_hand - coalesce(new_@_committed, 0), @_available) AS @_available")},
            coalesce(if(read_id IS NULL, NULL, extracted + ({_total_stock_delta("on_hand")})), total_on_hand) AS total_on_hand,
            total_committed + ({_total_stock_delta("committed")}) AS total_committed,
            total_inv_value + ({_total_stock_delta("inv_value")}) AS total_inv_value
        ) FROM answered_products
    ), changed_invoices AS {select_latest_records(CRM_RECEIVABLE_EXTRACT, "invoice_id")},
    merged_invoices AS (
        FROM changed_invoices UNION ALL BY NAME FROM ar_invoices ANTI JOIN changed_invoices USING (invoice_id)
    ), merged_lines AS (
        SELECT *, NULL AS created_at FROM ({INVOICE_LINE_MERGE})
    ), merged_history AS (
        FROM {PAST_SALES} WHERE month < DATE '2025-09-01'
        UNION ALL BY NAME
        FROM {EXPORTED_SALES} WHERE month >= DATE '2025-09-01'
    )
    FROM (
        WITH products AS (FROM merged_products), ar_invoices AS (FROM merged_invoices),
             invoice_lines AS (FROM merged_lines),
             sales_history AS (SELECT * REPLACE (delivery_date::TEXT AS delivery_date) FROM merged_history)
        FROM ({query})
    )
    """
