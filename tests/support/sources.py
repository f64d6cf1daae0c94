"""Build source tables from partial rows that specify only the columns a test needs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.sources.conform import conform_to_schema
from stocktide.sources.schemas import TABLES, to_ddl

SITES = [
    {"warehouse": "SBC1", "wh_no": 0, "label": "NJ", "receives_drops": True},
    {"warehouse": "CAW1", "wh_no": 1, "label": "CA", "receives_drops": False},
    {"warehouse": "ILL1", "wh_no": 2, "label": "IL", "receives_drops": False},
    {"warehouse": "VAW1", "wh_no": 3, "label": "VA", "receives_drops": False},
]
HEADER = (
    "Invoice No,Account,Item Description: Product Family,Item Description: Size,"
    "Warehouse,Delivery Date,Cases Sold,Sample"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

# Unless overridden, the defaults produce a typical row that passes every filter.
_BILL_DEFAULTS = {
    "account": "V1",
    "status": "O",
    "currency": "$",
    "total": 100.0,
    "amount_paid": 0.0,
    "doc_rate": 1.0,
}
_ROW_DEFAULTS = {
    "sales_history": {
        "account": "C1",
        "product_family": "Ridge",
        "size": 750.0,
        "warehouse": "SBC1",
        "sample": "N",
    },
    "products": {
        "product_code": "P1",
        "product_family": "Ridge",
        "size": 750.0,
        "is_active": True,
    },
    "invoice_lines": {
        "product_id": 1,
        "warehouse": "SBC1",
        "cases_sold": 1.0,
        "created_at": "2020-01-01",
    },
    "invoice_line_changes": {
        "op": "update",
        "line_id": 1,
        "product_id": 1,
        "warehouse": "SBC1",
    },
    "stock_updates": {
        "product_id": 1,
        "warehouse": "SBC1",
        "published_at": "2025-10-01",
    },
    "ar_invoices": {"account": "C1", "status": "O", "external_id": "FQZ-1"},
    "ap_invoices": {**_BILL_DEFAULTS, "doc_type": "IN"},
    "po_lines": {**_BILL_DEFAULTS, "product_family": "Ridge", "active_product": True},
    "crm_responses": {"object_name": "product", "fetched_at": "2025-10-18"},
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the declared schema. The first column defaults to the 1-based row number."""
    schema = TABLES[table_name]
    first_column = next(iter(schema))
    filled_rows = [
        {first_column: row_number, **_ROW_DEFAULTS.get(table_name, {}), **row}
        for row_number, row in enumerate(rows, 1)
    ]

    def get_column_values(column, data_type):
        parser = _TEXT_PARSERS.get(data_type)
        raw_values = (row.get(column) for row in filled_rows)
        return [
            parser(value) if parser and isinstance(value, str) else value
            for value in raw_values
        ]

    return pa.table(
        {
            column: pa.array(
                get_column_values(column, data_type), _ARROW_TYPES[data_type]
            )
            for column, data_type in schema.items()
        }
    )


def add_file(source_dir, table_name, rows):
    """Add a Parquet part file to a source table and return its path. ``rows`` is a list or an Arrow table."""
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_draft"
    pq.write_table(table, temp_path)
    return temp_path.rename(part_path)


def write_source(source_dir, **tables):
    """Write all source tables. Omitted tables are empty, except ``warehouses``, which defaults to ``SITES``."""
    for table_name in TABLES:
        add_file(
            source_dir,
            table_name,
            tables.get(table_name, SITES if table_name == "warehouses" else []),
        )
    return str(source_dir)


def make_source_df(spark, table_name, rows):
    """Build a DataFrame from ``rows``, conformed to the table's schema as if read from a source."""
    return conform_to_schema(
        spark.createDataFrame(
            make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
        ),
        TABLES[table_name],
    )


def columns(spark, **values):
    """Build a DataFrame from the given columns. Timestamps have no time zone."""
    table = pa.table(values)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
