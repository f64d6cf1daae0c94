"""Tests for reading tables, CSV exports and CRM responses. The malformed lines and response bodies are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from stocktide import DEFAULTS
from stocktide.operators import history, quality
from stocktide.plans.stock import stock_by_warehouse
from stocktide.sources import Extract, SchemaError, crm, exports
from stocktide.sources.crm_fields import CRM_FIELDS
from stocktide.sources.extract import FORMATS
from stocktide.sources.sites import MAX_SITES
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.sources import HEADER, SITES, make_arrow_table, make_source_df


def test_missing_column_raises_instead_of_reading_as_null(spark, source):
    extract = Extract(
        spark,
        source(
            invoice_lines=make_arrow_table("invoice_lines", [{}]).drop_columns(
                "cases_sold"
            )
        ),
    )
    for read in (extract.table, extract.stream):
        with pytest.raises(
            SchemaError, match="invoice_lines lacks the columns cases_sold"
        ):
            read("invoice_lines")


def test_widens_narrower_type_and_rejects_incompatible_type(spark, source):
    def read_with_total(values):
        bills = (
            make_arrow_table("ap_invoices", [{}])
            .drop_columns("total")
            .append_column("total", values)
        )
        return Extract(spark, source(ap_invoices=bills)).table("ap_invoices")

    assert collect_sorted_tuples(
        read_with_total(pa.array([7], pa.int32())), "total"
    ) == [(7.0,)]
    with pytest.raises(SchemaError, match="ap_invoices.total is string"):
        read_with_total(pa.array(["7"]))


def test_timezone_aware_timestamps_are_read_as_utc(spark, source):
    timestamp = datetime(2025, 11, 2, 6, 30, 0, 1)
    utc_timestamps = pa.array([timestamp], pa.timestamp("us", "UTC"))
    lines = (
        make_arrow_table("invoice_lines", [{}])
        .drop_columns("created_at")
        .append_column("created_at", utc_timestamps)
    )
    assert collect_sorted_tuples(
        Extract(spark, source(invoice_lines=lines)).invoice_lines, "created_at"
    ) == [(timestamp,)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table products"):
        Extract(spark, tmp_path).table("products")


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
@pytest.mark.parametrize("name", ["po_lines", "invoice_lines"])
def test_round_trips_other_formats_with_crm_field_names(
    spark, sample_dir, tmp_path, name, file_format
):
    original_df = Extract(spark, sample_dir).table(name)
    renamed_df = original_df.withColumnsRenamed(
        {column: field for field, column in CRM_FIELDS[name].items()}
    )
    options = FORMATS["csv"] if file_format == "csv" else {}
    renamed_df.write.save(f"{tmp_path}/{name}.{file_format}", file_format, **options)

    result_df = Extract(spark, tmp_path).table(name)
    assert result_df.dtypes == original_df.dtypes
    assert_same_rows(result_df.collect(), original_df.collect())


def test_maps_each_crm_product_field_to_its_column(spark, tmp_path):
    field_names = """Id ProductCode Product_Family__c Description Current_Vintage__c Country__c Size__c Bt_Cs__c
        Cases_On_Hand__c Total_Committed_Cases__c Total_Inv_Value__c Cases__c Next_Drop_Date__c IsActive
        Item_Cost_SBC__c SBC_Cases_OH__c NY_NJ_Committed_Cases__c NY_NJ_Available_Cases__c SBC_Inv_Value__c
        SBC_Cases_on_Order__c Item_Cost_CA__c CA_Cases_OH__c CA_Committed_Cases__c CA_Available_Cases__c
        CA_Inv_Value__c CAW1_Cases_on_Order__c Item_Cost_ILL__c ILL_Cases_OH__c ILL_Committed_Cases__c
        ILL_Available_Cases__c ILL_Inv_Value__c Item_Cost_VA__c VA_Cases_OH__c VA_Committed_Cases__c
        VA_Available_Cases__c VA_Inv_Value__c""".split()
    values = (
        7,
        "P7",
        "Ridge",
        "Red",
        "2021",
        "Chile",
        750,
        12,
        1,
        2,
        3,
        4,
        date(2025, 11, 3),
        True,
        *range(10, 32),
    )
    lines = (",".join(map(str, reversed(line))) for line in (field_names, values))
    Path(tmp_path, "products.csv").write_text("\n".join(lines))
    (product,) = Extract(spark, tmp_path).products.collect()
    assert product == values and (
        product.nj_item_cost,
        product.ca_on_order,
        product.va_inv_value,
    ) == (10, 21, 31)


def test_json_skips_full_schema_inference_when_first_lines_have_all_columns(
    spark, tmp_path
):
    Path(tmp_path, "warehouses.json").write_text(
        "\n".join([*map(json.dumps, SITES * 30), "{cut off"])
    )
    sites_df = Extract(spark, tmp_path).table("warehouses")
    assert sites_df.first().asDict() == SITES[0]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        sites_df.collect()


def test_reads_table_from_raw_crm_responses(spark, tmp_path):
    bill = {
        **dict.fromkeys(CRM_FIELDS["ap_invoices"]),
        "attributes": {"type": "bill"},
        "Due_Date__c": "2025-01-02",
    }
    responses = [
        {
            "done": True,
            "records": [{**bill, "Id": 1, "Total__c": 5}, {**bill, "Id": 2}],
        },
        {"records": []},
    ]
    Path(tmp_path, "ap_invoices.json").write_text("\n".join(map(json.dumps, responses)))
    bills_df = Extract(spark, tmp_path).table("ap_invoices")
    assert collect_sorted_tuples(bills_df, "bill_id", "total", "due_date") == [
        (1, 5.0, date(2025, 1, 2)),
        (2, None, date(2025, 1, 2)),
    ]


def test_clean_history_drops_sale_with_null_in_extra_column(spark, tmp_path):
    lines = [
        f"Sales Rep.,{HEADER}",
        'Ann,1,C1,"Père, ""Fils""",750,SBC1,9/1/2025,2.5,N',
        ",2,C1,Ridge,750,SBC1,9/1/2025,1,N",
        "Ann,3,C1,Ridge,750,SBC1,9/1/2025,lots,N",
    ]
    Path(tmp_path, "sales_history.csv").write_text("\n".join(lines), encoding="utf-8")
    sales_df = history.clean_history(
        Extract(spark, tmp_path).table("sales_history"), DEFAULTS
    )
    assert collect_sorted_tuples(
        sales_df, "product_family", "delivery_date", "cases_sold"
    ) == [('Père, "Fils"', date(2025, 9, 1), 2.5)]


def test_new_site_requires_only_warehouse_row_and_product_columns(spark, source):
    products = make_arrow_table("products", [{"nj_on_hand": 1.0}]).append_column(
        "tx_on_hand", pa.array([9.0])
    )
    sites = [
        *SITES,
        {"warehouse": "TXW1", "wh_no": 4, "label": "TX", "receives_drops": False},
    ]
    stock_df = stock_by_warehouse(spark, source(products=products, warehouses=sites))
    assert collect_sorted_tuples(stock_df, "warehouse", "on_hand") == [
        ("SBC1", 1.0),
        ("TXW1", 9.0),
    ]


def test_rejects_more_than_max_sites(spark, source):
    sites = [{**SITES[0], "warehouse": f"W{index}"} for index in range(MAX_SITES + 1)]
    with pytest.raises(ValueError, match="more than"):
        Extract(spark, source(warehouses=sites)).sites()


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_by_file = {
        20250907: [f"line {index}" * (index % 3) for index in range(900)],
        8: ["only line"],
    }
    landing_dir = tmp_path / "history_csv_lines.csv"
    landing_dir.mkdir()
    (landing_dir / "sales-2025-09-07.csv").write_bytes(
        "\r\n".join(lines_by_file[20250907]).encode()
    )
    (landing_dir / "week 8.csv").write_text("only line\n")
    expected = [
        (file_id, *line)
        for file_id, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(Extract(spark, tmp_path).history_csv_lines.collect(), expected)

    (landing_dir / "latest.csv").write_text("no id\n")
    with pytest.raises(Exception, match="digits in its name: latest.csv"):
        Extract(spark, tmp_path).table("history_csv_lines")


def make_export_lines_df(spark, *lines):
    rows = [
        {"file_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return make_source_df(spark, "history_csv_lines", rows)


def test_export_line_gets_first_matching_status(spark):
    expected_statuses = {
        "1,C1,Ridge,750,SBC1,9/1/2025,2,N": "ok",
        f'1,C1,"{"a," * 200_000}",750,SBC1,9/1/2025,2,N': "ok",
        "1,C1,Ridge,750,SBC1,9/1/2025,2": "malformed",
        "1,C1,Ridge,750,SBC1,9/1/2025,2,N,": "malformed",
        '1,C1,Ridge,750,SBC1,9/1/2025,2,"N': "malformed",
        '1,C1,Ri"dge,750,SBC1,9/1/2025,2,N': "malformed",
        " ": "malformed",
        'x,"",Ridge,750,SBC1,9/1/2025,2,N': "incomplete",
        ",,,,,,,": "incomplete",
        "#1,C1,Ridge,750,SBC1,9/1/2025,2,N": "bad_value",
        "1,C1,Ridge, 750,SBC1,9/1/2025,2,N": "bad_value",
        '1,C1,Ridge,750,SBC1,9/1/2025,"1,120",N': "bad_value",
        "1,C1,Ridge,750,SBC1,9/31/2025,2,N": "bad_value",
    }
    parsed_df = exports.parse_lines(
        make_export_lines_df(spark, HEADER, *expected_statuses, "")
    )
    assert [
        status for _, status in collect_sorted_tuples(parsed_df, "line_no", "status")
    ] == list(expected_statuses.values())


def test_preserves_quoted_and_unquoted_fields_verbatim(spark):
    fields = [
        "1",
        " C1 ",
        'Back\\slash "and" quote\\',
        "750",
        " ",
        "2025-09-01",
        "-0.25",
        "null",
    ]
    quoted_line = ",".join('"{}"'.format(field.replace('"', '""')) for field in fields)
    sales_df = exports.get_valid_sales(
        exports.parse_lines(
            make_export_lines_df(spark, HEADER, ",".join(fields), quoted_line)
        )
    )
    expected = (
        1,
        " C1 ",
        'Back\\slash "and" quote\\',
        750.0,
        " ",
        date(2025, 9, 1),
        -0.25,
        "null",
    )
    assert collect_sorted_tuples(sales_df, *exports.COLUMNS) == [expected, expected]


def test_header_is_invalid_only_when_column_names_differ(spark):
    quoted_header = ",".join(f'"{column}"' for column in HEADER.split(","))
    headers = [
        HEADER,
        quoted_header,
        "\ufeff" + HEADER,
        HEADER.replace("Sample", "Gift"),
        "",
    ]
    lines_df = make_source_df(
        spark,
        "history_csv_lines",
        [{"line_no": 1, "line": header} for header in headers],
    )
    assert collect_sorted_tuples(exports.find_invalid_headers(lines_df), "file_id") == [
        (4,),
        (5,),
    ]


def test_invalid_value_becomes_null_without_dropping_records(spark):
    records = [
        {
            "Id": 5,
            "ModifiedAt": "2025-10-18T00:58:00",
            "Description": "Rosé",
            "Size__c": "assorted",
            "IsActive": 1,
        },
        None,
        {
            "Id": {"nested": 1},
            "ModifiedAt": "today",
            "Size__c": "187.5",
            "IsActive": False,
            "Organic__c": True,
        },
    ]
    responses_df = make_source_df(
        spark, "crm_responses", [{"body": json.dumps({"records": records})}]
    )
    typed_df = crm.records(crm.explode_records(responses_df, crm.PRODUCT))
    assert collect_sorted_tuples(
        typed_df,
        "record_no",
        "product_id",
        "modified_at",
        "description",
        "size",
        "is_active",
    ) == [
        (1, 5, datetime(2025, 10, 18, 0, 58), "Rosé", None, None),
        (2, None, None, None, None, None),
        (3, None, None, None, 187.5, False),
    ]


@pytest.mark.parametrize(
    "kind", [crm.PRODUCT, crm.RECEIVABLE], ids=lambda kind: kind.name
)
def test_mismatched_json_type_parses_as_null(spark, kind):
    fields = ["ModifiedAt", *CRM_FIELDS[kind.table]]
    quoted_values = {
        "Id": "5",
        "Cases_On_Hand__c": "5",
        "Balance__c": "5",
        "IsActive": "true",
    }
    records = [dict.fromkeys(fields, value) for value in ({"a": 1}, ["a"], [5])]
    records += [
        {**dict.fromkeys(fields, value), **quoted_values} for value in (False, 750)
    ]
    body = json.dumps({"records": [*records, json.dumps({"Id": 5}), [{"Id": 5}]]})
    typed_df = crm.records(
        crm.explode_records(
            make_source_df(
                spark, "crm_responses", [{"object_name": kind.name, "body": body}]
            ),
            kind,
        )
    )
    assert [
        set(row) for row in typed_df.drop("response_id", "record_no").collect()
    ] == [{None}] * 7


def test_duplicate_json_key_does_not_affect_other_records(spark):
    responses_df = make_source_df(
        spark, "crm_responses", [{"body": '{"records":[{"Id":1,"Id":2},{"Id":3}]}'}]
    )
    assert collect_sorted_tuples(
        crm.records(crm.explode_records(responses_df, crm.PRODUCT)),
        "record_no",
        "product_id",
    ) == [(1, None), (2, 3)]


def test_crm_response_gets_first_matching_status(spark):
    valid_body = '{"totalSize":1,"done":true,"records":[{}]}'
    expected = [
        (None, "missing", None, None, None),
        (valid_body[:-1], "unreadable", None, None, None),
        (valid_body + " trailing", "unreadable", None, None, None),
        (f"[{valid_body}]", "unreadable", None, None, None),
        ('{"errorCode":"BUSY","totalSize":4}', "error", None, None, None),
        ('{"totalSize":4,"done":true,"records":[{}]}', "capped", 1, 3, None),
        ('{"done":false,"records":[]}', "capped", 0, None, None),
        ('{"totalSize":0,"records":[]}', "empty", 0, 0, None),
        (valid_body, "complete", 1, 0, None),
        (valid_body, "complete", 1, 0, 9),
        (valid_body + " ", "complete", 1, 0, None),
        (None, "missing", None, None, None),
        (valid_body + ",{}] junk", "unreadable", None, None, None),
        (f"{valid_body},{valid_body}", "unreadable", None, None, None),
        ('{"totalSize":"4","done":"false","records":[{}]}', "complete", 1, None, None),
    ]
    audit_df = quality.audit_responses(
        make_source_df(
            spark, "crm_responses", [{"body": body} for body, *_ in expected]
        )
    )
    assert [row[2:] for row in collect_sorted_tuples(audit_df)] == [
        row[1:] for row in expected
    ]
