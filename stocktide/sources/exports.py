"""Read sales history CSV exports, either as files or as numbered text lines."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stocktide.functions import parsing
from stocktide.functions.numeric import or_zero
from stocktide.sinks import materialize
from stocktide.sources.conform import conform_to_schema
from stocktide.sources.schemas import SALES_HISTORY, to_ddl

# Export headers, in file order, mapped to canonical column names.
HEADER_TO_COLUMN = {
    "Invoice No": "invoice_id",
    "Account": "account",
    "Item Description: Product Family": "product_family",
    "Item Description: Size": "size",
    "Warehouse": "warehouse",
    "Delivery Date": "delivery_date",
    "Cases Sold": "cases_sold",
    "Sample": "sample",
}
COLUMNS = tuple(HEADER_TO_COLUMN.values())
LINE_KEY = ("file_id", "line_no")

# Fields are read as strings and cast afterwards, because the CSV reader would accept "1,120" or "1e3".
LINE_SCHEMA = to_ddl(dict.fromkeys(COLUMNS, "string"))
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_COLUMN_PARSERS = {
    "invoice_id": parsing.whole_number,
    "size": parsing.plain_decimal,
    "delivery_date": parsing.export_date,
    "cases_sold": parsing.plain_decimal,
}

# A field is either quoted, with inner quotes doubled, or extends to the next comma with balanced quotes.
# Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,"]++|"[^,"]*+")*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(COLUMNS) - 1}}}"


def read_export_files(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header line as raw sales history.

    Columns are matched by name, and all files must have the same header. Extra columns are kept,
    since a null in any column makes a sale incomplete. Unparseable numbers become null; dates remain strings.
    ``multi_line`` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    """
    raw_df = spark.read.options(
        header=True, enforceSchema=False, multiLine=multi_line, **CSV_DIALECT
    ).csv(path)
    df = raw_df.withColumnsRenamed(HEADER_TO_COLUMN)
    extra_columns = {name: "string" for name in df.columns if name not in SALES_HISTORY}
    return conform_to_schema(
        df, {**SALES_HISTORY, **extra_columns}, path, from_text=True
    )


def read_file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of the files under ``path``, each with its file ID and the offset of its file split.

    The file ID is the digits in the file name, so ``sales-2025-09-07.csv`` is 20250907. IDs must be unique.
    """
    file_name = F.col("_metadata.file_name")
    # The file name is URL-encoded, so strip escapes such as %20 along with the non-digits.
    digits = F.regexp_replace(file_name, r"%\p{XDigit}{2}|\D", "")
    invalid_id_error = F.raise_error(
        F.concat(F.lit("an export needs 1 to 18 digits in its name: "), file_name)
    )
    return reader.text(path).select(
        F.coalesce(parsing.whole_number(digits), invalid_id_error).alias("file_id"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line"),
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to the output of ``read_file_lines``, even if a file spans several splits."""
    indexed_lines = materialize(
        lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_key = ["file_id", "offset"]
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shifts = (
        indexed_lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.min("position").alias("first"))
        .select(
            *split_key,
            (or_zero(F.sum("lines").over(preceding_window)) + 1 - F.col("first")).alias(
                "shift"
            ),
        )
    )
    line_no = F.col("position") + F.col("shift")
    return indexed_lines.join(materialize(shifts), split_key).select(
        "file_id", line_no.alias("line_no"), "line"
    )


def _parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line into a struct of strings, or null if it is malformed."""
    return F.when(
        parsing.matches(line, _RECORD_PATTERN),
        F.from_csv(line, LINE_SCHEMA, CSV_DIALECT),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Assign each non-empty data line a ``status``, and populate typed columns if it is ``ok``.

    The status is the first match among ``malformed`` (wrong number of fields or an unclosed quote),
    ``incomplete`` (an empty field), ``bad_value`` (an unparseable number or date) and ``ok``.
    """
    raw_fields = F.col("text")
    typed_fields = F.col("typed")
    parsed_values = F.struct(
        *(
            parser(raw_fields[name]).alias(name)
            for name, parser in _COLUMN_PARSERS.items()
        )
    )
    has_empty_field = F.greatest(
        *(F.coalesce(raw_fields[name], F.lit("")) == "" for name in COLUMNS)
    )
    has_invalid_value = F.greatest(
        *(typed_fields[name].isNull() for name in _COLUMN_PARSERS)
    )
    status = (
        F.when(raw_fields.isNull(), "malformed")
        .when(has_empty_field, "incomplete")
        .when(has_invalid_value, "bad_value")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
        .withColumn("text", parsing.evaluate_once(_parse_csv_fields(F.col("line"))))
        .withColumn("typed", parsing.evaluate_once(parsed_values))
        .withColumn("status", status)
        .select(
            *LINE_KEY,
            "status",
            *(
                F.when(
                    is_valid,
                    (typed_fields if name in _COLUMN_PARSERS else raw_fields)[name],
                ).alias(name)
                for name in COLUMNS
            ),
            "line",
        )
    )


def get_valid_sales(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed sales, with their file ID and line number."""
    return parsed.filter(F.col("status") == "ok").select(*LINE_KEY, *COLUMNS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines, with their file ID, line number, status and raw text."""
    return parsed.filter(F.col("status") != "ok").select(*LINE_KEY, "status", "line")


def find_invalid_headers(lines: DataFrame) -> DataFrame:
    """Return the ID and header of each file whose header doesn't match the expected columns, ignoring quoting."""
    expected = F.struct(
        *(F.lit(header).alias(name) for header, name in HEADER_TO_COLUMN.items())
    )
    line_without_bom = F.regexp_replace("line", "^\ufeff", "")
    is_mismatch = ~_parse_csv_fields(line_without_bom).eqNullSafe(expected)
    return lines.filter((F.col("line_no") == 1) & is_mismatch).select(
        "file_id", F.col("line").alias("header")
    )
