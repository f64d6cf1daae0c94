"""Parse raw CRM JSON responses into typed rows with canonical column names."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import parsing
from stocktide.sources.crm_fields import CRM_FIELDS

# Values are read as variants and cast afterwards, so one bad value doesn't invalidate its record or
# the rest of the response.
RESPONSE_SCHEMA = "totalSize variant, done variant, records array<variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sort key for record versions: modification time, then response ID, then position in the response.
RECORD_VERSION_COLUMNS = ("modified_at", "response_id", "record_no")


def _parse_json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.to_json(value).startswith('"'), value.cast("string"))


def _make_quoted_parser(
    parser: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    """Build a parser for a value that the CRM encodes as a JSON string."""
    return lambda value: parser(_parse_json_string(value))


def _make_unquoted_parser(
    parser: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    """Build a parser for a JSON number or boolean. Strings keep their quotes and so fail to parse."""
    return lambda value: parser(F.to_json(value))


@dataclass(frozen=True)
class CrmObject:
    """A CRM object type: its name in the feed, its table, and a parser for each column in its responses."""

    name: str
    table: str
    readers: Mapping[str, Callable[[Column], Column]]

    @property
    def id_column(self) -> str:
        """The canonical name of the record ID column."""
        return CRM_FIELDS[self.table]["Id"]

    @property
    def columns(self) -> list[str]:
        """The columns included in responses, excluding the ID and version columns."""
        return list(self.readers)


PRODUCT = CrmObject(
    name="product",
    table="products",
    readers={
        "product_code": _parse_json_string,
        "product_family": _parse_json_string,
        "description": _parse_json_string,
        "size": _make_quoted_parser(parsing.plain_decimal),
        "total_on_hand": _make_unquoted_parser(parsing.json_number),
        "next_drop_date": _make_quoted_parser(parsing.iso_date),
        "is_active": _make_unquoted_parser(parsing.json_boolean),
    },
)
RECEIVABLE = CrmObject(
    name="receivable",
    table="ar_invoices",
    readers={
        "account": _parse_json_string,
        "dba": _parse_json_string,
        "status": _parse_json_string,
        "external_id": _parse_json_string,
        "due_date": _make_quoted_parser(parsing.iso_date),
        "balance": _make_unquoted_parser(parsing.json_number),
    },
)


def _is_single_json_object(body: Column) -> Column:
    """Check whether ``body`` is a single complete JSON object.

    ``from_json`` ignores trailing content, so the body is parsed as the first element of a two-element array.
    The second is a sentinel that is reached only if the body is complete and has no trailing content. It
    contains the body's own digest, so the body cannot forge it.
    """
    digest = F.sha2(body, 256)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"digest":"'), digest, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, "array<struct<digest:string>>", _STRICT_JSON_OPTIONS
    )
    return body.rlike(r"\A[ \t\r\n]*\{") & F.get(elements, 1)["digest"].eqNullSafe(
        digest
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse bodies into ``records``, ``total_size``, ``done`` and ``fault`` (missing, unreadable, error or null)."""
    body, parsed_body = F.col("body"), F.col("answer")
    # A variant can't hold a record with duplicate keys. In that case, fall back to parsing each record separately.
    fallback_records = F.transform(
        F.from_json(body, "records array<string>", _STRICT_JSON_OPTIONS)["records"],
        F.try_parse_json,
    )
    fault = (
        F.when(body.isNull(), "missing")
        .when(~_is_single_json_object(body), "unreadable")
        .when(F.isnull("records"), "error")
    )
    return (
        responses.withColumn(
            "answer",
            parsing.evaluate_once(
                F.from_json(body, RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn(
            "records",
            parsing.evaluate_once(F.coalesce(parsed_body["records"], fallback_records)),
        )
        .withColumn("fault", parsing.evaluate_once(fault))
        .withColumn(
            "total_size",
            _make_unquoted_parser(parsing.json_number)(parsed_body["totalSize"]),
        )
        .withColumn(
            "done", _make_unquoted_parser(parsing.json_boolean)(parsed_body["done"])
        )
        .drop("answer")
    )


def explode_records(responses: DataFrame, crm_object: CrmObject) -> DataFrame:
    """Return one row per ``crm_object`` record, plus one per invalid response body.

    Rows for invalid bodies have a ``fault`` and a null ``record_no``. ``raw`` is the record as JSON, or the
    invalid body. Fields that are missing, have the wrong JSON type or fail to parse are null.
    """
    parsers = {
        crm_object.id_column: _make_unquoted_parser(parsing.whole_number),
        "modified_at": _make_quoted_parser(parsing.iso_timestamp),
    }
    parsers.update(crm_object.readers)
    column_to_field = {
        column: field
        for field, column in {
            "ModifiedAt": "modified_at",
            **CRM_FIELDS[crm_object.table],
        }.items()
    }
    values = F.struct(
        *(
            F.try_variant_get("record", f"$.{column_to_field[name]}", "variant").alias(
                name
            )
            for name in parsers
        )
    )
    is_valid = F.col("fault").isNull()
    return (
        parse_responses(responses.filter(F.col("object_name") == crm_object.name))
        .select(
            "response_id",
            "fault",
            F.when(~is_valid, F.col("body")).alias("unusable"),
            "records",
        )
        .select(
            "*",
            F.posexplode_outer(F.when(is_valid, F.col("records"))).alias(
                "position", "record"
            ),
        )
        .filter(~is_valid | F.isnotnull("position"))
        .withColumn("values", parsing.evaluate_once(values))
        .select(
            "response_id",
            (F.col("position") + 1).alias("record_no"),
            *(
                parser(F.col("values")[name]).alias(name)
                for name, parser in parsers.items()
            ),
            "fault",
            F.coalesce("unusable", F.to_json("record")).alias("raw"),
        )
    )


def validate_merge_fields(records_df: DataFrame, crm_object: CrmObject) -> DataFrame:
    """Set ``fault`` on otherwise valid records that can't be merged because their ID or ``modified_at`` is null."""
    merge_fault = F.when(F.isnull(crm_object.id_column), "no_id").when(
        F.isnull("modified_at"), "no_modified_at"
    )
    return records_df.withColumn("fault", F.coalesce("fault", merge_fault))


def clear_valid_raw_payloads(records_df: DataFrame) -> DataFrame:
    """Set ``raw`` to null on valid rows, keeping it only for diagnosing faults."""
    return records_df.withColumn("raw", F.when(F.isnotnull("fault"), F.col("raw")))


def records(records_df: DataFrame) -> DataFrame:
    """Return the valid typed records."""
    return records_df.filter(F.col("fault").isNull()).drop("fault", "raw")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their source position, rejection reason and raw payload."""
    return records_df.filter(F.col("fault").isNotNull()).select(
        "response_id", "record_no", "fault", "raw"
    )
