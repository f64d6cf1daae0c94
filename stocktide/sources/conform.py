"""Schema validation and type casting for input data."""

from pyspark.sql import Column, DataFrame

from stocktide.sources.schemas import Schema

# Source types that can be cast to each declared type without changing the meaning of any value.
_COMPATIBLE_SOURCE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "bigint", "float", "decimal"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    name: str = "input",
    *,
    from_text: bool = False,
    stored_filter: Column | None = None,
) -> DataFrame:
    """Select the declared columns, cast them to their declared types and replace NaN with null.

    The source schema is validated first: given an explicit schema, Spark would read a missing column as all
    null, and an empty report would be published silently. With ``from_text``, any source column may be
    a string, and values that fail to cast become null. ``stored_filter`` is applied before casting
    to allow predicate pushdown.
    """
    source_types = dict(df.dtypes)
    if missing := [column for column in schema if column not in source_types]:
        raise SchemaError(f"{name} lacks the columns {', '.join(missing)}")
    for column, target_type in schema.items():
        allowed_types = (
            target_type,
            "string" if from_text else "void",
            *_COMPATIBLE_SOURCE_TYPES.get(target_type, ()),
        )
        if source_types[column].partition("(")[0] not in allowed_types:
            raise SchemaError(
                f"{name}.{column} is {source_types[column]}, but must be {target_type}"
            )
    df = df if stored_filter is None else df.filter(stored_filter)
    return df.selectExpr(
        *(
            _build_cast_expr(column, source_types[column], target_type)
            for column, target_type in schema.items()
        )
    )


def _build_cast_expr(column: str, source_type: str, target_type: str) -> str:
    expr = f"try_cast(`{column}` AS {target_type})"
    if source_type == "timestamp":
        # A cast would use the session time zone. Adding to the epoch always gives UTC.
        expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(`{column}`) * INTERVAL '0.000001' SECOND"
    # Spark orders NaN above every number, so it would pass any "> 0" filter.
    return (
        f"nanvl({expr}, NULL) AS `{column}`"
        if target_type == "double"
        else f"{expr} AS `{column}`"
    )
