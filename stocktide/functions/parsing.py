"""Strict parsers for string columns. Malformed values become null and never raise.

Spark's casts accept padding, exponents and partial dates, so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.numeric import ColumnOrName, column

_INTEGER = r"-?\d+"
_PLAIN_DECIMAL = r"-?(?:\d++\.?\d*+|\.\d++)"
_JSON_NUMBER = r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_US_DATE = r"\d\d?/\d\d?/(?!0000)\d{4}"
_ISO_TIMESTAMP = _ISO_DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` fully matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(matches(text, pattern), column(text).try_cast(data_type))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer written as digits with an optional minus sign."""
    return _read(text, _INTEGER, "bigint")


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a double written as digits with an optional minus sign and decimal point."""
    return _read(text, _PLAIN_DECIMAL, "double")


def json_number(text: ColumnOrName) -> Column:
    """Parse a JSON number with an optional exponent."""
    return _read(text, _JSON_NUMBER, "double")


def json_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean."""
    return _read(text, "true|false", "boolean")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _read(text, _ISO_DATE, "date")


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in yyyy-MM-ddTHH:mm:ss format, with optional fractional seconds."""
    return _read(text, _ISO_TIMESTAMP, "timestamp_ntz")


def export_date(text: ColumnOrName) -> Column:
    """Parse a valid date in M/d/yyyy or yyyy-MM-dd, the two formats used by sales exports.

    US dates are reordered into ISO format and cast, which is several times faster than using a
    date formatter and independent of the session's time parser policy.
    """
    month_and_day = F.substring_index(text, "/", 2)
    reordered = F.concat_ws(
        "-",
        F.substring_index(text, "/", -1),
        F.substring_index(text, "/", 1),
        F.substring_index(month_and_day, "/", -1),
    )
    iso_text = F.when(matches(text, _US_DATE), reordered).when(
        matches(text, _ISO_DATE), column(text)
    )
    return iso_text.try_cast("date")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into each filter, so text would be reparsed for
    every condition. Catalyst can't inline through a generator, and a single-element explode stays
    within whole-stage code generation. Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))
