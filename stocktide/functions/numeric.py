"""Null-preserving arithmetic and exact sums of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal sums are exact, so they don't depend on row order and reversals cancel out exactly.
EXACT_DECIMAL_TYPE = "decimal(28,10)"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def relative_change(current: Column, base: Column) -> Column:
    """Return the change from ``base`` to ``current`` as a fraction of ``base``, or null if ``base`` is 0."""
    return safe_divide(current - base, base)


def round_even(value: ColumnOrName, digits: int) -> Column:
    """Round a double to ``digits`` decimal places by scaling, rounding half to even and scaling back.

    Spark's rounding functions use the double's decimal string representation and break some ties
    differently. Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**digits
    return F.rint(column(value) * scale) / scale + 0.0


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return or_zero(F.sum(F.when(condition, column(value))))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def exact(value: ColumnOrName) -> Column:
    """Cast an amount to decimal for exact summation. Overflow fails the job instead of counting as 0."""
    amount = column(value)
    overflow = F.raise_error(
        F.concat(
            F.lit("an amount is too large to be summed exactly: "),
            amount.cast("string"),
        )
    )
    return F.coalesce(
        amount.try_cast(EXACT_DECIMAL_TYPE),
        F.when(amount.isNotNull() & ~F.isnan(amount), overflow),
    )


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a decimal amount to cents, treating null as 0. The result is still a decimal."""
    return F.bround(or_zero(amount), 2)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact decimal sum rounded to cents, treating nulls as 0."""
    return round_to_cents(F.sum(exact(amount)))
