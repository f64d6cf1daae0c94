"""Tests for the rounding, parsing and calendar functions."""

from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocktide import Settings
from stocktide.functions import dates, numeric, parsing, periods
from stocktide.functions.periods import Period
from tests.support.sources import columns

DAYS = st.dates(date(1990, 1, 1), date(2100, 1, 1))


def evaluate(spark, expression, values):
    df = columns(spark, position=list(range(len(values))), x=values).orderBy("position")
    return [value for (value,) in df.select(expression).collect()]


@pytest.mark.parametrize("digits", [1, 2])
def test_round_even_matches_numpy_on_ties(spark, digits):
    ratios = [
        numerator / denominator
        for numerator in range(-200, 200)
        for denominator in (8, 20, 40, 200, 7)
    ]
    assert (
        evaluate(spark, numeric.round_even("x", digits), ratios)
        == np.round(ratios, digits).tolist()
    )


def test_round_even_normalizes_negative_zero(spark):
    assert str(evaluate(spark, numeric.round_even("x", 1), [-0.01])) == "[0.0]"


def test_safe_divide_and_clip_propagate_nulls(spark):
    clipped = numeric.clip(numeric.safe_divide(F.lit(3.0), "x"), -1.0, 1.0)
    assert evaluate(spark, clipped, [0.0, None, 1.0, -1.0, 6.0]) == [
        None,
        None,
        1.0,
        -1.0,
        0.5,
    ]


def test_money_sum_is_exact(spark):
    amounts_df = columns(spark, x=[0.1] * 1000 + [1e12, None, -1e12])
    assert amounts_df.select(numeric.money_sum("x").cast("double")).first()[0] == 100.0


@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (
            parsing.export_date,
            {
                "1/2/2025": date(2025, 1, 2),
                "02/29/2024": date(2024, 2, 29),
                "2025-10-03": date(2025, 10, 3),
            },
            [
                "2/29/2025",
                "13/1/2025",
                "1/2/25",
                "2025-1-2",
                " 1/2/2025",
                "1/2/2025\n",
                "1/2/0000",
                "2025",
                "TBD",
                "",
            ],
        ),
        (
            parsing.whole_number,
            {"-7": -7, "007": 7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1.0", " 1", "1e3", "٣", ""],
        ),
        (
            parsing.plain_decimal,
            {"187.5": 187.5, "-2": -2.0, ".5": 0.5, "5.": 5.0},
            ["1,120", "(3)", "2 cs", "1e3", "NaN", "Infinity", "1d", "-", "."],
        ),
        (
            parsing.iso_timestamp,
            {"2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30)},
            ["2025-03-09", "2025-03-09T25:00:00", "2025-02-30T01:00:00", "now"],
        ),
    ],
)
def test_parsers_accept_only_supported_formats(spark, read, readable, unreadable):
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert evaluate(spark, read("x"), [*readable, *unreadable]) == expected


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_times = [datetime(2025, 3, 9, 2, 30, 0, 250_000)]
    assert evaluate(spark, dates.trunc_hour("x"), dst_gap_times) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(
        spark,
        dates.seconds_between(dates.start_of_day(date(2025, 3, 9)), "x"),
        dst_gap_times,
    ) == [9000.25]


def test_iso_year_is_determined_by_thursday_of_week(spark):
    assert evaluate(
        spark, dates.iso_year("x"), [date(2024, 12, 30), date(2023, 1, 1)]
    ) == [2025, 2022]


def test_period_boundaries_for_reporting_date():
    day = date(2025, 10, 17)
    assert periods.trailing_days(day, 7) == Period(date(2025, 10, 10), day)
    assert periods.this_month(day) == Period(date(2025, 10, 1), date(2025, 10, 31))
    assert periods.quarter(day, -1) == Period(date(2025, 7, 1), date(2025, 9, 30))
    assert periods.full_weeks_before(day, 26) == Period(
        date(2025, 4, 14), date(2025, 10, 12)
    )
    assert periods.month_elapsed_fraction(day) == 17 / 31


@given(DAYS, st.integers(-40, 40))
def test_months_between_inverts_month_offset(day, offset):
    assert periods.months_between(day, periods.month_start(day, offset)) == offset


@given(DAYS)
def test_quarters_are_contiguous_and_contain_the_given_date(day):
    current = periods.quarter(day)
    assert current.first <= day <= current.last and current.first.month % 3 == 1
    assert periods.quarter(day, -1).end == current.first


@given(DAYS, st.integers(1, 60))
def test_full_weeks_start_on_monday_and_end_on_previous_sunday(day, count):
    weeks = periods.full_weeks_before(day, count)
    assert (weeks.first.weekday(), weeks.length) == (0, 7 * count)
    assert 1 <= (day - weeks.last).days <= 7


@pytest.mark.parametrize(
    "wrong",
    [
        {"horizon": 12},
        {"horizon": 3},
        {"history_months": 12},
        {"lot_cases": 0},
        {"drop_timing": "x"},
        {"terms": "x"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_money_sum_raises_on_amount_overflow(spark):
    amounts_df = columns(spark, amount=[2e18, 5.0, None])
    assert (
        amounts_df.filter("amount IS DISTINCT FROM 2e18")
        .select(numeric.money_sum("amount"))
        .first()[0]
        == 5
    )
    with pytest.raises(Exception, match="too large to be summed exactly: 2.0E18"):
        amounts_df.select(numeric.money_sum("amount")).collect()
