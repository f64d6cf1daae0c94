"""Tests that the replay, which skips days without demand, matches a day-by-day simulation."""

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest

from stocktide.functions.periods import Period
from stocktide.operators.replay import simulate_reorder_policy
from stocktide.plans import stock
from stocktide.sources import Extract
from tests.support.compare import assert_same_rows, collect_sorted_tuples

PERIOD = Period(date(2025, 4, 14), date(2025, 10, 12))


def simulate_daily_replay(reorder_level, order_up_to_level, demand, lead_days):
    """Compute the expected replay metrics from daily ``demand`` using exact arithmetic."""
    on_hand = order_up_to_level
    open_orders = {}
    lost_sales = []
    closing_levels = []
    order_count = 0
    for day in range(PERIOD.length):
        on_hand += open_orders.pop(day, 0)
        lost_sales.append(max(demand[day] - on_hand, 0))
        on_hand = max(on_hand - demand[day], 0)
        closing_levels.append(on_hand)
        position = on_hand + sum(open_orders.values())
        if position <= reorder_level and position < order_up_to_level:
            open_orders[day + lead_days], order_count = (
                order_up_to_level - position,
                order_count + 1,
            )
    total_demand = sum(demand[day] for day in range(PERIOD.length))
    total_lost = sum(lost_sales)
    avg_on_hand = float(sum(closing_levels) / PERIOD.length)
    fill_rate = float(1 - total_lost / total_demand) if total_demand else None
    return (
        float(total_demand),
        float(total_lost),
        order_count,
        sum(map(bool, lost_sales)),
        avg_on_hand,
        fill_rate,
    )


@pytest.mark.parametrize(("lead_weeks", "order_weeks"), [(4, 4), (1, 0), (9, 1)])
def test_replay_matches_daily_simulation_for_sparse_and_dense_fractional_demand(
    spark, source, lead_weeks, order_weeks
):
    rng, demand = random.Random(5), {}
    for product in range(1, 41):
        history_days = rng.sample(range(-182, 0), rng.choice([1, 20, 182]))
        replay_days = rng.sample(range(182), rng.choice([0, 2, 30, 182]))
        demand[product] = Counter(
            {
                day: Fraction(rng.randint(1, 40), 12)
                for day in history_days + replay_days
            }
        )
    lines = [
        {
            "product_id": product,
            "delivery_date": PERIOD.first + timedelta(days=day),
            "cases_sold": float(cases),
        }
        for product, daily_demand in demand.items()
        for day, cases in daily_demand.items()
    ]
    extract = Extract(spark, source(products=[{}] * len(demand), invoice_lines=lines))
    policy_kwargs = {"lead_weeks": lead_weeks, "order_weeks": order_weeks}
    rows = collect_sorted_tuples(
        simulate_reorder_policy(
            extract.products,
            extract.sold_lines,
            extract.sites(),
            PERIOD,
            **policy_kwargs,
        )
    )

    def build_expected_row(product, warehouse, reorder_level, order_up_to_level):
        rounded_demand = Counter(
            {day: round(cases, 9) for day, cases in demand[product].items()}
        )
        metrics = simulate_daily_replay(
            reorder_level, order_up_to_level, rounded_demand, 7 * lead_weeks
        )
        return product, warehouse, reorder_level, order_up_to_level, *metrics

    assert len(rows) == len(demand)
    assert_same_rows(rows, [build_expected_row(*row[:4]) for row in rows])


def test_demand_excludes_incomplete_lines_and_includes_duplicates(spark, source):
    weekly_lines = [
        {"delivery_date": PERIOD.first - timedelta(weeks=week)} for week in range(1, 27)
    ]
    last_day_line = {"line_id": 99, "delivery_date": PERIOD.last, "cases_sold": 5}
    incomplete_lines = [
        {**last_day_line, column: None}
        for column in ("product_id", "warehouse", "delivery_date", "cases_sold")
    ]
    non_sale_lines = [
        {**last_day_line, "cases_sold": cases} for cases in (0, -3, float("nan"))
    ]
    source_dir = source(
        products=[{"product_id": 1}] * 2,
        invoice_lines=weekly_lines
        + [last_day_line] * 2
        + incomplete_lines
        + non_sale_lines,
    )
    expected_row = (1, "SBC1", 4, 8, 10, 2, 1, 1, 8 * 181 / 182, 0.8)
    assert collect_sorted_tuples(stock.reorder_policy_replay(spark, source_dir)) == [
        expected_row,
        expected_row,
    ]
