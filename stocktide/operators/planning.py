"""Stock planning: projected shortages, transfers between sites, purchases, safety stock and dead stock."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month, trunc_week
from stocktide.functions.numeric import (
    clamp_non_negative,
    money_sum,
    or_zero,
    safe_divide,
    round_even,
    sum_where,
)
from stocktide.functions.parsing import evaluate_once
from stocktide.functions.periods import full_weeks_before, trailing_days
from stocktide.operators import history, sales, stock
from stocktide.operators.outlook import build_horizon_array, with_projected_stock
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.settings import Settings
from stocktide.sinks import materialize
from stocktide.skew import running_totals, salted_lookup
from stocktide.sources.sites import Site, matches_any_site, build_site_array


def find_shortages(outlook: DataFrame, settings: Settings) -> DataFrame:
    """Find positions with negative projected stock: first month, duration, worst shortfall and recovery flag."""
    shortage_months = F.filter(
        build_horizon_array(settings, "opening_stock"),
        lambda month: month["opening_stock"] < 0,
    )
    return (
        outlook.withColumn("short", evaluate_once(shortage_months))
        .filter(F.size("short") > 0)
        .select(
            "report",
            "product_id",
            F.array_min("short.month").alias("first_short_month"),
            F.size("short").alias("short_months"),
            (-F.array_min("short.opening_stock")).alias("worst_shortfall"),
            (F.col(f"opening_stock_{settings.horizon}") >= 0)
            .eqNullSafe(True)
            .alias("recovers"),
        )
    )


def find_drop_timing_errors(outlook: DataFrame, settings: Settings) -> DataFrame:
    """Find months where legacy and calendar drop timing project different stock, and flag hidden shortages."""
    legacy_renames = {
        f"opening_stock_{months_ahead}": f"published_{months_ahead}"
        for months_ahead in range(1, settings.horizon + 1)
    }
    projections = with_projected_stock(
        outlook, replace(settings, drop_timing="legacy")
    ).withColumnsRenamed(legacy_renames)
    projections = with_projected_stock(
        projections, replace(settings, drop_timing="calendar")
    )
    months = F.inline(build_horizon_array(settings, "published", "opening_stock"))
    legacy_stock = F.col("published")
    calendar_stock = F.col("opening_stock")
    return (
        projections.select("report", "product_id", "next_drop_date", months)
        .filter(~legacy_stock.eqNullSafe(calendar_stock))
        .withColumn(
            "hides_shortage",
            ((legacy_stock >= 0) & (calendar_stock < 0)).eqNullSafe(True),
        )
        .withColumnRenamed("opening_stock", "by_calendar")
    )


def with_forecast_share(outlook: DataFrame) -> DataFrame:
    """Add each product's ``share`` of the forecast for its family and size, weighted by trailing 120-day sales.

    Groups with no sales are split equally. Without a trend the forecast is already per product, so the share is 1.
    """
    group_keys = ["report", *history.SERIES_KEYS]
    weighted_products = materialize(outlook.withColumn("weight", or_zero("t120")))
    group_totals = weighted_products.groupBy(*group_keys).agg(
        F.sum("weight").alias("weights"), F.count("*").alias("members")
    )
    weighted_share = F.coalesce(safe_divide("weight", "weights"), 1 / F.col("members"))
    share = F.when(F.col("trend_yoy").isNull(), 1.0).otherwise(weighted_share)
    return salted_lookup(weighted_products, group_totals, group_keys).select(
        *outlook.columns, share.alias("share")
    )


def split_forecast(outlook: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per report, product and forecast month, with the product's share of the forecast."""
    months = build_horizon_array(settings, "forecast").alias("months")
    return (
        with_forecast_share(
            outlook.select(
                "report",
                *history.SERIES_KEYS,
                "product_id",
                "trend_yoy",
                "t120",
                months,
            )
        )
        .select("report", "product_id", "share", F.inline("months"))
        .withColumn("split_forecast", F.col("share") * F.col("forecast"))
    )


def with_allocated_forecast(outlook: DataFrame, settings: Settings) -> DataFrame:
    """Scale each product's forecasts by its share so that planned quantities are additive."""
    forecast_columns = [
        f"forecast_{months_ahead}" for months_ahead in range(1, settings.horizon + 1)
    ]
    return with_forecast_share(outlook).withColumns(
        {name: round_even(F.col("share") * F.col(name), 6) for name in forecast_columns}
    )


def plan_replenishment(outlook: DataFrame, settings: Settings) -> DataFrame:
    """Plan each position's purchases month by month, in whole lots that arrive after the lead time.

    Quantities are whole cases: demand is rounded up and supply down. Unmet demand is lost, not backordered.
    """

    def plan_month(acc: Column, month: Column) -> Column:
        previous_closing = F.try_element_at(acc, F.lit(-1))["closing"]
        opening = F.coalesce(
            previous_closing, clamp_non_negative(F.floor("opening_stock_1"))
        )
        demand = clamp_non_negative(F.ceil(month["forecast"]))
        drop_cases = clamp_non_negative(
            F.when(
                trunc_month("next_drop_date") == month["month"],
                F.floor("next_drop_cases"),
            )
        )
        lots = F.ceil((demand - opening - drop_cases) / settings.lot_cases)
        purchase = clamp_non_negative(
            F.when(month["horizon"] > settings.lead_months, lots * settings.lot_cases)
        )
        surplus = opening + drop_cases + purchase - demand
        month_plan = F.struct(
            month["horizon"].alias("horizon"),
            month["month"].alias("month"),
            opening.alias("opening"),
            demand.alias("demand"),
            drop_cases.alias("drop_cases"),
            purchase.alias("purchase"),
            clamp_non_negative(-surplus).alias("lost"),
            clamp_non_negative(surplus).alias("closing"),
        )
        return F.array_append(acc, month_plan)

    empty_plan = F.array().cast(
        "array<struct<horizon:int, month:date, opening:bigint, demand:bigint, drop_cases:bigint,"
        " purchase:bigint, lost:bigint, closing:bigint>>"
    )
    plan = F.aggregate(
        build_horizon_array(settings, "forecast"), empty_plan, plan_month
    )
    return outlook.select("report", "product_id", F.inline(plan))


def get_purchase_costs(products: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return each product's family and its first non-null ``item_cost`` across the receiving sites."""
    site_costs = (
        stock.stated(site, "item_cost", products.columns)
        for site in sites
        if site.receives_drops
    )
    cost = F.coalesce(*site_costs, F.lit(None).cast("double"))
    return products.select("product_id", "product_family", cost.alias("item_cost"))


def schedule_purchase_payments(
    plan: DataFrame, costs: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate the cost of the purchases from ``plan_replenishment`` by payment month.

    ``costs`` has each product's family and ``item_cost``, and ``terms`` has one row per family. Net terms run
    from the start of the arrival month. Prepaid goods are paid for when ordered, and all others on arrival.
    """
    net_days = F.regexp_extract(F.lower("terms"), r"net (\d{1,3})", 1).try_cast("int")
    is_prepaid = F.lower("terms").contains("prepaid")
    order_date = F.add_months("month", -settings.lead_months)
    net_due_date = F.date_add("month", or_zero(net_days))
    due_date = F.when(is_prepaid, order_date).otherwise(net_due_date)
    return (
        plan.filter(F.col("purchase") > 0)
        .join(salted_lookup(costs, terms, ["product_family"]), "product_id", "left")
        .groupBy(trunc_month(due_date).alias("payment_month"))
        .agg(
            F.count("*").alias("purchases"),
            F.sum("purchase").alias("cases"),
            sum_where(F.isnull("item_cost"), "purchase").alias("uncosted_cases"),
            money_sum(F.col("purchase") * F.col("item_cost"))
            .cast("double")
            .alias("amount"),
        )
    )


def allocate_orders(
    products: DataFrame, lines: DataFrame, sites: Sequence[Site], as_of: date
) -> DataFrame:
    """Allocate each site's stock to its pending orders, by delivery date and then creation time."""
    sort_keys = ["delivery_date", "created_at", "line_id"]
    pending_orders = sales.filter_complete_sales(lines).filter(
        matches_any_site(sites) & (F.col("delivery_date") > as_of)
    )
    cumulative_demand = running_totals(
        pending_orders.select(*PRODUCT_WAREHOUSE_KEYS, *sort_keys, "cases_sold"),
        sort_keys,
        {"cases": F.col("cases_sold")},
        PRODUCT_WAREHOUSE_KEYS,
    )
    return (
        salted_lookup(
            materialize(cumulative_demand),
            stock.explode_by_site(products, sites).select(
                *PRODUCT_WAREHOUSE_KEYS, "on_hand"
            ),
            PRODUCT_WAREHOUSE_KEYS,
        )
        .withColumn(
            "allocated",
            F.least(
                "cases_sold",
                clamp_non_negative(F.col("on_hand") - F.col("cases_before")),
            ),
        )
        .withColumn("short", F.col("cases_sold") - F.col("allocated"))
        .select(
            "line_id",
            *PRODUCT_WAREHOUSE_KEYS,
            "delivery_date",
            "cases_sold",
            "allocated",
            "short",
        )
    )


def _aggregate_by_site(
    sites: Sequence[Site], agg_func: Callable[[Column], Column]
) -> Column:
    """Build an aggregate expression mapping each site's label to ``agg_func`` applied to its row predicate.

    This keeps sales at one row per product, so they join the wide product record before it is exploded by site.
    """
    entries = build_site_array(
        sites,
        lambda site: F.struct(
            F.lit(site.label).alias("key"),
            agg_func(matches_any_site([site])).alias("value"),
        ),
    )
    return F.map_from_entries(entries)


def plan_transfers(
    products: DataFrame,
    lines: DataFrame,
    sites: Sequence[Site],
    as_of: date,
    *,
    cover_months: int = 2,
) -> DataFrame:
    """Allocate the receiving sites' stock in excess of ``cover_months`` of sales to other sites below that cover.

    For each product, the site with the largest shortfall is served first, with ties broken by display order.
    """
    recent_sales = (
        sales.filter_sales_in_period(lines, trailing_days(as_of, 30))
        .filter(matches_any_site(sites))
        .groupBy("product_id")
        .agg(
            _aggregate_by_site(
                sites, lambda is_at_site: sum_where(is_at_site, "cases_sold")
            ).alias("t30")
        )
    )
    surplus = or_zero("available") - cover_months * or_zero(
        F.try_element_at("t30", "report")
    )
    receives_drops = F.col("receives_drops")
    product_window = Window.partitionBy("product_id")
    higher_priority_window = product_window.orderBy(
        F.desc("need"), "wh_no"
    ).rowsBetween(Window.unboundedPreceding, -1)
    remaining_surplus = F.sum("spare").over(product_window) - or_zero(
        F.sum("need").over(higher_priority_window)
    )
    return (
        stock.explode_by_site(
            stock.filter_active_products(products).join(
                recent_sales, "product_id", "left"
            ),
            sites,
        )
        .withColumns(
            {
                "spare": clamp_non_negative(F.when(receives_drops, F.floor(surplus))),
                "need": clamp_non_negative(F.when(~receives_drops, F.ceil(-surplus))),
            }
        )
        .withColumn(
            "transfer_cases", F.least("need", clamp_non_negative(remaining_surplus))
        )
        .filter(F.col("need") > 0)
        .select(
            *PRODUCT_WAREHOUSE_KEYS,
            "need",
            "transfer_cases",
            (F.col("need") - F.col("transfer_cases")).alias("unmet_cases"),
        )
    )


def dead_stock(
    products: DataFrame,
    lines: DataFrame,
    sites: Sequence[Site],
    as_of: date,
    *,
    idle_days: int = 120,
) -> DataFrame:
    """Find stock on hand with no sales at its site in the last ``idle_days``, including inactive products."""
    delivery_date = F.col("delivery_date")
    last_sales = (
        sales.filter_complete_sales(lines)
        .filter(delivery_date <= as_of)
        .groupBy("product_id")
        .agg(
            F.max(delivery_date).alias("last_sale_anywhere"),
            _aggregate_by_site(
                sites, lambda is_at_site: F.max(F.when(is_at_site, delivery_date))
            ).alias("last_sales"),
        )
    )
    lookback_period = trailing_days(as_of, idle_days)
    return (
        stock.explode_by_site(products.join(last_sales, "product_id", "left"), sites)
        .withColumn("last_sale_date", F.try_element_at("last_sales", "report"))
        .filter(
            (F.col("on_hand") > 0)
            & ~lookback_period.holds("last_sale_date").eqNullSafe(True)
        )
        .select(
            *PRODUCT_WAREHOUSE_KEYS,
            "on_hand",
            "inv_value",
            "last_sale_date",
            F.datediff(F.lit(as_of), "last_sale_date").alias("idle_days"),
            lookback_period.holds("last_sale_anywhere")
            .eqNullSafe(True)
            .alias("sells_elsewhere"),
        )
    )


def safety_stock(
    products: DataFrame,
    lines: DataFrame,
    sites: Sequence[Site],
    as_of: date,
    *,
    weeks: int = 26,
    lead_weeks: int = 4,
    service_factor: float = 1.65,
) -> DataFrame:
    """Compute safety stock and reorder points from the standard deviation of weekly demand.

    A ``service_factor`` of 1.65 corresponds to a 95% cycle service level.
    """
    selling_weeks = F.count("*")
    selling_mean = F.avg("cases")
    # Weeks without sales have no row, so they are included in the variance as a second, all-zero group.
    sum_squared_deviations = selling_weeks * (
        F.var_pop("cases") + selling_mean**2 * (weeks - selling_weeks) / weeks
    )
    demand = (
        sales.filter_sales_in_period(lines, full_weeks_before(as_of, weeks))
        .filter(matches_any_site(sites))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, trunc_week("delivery_date"))
        .agg(F.sum("cases_sold").alias("cases"))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(
            (F.sum("cases") / weeks).alias("weekly_mean"),
            F.sqrt(sum_squared_deviations / (weeks - 1)).alias("weekly_sd"),
        )
        .withColumn(
            "safety_stock", service_factor * F.col("weekly_sd") * sqrt(lead_weeks)
        )
        .withColumn(
            "reorder_point", lead_weeks * F.col("weekly_mean") + F.col("safety_stock")
        )
    )
    available_stock = stock.explode_by_site(
        stock.filter_active_products(products), sites
    ).select(*PRODUCT_WAREHOUSE_KEYS, "available")
    return (
        demand.join(available_stock, list(PRODUCT_WAREHOUSE_KEYS))
        .withColumn("reorder_now", or_zero("available") < F.col("reorder_point"))
        .drop("available")
    )
