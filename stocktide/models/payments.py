"""Scores late-payment risk and forecasts cash receipts from customers' payment history."""

import json
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import weeks_since
from stocktide.functions.numeric import (
    clip,
    exact,
    or_zero,
    round_even,
    sum_where,
    round_to_cents,
)
from stocktide.functions.periods import Period
from stocktide.models import regression
from stocktide.operators import ledgers
from stocktide.sinks import materialize
from stocktide.skew import salted_lookup

GRACE_DAYS = 10
# Number of invoices at which an account's own history gets the same weight as the global average.
ACCOUNT_PRIOR_INVOICES = 2


def late_payment_risk(ar_invoices: DataFrame, period: Period) -> DataFrame:
    """Return the predicted ``risk`` and actual ``late`` label of invoices issued from the start of ``period`` and due in it.

    The model is trained on invoices whose grace period expired before ``period``. Its main features come from the
    account's other invoices, shrunk toward the global average when there are few of them.
    """
    days_late = F.coalesce(F.datediff("paid_date", "due_date"), F.lit(GRACE_DAYS + 1))
    in_training_set = F.col("due_date") < period.first - timedelta(days=GRACE_DAYS + 1)
    in_scoring_set = (F.col("invoice_date") >= period.first) & period.holds("due_date")
    invoices = (
        ledgers.billed(ar_invoices)
        .filter(F.isnotnull("account") & (in_training_set | in_scoring_set))
        .withColumns({"late": days_late > GRACE_DAYS, "settled": in_training_set})
    )
    metrics = {
        "lateness": F.col("late").cast("int"),
        "delay": clip(days_late, -GRACE_DAYS, GRACE_DAYS + 1),
    }
    account_stats = materialize(
        invoices.filter(in_training_set)
        .groupBy("account")
        .agg(
            F.count("*").alias("invoices"),
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    global_means = account_stats.select(
        *(or_zero(F.sum(name) / F.sum("invoices")).alias(name) for name in metrics)
    ).first()

    def smoothed_mean(name: str) -> Column:
        # Leave-one-out: exclude each training invoice from its own account's statistics to avoid target leakage.
        own_count = F.col("settled").cast("int")
        smoothed_sum = (
            or_zero(name)
            - own_count * metrics[name]
            + ACCOUNT_PRIOR_INVOICES * global_means[name]
        )
        return smoothed_sum / (or_zero("invoices") - own_count + ACCOUNT_PRIOR_INVOICES)

    features = {
        "usual_lateness": smoothed_mean("lateness"),
        "usual_delay": smoothed_mean("delay"),
        "log_total": F.log1p("total"),
    }
    examples = materialize(
        salted_lookup(invoices, account_stats, ["account"])
        .withColumns(features)
        .select("invoice_id", "account", "late", "settled", *features)
    )
    model = regression.fit_logistic_regression(
        examples.filter("settled"), list(features), "late"
    )
    risk = round_even(model.probability(), 6)
    return examples.filter(~F.col("settled")).select(
        "invoice_id", "account", "late", risk.alias("risk")
    )


def receipts_forecast(ar_invoices: DataFrame, period: Period) -> DataFrame:
    """Return weekly ``due``, ``actual`` and ``expected`` receipts for invoices outstanding at the start of ``period``.

    Expected receipts are conditional on each invoice's days past due, based on how earlier invoices that were
    still unpaid at that age were eventually paid.
    """
    start, (num_weeks, extra_days) = period.first, divmod(period.length, 7)
    if extra_days:
        raise ValueError(f"receipts are forecast for whole weeks, not for {period}")
    invoices = ledgers.billed(ar_invoices).filter(F.col("invoice_date") < start)
    days_past_due = F.datediff(F.lit(start), "due_date").alias("age")
    outstanding = materialize(
        invoices.filter(F.isnull("paid_date") | (F.col("paid_date") >= start))
        .groupBy(
            "due_date",
            days_past_due,
            weeks_since(start, "paid_date").alias("paid_week"),
        )
        .agg(F.sum(exact("total")).alias("amount"))
    )
    # Safe to collect: the number of distinct ages is bounded by the date range.
    ages = np.array(
        [age for (age,) in outstanding.select("age").distinct().collect()], np.int64
    )
    log_survival = _log_survival(
        invoices, start, ages[:, None] + 7 * np.arange(num_weeks + 1)
    )
    shares_json = json.dumps(
        dict(
            zip(
                ages.tolist(),
                (-np.diff(np.exp(log_survival - log_survival[:, :1]))).tolist(),
            )
        )
    )
    shares = F.try_element_at(
        F.from_json(F.lit(shares_json), "map<string,array<double>>"),
        F.col("age").cast("string"),
    )
    week = F.col("week")
    payment_probability = F.get(shares, week)
    # An all-null placeholder row ensures that every week is reported even if nothing is outstanding.
    placeholder = ar_invoices.sparkSession.range(1).select()
    return (
        outstanding.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(num_weeks - 1))))
        .groupBy(F.date_add(F.lit(start), 7 * week).alias("week_start"))
        .agg(
            round_to_cents(sum_where(weeks_since(start, "due_date") == week, "amount"))
            .cast("double")
            .alias("due"),
            round_to_cents(sum_where(F.col("paid_week") == week, "amount"))
            .cast("double")
            .alias("actual"),
            (
                F.floor(or_zero(F.sum(F.col("amount") * payment_probability)) * 100)
                / 100
            ).alias("expected"),
        )
    )


def _log_survival(invoices: DataFrame, start: date, ages: np.ndarray) -> np.ndarray:
    """Return the log of the Kaplan-Meier probability that an invoice is still unpaid on reaching ``ages`` days past due.

    Only data from before ``start`` is used, so invoices paid later are right-censored. Invoices paid long ago are
    no longer in the ledger, so observations are left-truncated at its earliest payment date.
    """
    is_paid = (F.col("paid_date") < start).eqNullSafe(True)
    (first_payment,) = (
        invoices.filter(is_paid).select(F.unix_date(F.min("paid_date"))).first()
    )
    entry_date = F.greatest("invoice_date", F.date_from_unix_date(F.lit(first_payment)))
    exit_date = F.when(is_paid, F.col("paid_date")).otherwise(
        F.lit(start - timedelta(days=1))
    )

    def build_event(day: Column, entries: int, exits: int, payments: Column) -> Column:
        fields = {
            "age": F.datediff(day, "due_date"),
            "enters": F.lit(entries),
            "leaves": F.lit(exits),
            "pays": payments,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    events = F.array(
        build_event(entry_date, 1, 0, F.lit(0)),
        build_event(exit_date, 0, 1, is_paid.cast("int")),
    )
    events_by_age = (
        invoices.filter(entry_date <= exit_date).select(F.inline(events)).groupBy("age")
    )
    counts = sorted(events_by_age.sum("enters", "leaves", "pays").collect())
    observed_ages, entries, exits, payments = (
        np.array(counts, np.int64).reshape(-1, 4).T
    )
    at_risk = np.cumsum(entries - exits) + exits
    # Add 1 to the at-risk count to keep the survival curve above 0, since it is later used as a divisor.
    return np.append(0, np.cumsum(np.log1p(-payments / (at_risk + 1))))[
        np.searchsorted(observed_ages, ages)
    ]
