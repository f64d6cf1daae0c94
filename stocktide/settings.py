"""The reporting date and business rules shared by all jobs."""

from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from stocktide.functions.periods import Period, months

DropTiming = Literal["legacy", "calendar"]
TermsChoice = Literal["all", "latest"]

# Month h is forecast from month h - 12, which has to be complete.
MAX_HORIZON = 11
# The stock reports show opening stock this many months ahead.
MIN_HORIZON = 4


@dataclass(frozen=True)
class Settings:
    """Job configuration. Jobs use ``as_of`` and never read the system clock.

    Attributes:
        as_of: The reporting date. Every window, cutoff and aging bucket is measured from it.
        horizon: Number of months ahead to project demand and stock.
        history_months: Number of complete months of history used by the long-term analyses.
        drop_timing: When the next inbound shipment (the "drop") is added to projected stock. ``legacy``
            reproduces the figures historically reported to planners; ``calendar`` counts it once, in its
            actual arrival month.
        terms: Whether the company report repeats a product for ``all`` payment terms of its family,
            or shows only the ``latest``.
        aging_months: Open items due at least this many months ago are grouped into one aging bucket.
        lot_cases: Lot size in cases. Purchase quantities are multiples of it.
        lead_months: Lead time in months from order to arrival.
        exports_begin: The first day of the month from which the weekly exports supersede the history.
        readings_begin: The date on which the sites began sending stock readings.
        cleaned_history: The output folder of ``history_clean``. If set, historical demand analyses and
            models read that table instead of reparsing the raw history.
        stream_interval: Trigger interval at which streaming jobs poll for new files, such as ``1 minute``.
            If unset, a job processes the available files and stops.
        stream_batch_bytes: Maximum input size per micro-batch, which also limits the work lost on failure.
        home_currency: The currency symbol of documents that need no conversion.
        exchange_rate: Dollars per euro, applied to all other documents.
        direct_warehouse: The warehouse code for sales shipped directly from the supplier.
        direct_order_warehouse: The equivalent of ``direct_warehouse`` on purchase orders.
        terms_placeholder: The text that buyers enter, typo included, when an order has no standard terms.
        receivable_prefix: The prefix of IDs from the current booking system.
        sample_trade_name: Trade name substring that identifies non-paying customers who receive samples.
    """

    as_of: date = date(2025, 10, 17)
    horizon: int = 6
    history_months: int = 36
    drop_timing: DropTiming = "legacy"
    terms: TermsChoice = "all"
    aging_months: int = 3
    lot_cases: int = 14
    lead_months: int = 2
    exports_begin: date = date(2025, 9, 1)
    readings_begin: date = date(2025, 4, 1)
    cleaned_history: str | None = None
    stream_interval: str | None = None
    stream_batch_bytes: int = 2**40

    # Rates and codes as the business enters them in its CRM.
    home_currency: str = "$"
    exchange_rate: float = 1.22
    direct_warehouse: str = "DSW"
    direct_order_warehouse: str = "DSW1"
    terms_placeholder: str = "_Refer To Remarks Feild"
    receivable_prefix: str = "FQZ"
    sample_trade_name: str = "Sample"

    def __post_init__(self) -> None:
        if not MIN_HORIZON <= self.horizon <= MAX_HORIZON:
            raise ValueError(
                f"horizon must be {MIN_HORIZON} to {MAX_HORIZON} months, not {self.horizon}"
            )
        if self.history_months < 24:
            raise ValueError(
                "history_months must cover at least two years, to compare one with the other"
            )
        if self.exports_begin.day != 1:
            raise ValueError(
                f"exports_begin must be the first of a month, not {self.exports_begin}"
            )
        if self.lot_cases < 1:
            raise ValueError(f"lot_cases must be at least 1, not {self.lot_cases}")
        if self.drop_timing not in get_args(DropTiming):
            raise ValueError(
                f"drop_timing must be one of {get_args(DropTiming)}, not {self.drop_timing!r}"
            )
        if self.terms not in get_args(TermsChoice):
            raise ValueError(
                f"terms must be one of {get_args(TermsChoice)}, not {self.terms!r}"
            )

    @property
    def history(self) -> Period:
        """The lookback period of complete months used by the long-term analyses."""
        return months(self.as_of, -self.history_months, -1)


DEFAULTS = Settings()
