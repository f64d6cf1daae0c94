"""Structured Streaming jobs that incrementally update tables from the source feeds."""

from stocktide.streaming.history import MonthlyExportTotals
from stocktide.streaming.monitor import Monitor
from stocktide.streaming.receivables import ReceivableBuckets
from stocktide.streaming.sales import (
    DailySales,
    LiveSalesWindows,
    OrderIntake,
    SellingSpells,
    SurgeAlerts,
)
from stocktide.streaming.stock import FeedHealth, StockCover, UnpostedDeliveries

__all__ = [
    "DailySales",
    "FeedHealth",
    "LiveSalesWindows",
    "Monitor",
    "MonthlyExportTotals",
    "OrderIntake",
    "ReceivableBuckets",
    "SellingSpells",
    "StockCover",
    "SurgeAlerts",
    "UnpostedDeliveries",
]
