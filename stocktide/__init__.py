"""Stock, demand and cash-flow analytics for distributors with inventory at multiple sites."""

from stocktide.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
