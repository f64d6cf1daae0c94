"""Readers that load tables, CSV exports and raw CRM responses as typed DataFrames."""

from stocktide.sources.conform import SchemaError
from stocktide.sources.extract import Extract

__all__ = ["Extract", "SchemaError"]
