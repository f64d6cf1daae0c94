"""Forecasting and risk-scoring models trained on historical data.

Features are built with aggregations, and models are fitted with MLlib or from aggregated sums. A fitted model
is a small set of parameters applied as a Column expression, so no row-level data passes through Python.
"""
