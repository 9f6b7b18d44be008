"""Spark analytics for e-commerce event logs: cleaning, basket mining, models and chart data."""

__version__ = "0.2.0"
