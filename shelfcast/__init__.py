"""Shelfcast: demand forecasts, inventory policies and savings estimates from raw order lines, on Spark."""

__version__ = "0.1.0"
