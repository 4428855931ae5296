"""Analytical queries on revenue, margin, delivery and demand."""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.queries.orders import (
    load_fact_and_products,
    fact_order_lines,
    monthly_sku,
    weekly_demand,
)
from shelfcast.scratch import resolve_output_dir
from shelfcast.sources.flat_files import write_csv

__all__ = []
