"""Cleaned tables derived from the order extract, computed on demand."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, rollups
from shelfcast.schemas import SERIES_KEY, WEEKLY_KEY
from shelfcast.scratch import materialize, materialize_all, resolve_output_dir
from shelfcast.session import use_small_partitions
from shelfcast.sources.flat_files import write_csv
from shelfcast.sources.folders import get_input_bytes, require_safe_overwrite
from shelfcast.sources.inputs import read_input

__all__ = [
    "fact_order_lines",
    "rejected_order_lines",
    "dim_products",
    "dim_geography",
    "weekly_demand",
    "monthly_sku",
    "weekly_demand_filled",
    "series_demand_stats",
    "top_volume_series",
    "warehouse_reconciliation",
]


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record for each order line, with the discount capped and amounts recomputed."""
    return cleaning.fact_order_lines(read_input(spark, data_dir, "raw_orders"))


def rejected_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows excluded from the fact table and return them with the rejection reason."""
    rejected_df = cleaning.rejected_order_lines(
        read_input(spark, data_dir, "raw_orders")
    )
    path = require_safe_overwrite(
        spark, f"{resolve_output_dir(spark, output_dir)}/rejected_order_lines"
    )
    rejected_df.write.parquet(path, mode="overwrite")
    quarantined_df = spark.read.schema(rejected_df.schema).parquet(path)
    return quarantined_df.select("ingest_seq", "order_item_id", "product_id", "reason")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete record for each product, with its category's lead times."""
    return cleaning.dim_products(read_input(spark, data_dir, "raw_orders"))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market with its first-seen region."""
    return cleaning.dim_geography(read_input(spark, data_dir, "raw_orders"))


def load_fact_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the fact table and product dimension, the inputs to most rollups."""
    raw_df = read_input(spark, data_dir, "raw_orders")
    return cleaning.fact_order_lines(raw_df), cleaning.dim_products(raw_df)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, profit, discount, orders and late delivery rate by week, product and region."""
    return rollups.weekly_demand(*load_fact_and_products(spark, data_dir))


def save_weekly_demand(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write ``weekly_demand`` as CSV, sorting each partition by series so rows compress well in a later shuffle."""
    raw_df = read_input(spark, data_dir, "raw_orders")
    with use_small_partitions(spark, get_input_bytes(raw_df)):
        aggregate_weekly = partial(
            rollups.weekly_demand, products=materialize(cleaning.dim_products(raw_df))
        )
        weekly_df = rollups.rollup_with_single_shuffle(
            aggregate_weekly, cleaning.fact_lines_low_shuffle(raw_df), raw_df
        )
        write_csv(weekly_df.sortWithinPartitions(*SERIES_KEY, "week_start"), path)


def materialize_weekly_units(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    """Materialize the key, category, units and ``extra`` columns of weekly demand for reuse within a query."""
    return materialize(
        weekly_demand(spark, data_dir).select(
            *WEEKLY_KEY, "category", "total_quantity", *extra
        )
    )


def monthly_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, profit, average unit cost and orders by month, product and region."""
    return rollups.monthly_sku(*load_fact_and_products(spark, data_dir))


def weekly_demand_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand with the missing weeks of each series zero-filled."""
    return rollups.fill_missing_weeks(weekly_demand(spark, data_dir))


def series_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variability of weekly demand for each product and region."""
    return rollups.series_demand_stats(weekly_demand(spark, data_dir))


def top_volume_series(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the full weekly history, across all regions, of the top products by units sold."""
    top_df = rollups.top_volume_series(materialize_weekly_units(spark, data_dir), count)
    return top_df.select(
        *WEEKLY_KEY, "category", "total_quantity", "product_units", "product_rank"
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact, weekly and monthly tables by product, and report sales missing from both rollups."""
    fact_df, products_df = load_fact_and_products(spark, data_dir)
    fact_df, products_df = materialize_all(
        fact_df.select(rollups.ROLLED_UP_COLUMNS), products_df
    )
    weekly_df = rollups.weekly_demand(fact_df, products_df)
    monthly_df = rollups.monthly_sku(fact_df, products_df)
    return rollups.reconcile_sales_totals(fact_df, products_df, weekly_df, monthly_df)
