"""Inventory policies under the baseline and challenger forecasts, and the cost difference between them."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, inventory
from shelfcast.operators.comparison import FILED_MODELS
from shelfcast.operators.inventory import POLICY_COLUMNS, PolicyAssumptions
from shelfcast.plans.planning import load_catalog_with_fallback
from shelfcast.queries import orders
from shelfcast.queries.accuracy import read_submitted_forecasts
from shelfcast.schemas import SERIES_KEY
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.sources.flat_files import write_csv, write_csv_tables
from shelfcast.sources.inputs import input_path, read_catalog

__all__ = [
    "product_terms",
    "policy_inputs",
    "policy_from_demand_spread",
    "policy_comparison",
    "policy_summary",
]


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SKU catalog, falling back to the product dimension if ``data_dir`` has no catalog."""
    return load_catalog_with_fallback(
        spark,
        input_path(data_dir, "sku_catalog"),
        lambda: orders.dim_products(spark, data_dir),
    )


def product_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog as buyer-editable CSV and read back each sold product's cost, price, margin and lead time."""
    catalog_csv = f"{resolve_output_dir(spark, output_dir)}/sku_catalog"
    write_csv(catalog(spark, data_dir), catalog_csv)
    sold_products = orders.dim_products(spark, data_dir).select("product_id")
    return inventory.with_product_terms(sold_products, read_catalog(spark, catalog_csv))


def policy_inputs(
    spark: SparkSession, data_dir: str, weekly: DataFrame | None = None
) -> DataFrame:
    """Return each series' mean demand and forecast error for both models."""
    weekly = (
        orders.materialize_weekly_units(spark, data_dir) if weekly is None else weekly
    )
    metrics = accuracy.series_accuracy(
        accuracy.forecast_errors(read_submitted_forecasts(spark, data_dir), weekly)
    )
    return inventory.policy_inputs(metrics, weekly, FILED_MODELS)


def build_scenario_policies(
    spark: SparkSession,
    data_dir: str,
    assumptions: PolicyAssumptions = PolicyAssumptions(),
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Build the inventory policies for both scenarios, including the product terms needed to compute costs."""
    return inventory.compute_inventory_policy(
        policy_inputs(spark, data_dir, weekly), catalog(spark, data_dir), assumptions
    )


def policy_from_demand_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' policy from demand variability alone, for use when no forecast exists."""
    stats = orders.series_demand_stats(spark, data_dir)
    return inventory.compute_inventory_policy(stats, catalog(spark, data_dir)).select(
        POLICY_COLUMNS
    )


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two policies per series, including the annual inventory cost savings."""
    return inventory.policy_comparison(build_scenario_policies(spark, data_dir))


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total safety stock and annual inventory cost of each policy."""
    return inventory.policy_summary(build_scenario_policies(spark, data_dir))
