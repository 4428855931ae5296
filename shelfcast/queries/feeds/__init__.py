"""External order feeds: raw CSV files, and partner order lines that lack the derived columns."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import enrichment
from shelfcast.plans.warehouse import MALFORMED_TABLE
from shelfcast.scratch import resolve_output_dir, create_scratch_dir
from shelfcast.sources.folders import require_safe_overwrite
from shelfcast.sources.inputs import read_input

__all__ = ["order_calendar", "shipping_lateness", "source_line_economics"]


def _read_partner_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.with_order_date(read_input(spark, data_dir, "partner_orders"))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the order date and calendar columns for partner order lines."""
    lines = enrichment.with_calendar(_read_partner_orders(spark, data_dir))
    return lines.select(
        "order_item_id", "order_date", "year", "month", "week", "day_of_week"
    )


def shipping_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive scheduled shipping days, the late delivery flag and the shipping date for partner order lines."""
    lines = enrichment.with_lateness(_read_partner_orders(spark, data_dir))
    duration_columns = ["days_for_shipping_real", "days_for_shipment_scheduled"]
    return lines.select(
        "order_item_id",
        "shipping_mode",
        *duration_columns,
        "late_delivery_risk",
        "shipping_date"
    )


def source_line_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the price paid, total, profit and profit ratio for partner order lines, as invoiced."""
    columns = [
        "order_item_product_price",
        "order_item_total",
        "order_item_profit_ratio",
        "benefit_per_order",
        "sales",
    ]
    return enrichment.with_line_economics(_read_partner_orders(spark, data_dir)).select(
        "order_item_id", *columns
    )
