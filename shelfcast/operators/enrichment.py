"""Derive order columns that are missing from source feeds. Rows are never filtered or merged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    month,
    try_divide,
    weekday,
    weekofyear,
    when,
    year,
)

from shelfcast import schemas
from shelfcast.functions.columns import lookup
from shelfcast.functions.dates import from_epoch_day, to_epoch_day
from shelfcast.functions.numeric import finite_or_null, round_half_up

# Days promised to the customer, by shipping mode.
SCHEDULED_SHIPPING_DAYS = {
    "Standard Class": 5,
    "Second Class": 3,
    "First Class": 2,
    "Same Day": 1,
}


def _calendar_rules() -> dict[str, Column]:
    day = col("order_date")
    return {
        "year": year(day),
        "month": month(day),
        "week": weekofyear(day),
        "day_of_week": weekday(day),
    }


def _shipping_rules() -> dict[str, Column]:
    actual_days = col("days_for_shipping_real")
    return {
        "days_for_shipment_scheduled": lookup("shipping_mode", SCHEDULED_SHIPPING_DAYS),
        "late_delivery_risk": (actual_days > col("days_for_shipment_scheduled")).cast(
            "int"
        ),
        "shipping_date": from_epoch_day(to_epoch_day("order_date") + actual_days),
    }


def _money_rules() -> dict[str, Column]:
    price = finite_or_null("unit_price")
    cost = finite_or_null("unit_cost")
    discount = finite_or_null("order_item_discount_rate")
    sale_price = col("order_item_product_price")
    quantity = col("order_item_quantity")
    total = col("order_item_total")
    profit_ratio = round_half_up(try_divide("benefit_per_order", total), 4)
    return {
        "margin_pct": round_half_up(1 - try_divide(cost, price), 4),
        "order_item_product_price": round_half_up(
            price * (1 - discount), 2, price * (1 + F.abs(discount))
        ),
        "order_item_total": round_half_up(sale_price * quantity, 2),
        "benefit_per_order": round_half_up(
            (sale_price - cost) * quantity,
            2,
            (F.abs(sale_price) + F.abs(cost)) * quantity,
        ),
        "order_item_profit_ratio": when(total <= 0, 0.0).otherwise(profit_ratio),
        "sales": total,
    }


def _derive_columns(orders: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Apply the rules in order, since a rule may depend on previously derived columns."""
    for name, rule in rules.items():
        orders = orders.withColumn(name, rule)
    return orders


def with_order_date(feed: DataFrame) -> DataFrame:
    """Add ``order_date``, the date part of ``ordered_at``."""
    return feed.withColumn("order_date", col("ordered_at").cast("date"))


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add the calendar ``year`` and ``month``, ISO ``week`` and ``day_of_week`` (Monday = 0) of the order."""
    return _derive_columns(orders, _calendar_rules())


def with_lateness(orders: DataFrame) -> DataFrame:
    """Add the scheduled days for the shipping mode, a late delivery flag and the shipping date."""
    return _derive_columns(orders, _shipping_rules())


def with_line_economics(orders: DataFrame) -> DataFrame:
    """Add the margin on list price and the invoiced sale price, total, profit and profit ratio.

    Unlike in the fact table, the price is rounded to cents first and the discount is not capped.
    """
    return _derive_columns(orders, _money_rules())


def complete_order_columns(
    feed: DataFrame, missing_masks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add any order columns missing from a feed, derived where possible and null otherwise. Source values are preserved.

    ``missing_masks`` maps existing columns to a condition selecting the rows where the source omitted them.
    """
    source_columns, missing_masks = feed.columns, missing_masks or {}
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schemas.ORDER_LINES
        if field.name not in source_columns
    }
    rules = {
        name: (
            rule
            if name in missing_columns
            else when(missing_masks[name], rule).otherwise(col(name))
        )
        for name, rule in (
            _calendar_rules() | _shipping_rules() | _money_rules()
        ).items()
        if name in missing_columns or name in missing_masks
    }
    return _derive_columns(feed.withColumns(missing_columns), rules)
