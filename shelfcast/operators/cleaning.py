"""Clean raw order lines into a fact table, two dimension tables and a quarantine table.

Extracts contain duplicates, so the fact and dimension tables keep the first valid row per key.
``ingest_order`` lists the columns that determine which row came first. Text is never trimmed or case-folded.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from shelfcast import schemas
from shelfcast.functions.columns import lookup, alias_columns, sort_key
from shelfcast.functions.numeric import finite_or_null, is_finite, round_half_up
from shelfcast.operators.ranking import deduplicate_by_id, deduplicate_by_key
from shelfcast.schemas import INGEST_ORDER
from shelfcast.scratch import materialize

CANCELLED = "Cancelled"

# Larger discounts are treated as data entry errors and capped.
MAX_DISCOUNT = 0.5

# Minimum and maximum lead time in days, by category.
LEAD_TIME_DAYS = {
    "Electronics": (7, 21),
    "Office Supplies": (3, 10),
    "Furniture": (10, 30),
    "Clothing": (5, 14),
    "Sports": (4, 12),
}
DEFAULT_LEAD_TIME_DAYS = (7, 14)

_REQUIRED = (
    "order_item_id",
    "order_id",
    "order_date",
    "order_status",
    "shipping_mode",
    "product_id",
    "order_item_quantity",
    "region",
    "market",
    "customer_segment",
)
_REQUIRED_FINITE = ("unit_price", "unit_cost", "order_item_discount_rate")
_REQUIRED_POSITIVE = ("order_item_quantity", "unit_price", "unit_cost")

# A line ID with at least this many rows is a hot key. Up to _MAX_HOT_KEYS are broadcast; the rest use a regular join.
_HOT_KEY_ROW_THRESHOLD = 10_000
_MAX_HOT_KEYS = 10_000


def _line_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid line must satisfy, in priority order and keyed by rejection reason."""
    required_checks = [*map(isnotnull, _REQUIRED), *map(is_finite, _REQUIRED_FINITE)]
    return {
        "missing_field": reduce(and_, required_checks),
        "not_positive": reduce(and_, [col(name) > 0 for name in _REQUIRED_POSITIVE]),
        "cancelled": col("order_status") != CANCELLED,
    }


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Keep lines that are complete, have a positive quantity, price and cost, and are not cancelled."""
    return raw.filter(reduce(and_, _line_validation_rules().values()))


def price_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cap the discount and recompute amounts for valid lines, returning the fact table's columns plus ``keep``.

    Source totals may be stale. Total and profit are both computed from the unrounded sale price.
    """
    quantity = col("order_item_quantity")
    cost = col("unit_cost")
    discount = least("order_item_discount_rate", lit(MAX_DISCOUNT))
    sale_price = col("unit_price") * (1 - discount)
    derived_columns = {
        "late_delivery_risk": coalesce("late_delivery_risk", lit(0)),
        "quantity": quantity,
        "discount_rate": discount,
        "sale_price": round_half_up(sale_price, 4),
        "line_total": round_half_up(sale_price * quantity, 2),
        "line_profit": round_half_up(
            (sale_price - cost) * quantity,
            2,
            magnitude=greatest(sale_price, cost) * quantity,
        ),
        "profit_ratio": finite_or_null("order_item_profit_ratio"),
    }
    return lines.withColumns(derived_columns).select(*schemas.FACT.names, *keep)


def fact_order_lines(
    raw: DataFrame, ingest_order: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Return one priced row per ``order_item_id``. An invalid record never displaces a later valid one."""
    return price_lines(
        deduplicate_by_key(filter_valid_lines(raw), ["order_item_id"], ingest_order)
    )


def fact_lines_low_shuffle(
    raw: DataFrame, ingest_order: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Build ``fact_order_lines`` without shuffling lines whose ID is unique, for jobs that keep every column."""
    return price_lines(
        deduplicate_by_id(filter_valid_lines(raw), "order_item_id", ingest_order)
    )


def rejected_order_lines(
    raw: DataFrame, ingest_order: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Return the raw rows excluded from the fact table, with all their columns and the first applicable ``reason``."""
    failures = [
        when(rule, None).otherwise(reason)
        for reason, rule in _line_validation_rules().items()
    ]
    invalid = raw.withColumn("reason", coalesce(*failures)).filter(isnotnull("reason"))
    return invalid.unionByName(
        _find_duplicate_lines(filter_valid_lines(raw), ingest_order).withColumn(
            "reason", lit("duplicate")
        )
    )


def _find_duplicate_lines(lines: DataFrame, ingest_order: Sequence[str]) -> DataFrame:
    """Return all rows except the first for each line ID.

    A ranking window would send all rows for an ID to one task. Instead, rows with duplicate IDs get a
    materialized row ID, which also distinguishes exact copies, and an anti join on it removes the first rows.
    Rows with hot keys are selected by a broadcast join, so they are never shuffled by line ID.
    """
    key = "order_item_id"
    duplicate_ids = materialize(lines.groupBy(key).count().filter("count > 1"))
    hot_keys = broadcast(
        duplicate_ids.filter(col("count") >= _HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    non_hot_rows = lines.join(hot_keys, key, "left_anti").join(
        duplicate_ids, key, "left_semi"
    )
    candidates = lines.join(hot_keys, key, "left_semi").union(non_hot_rows)
    candidates = materialize(
        candidates.withColumn("_sending", monotonically_increasing_id())
    )
    first_rows = deduplicate_by_key(candidates, [key], [*ingest_order, "_sending"])
    return candidates.join(first_rows.select("_sending"), "_sending", "left_anti").drop(
        "_sending"
    )


def _first_attributes_per_key(
    df: DataFrame, key: str, attributes: Sequence[str], ingest_order: Sequence[str]
) -> DataFrame:
    """Return the attributes of each key's first row, for keys with many rows but few distinct attribute values.

    A hash aggregation first deduplicates attribute combinations, so the order lines are never sorted.
    """
    distinct_attributes = df.groupBy(key, *attributes).agg(
        F.min(sort_key(ingest_order)).alias("_arrival")
    )
    return deduplicate_by_key(distinct_attributes, [key], ["_arrival"]).drop("_arrival")


def dim_products(
    raw: DataFrame, ingest_order: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Return one row per product, taken from its first complete record, with its category's lead times."""
    attributes = ["product_name", "category", "unit_price", "unit_cost", "margin_pct"]
    return with_lead_times(
        _first_attributes_per_key(
            filter_complete_product_rows(raw), "product_id", attributes, ingest_order
        )
    )


def filter_complete_product_rows(raw: DataFrame) -> DataFrame:
    """Keep rows with complete, valid product attributes, including cancelled and duplicate lines."""
    not_null_checks = map(isnotnull, ["product_id", "product_name", "category"])
    finite_checks = map(is_finite, ["unit_price", "unit_cost", "margin_pct"])
    return raw.filter(
        reduce(
            and_,
            [
                *not_null_checks,
                *finite_checks,
                col("unit_price") > 0,
                col("unit_cost") > 0,
            ],
        )
    )


def with_lead_times(products: DataFrame) -> DataFrame:
    """Add ``lead_time_min`` and ``lead_time_max``, in days, by category."""
    min_days, max_days = (
        lookup(
            "category",
            {name: days[index] for name, days in LEAD_TIME_DAYS.items()},
            DEFAULT_LEAD_TIME_DAYS[index],
        )
        for index in (0, 1)
    )
    return products.select(
        "*", *alias_columns(lead_time_min=min_days, lead_time_max=max_days)
    )


def dim_geography(
    raw: DataFrame, ingest_order: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Return one row per market, with its first non-null region."""
    return _first_attributes_per_key(
        raw.filter(isnotnull("market") & isnotnull("region")),
        "market",
        ["region"],
        ingest_order,
    )
