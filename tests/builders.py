"""Builders for small test DataFrames. All products, regions and figures are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import schemas

NAN, INF = float("nan"), float("inf")
FIRST_MONDAY = date(2021, 1, 4)

# Synthetic strings that tend to break CSV files, sorting or column names.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "tab\t",
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\n",
    "#hash",
    "null",
    "a.b`c",
    "Größe",
    "é",
    "～ wide",
    "🌿 leaf",
]

DEFAULT_ORDER_LINE = {
    "order_id": 1,
    "order_date": FIRST_MONDAY,
    "shipping_date": FIRST_MONDAY + timedelta(days=4),
    "order_status": "Delivered",
    "shipping_mode": "Standard Class",
    "days_for_shipping_real": 4,
    "days_for_shipment_scheduled": 5,
    "late_delivery_risk": 0,
    "product_id": "lamp",
    "product_name": "Desk Lamp",
    "category": "Furniture",
    "unit_price": 100.0,
    "unit_cost": 60.0,
    "margin_pct": 0.4,
    "order_item_quantity": 2,
    "order_item_discount_rate": 0.1,
    "order_item_profit_ratio": 0.3333,
    "region": "North",
    "market": "Harbour",
    "customer_segment": "Trade",
}


def random_strings(count: int, characters: str) -> list[str]:
    """Generate short, reproducible random strings from the given characters."""
    rng = random.Random(count)
    return ["".join(rng.choices(characters, k=rng.randint(0, 6))) for _ in range(count)]


def monday(week: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week)


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Mapping[str, Any] | Sequence],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict fields become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_orders(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Create one order line per mapping, numbered from 1, applying its overrides to valid defaults."""
    rows = [
        {**DEFAULT_ORDER_LINE, "ingest_seq": n, "order_item_id": n, **override}
        for n, override in enumerate(overrides, 1)
    ]
    return make_df(spark, schemas.RAW_ORDERS, rows)


def weekly_demand(spark: SparkSession, **series: Iterable[float | None]) -> DataFrame:
    """Create weekly demand with one product per keyword argument. None means a week without sales."""
    rows = [
        {
            "week_start": monday(week),
            "year": monday(week).year,
            "product_id": product,
            "product_name": product.title(),
            "category": "Garden",
            "region": "North",
            "total_quantity": round(units),
            "total_revenue": round(units) * 2.5,
            "avg_discount_rate": 0.2 if week % 5 == 0 else 0.0,
            "order_count": 1,
            "late_delivery_pct": 50.0 if week % 7 == 0 else 0.0,
        }
        for product, values in series.items()
        for week, units in enumerate(values)
        if units is not None
    ]
    return make_df(spark, schemas.WEEKLY, rows)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
