"""Declared schemas and keys of the input and warehouse tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Sort columns that define the ingestion order of raw order lines.
INGEST_ORDER = ("ingest_seq",)

# A series is the demand for one product in one region.
SERIES_KEY = ["product_id", "region"]
WEEKLY_KEY = ["week_start", *SERIES_KEY]
MONTHLY_KEY = ["year", "month", *SERIES_KEY]
FORECAST_KEY = ["model", *SERIES_KEY, "week_start"]

# Columns of the per-series backtest metrics.
METRIC_COLUMNS = [
    *SERIES_KEY,
    "category",
    "model",
    "mape",
    "rmse",
    "residual_std",
    "train_size",
    "test_size",
]


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


ORDER_LINES = build_schema(
    order_id=BIGINT,
    order_item_id=BIGINT,
    order_date=DATE,
    shipping_date=DATE,
    order_status=STRING,
    shipping_mode=STRING,
    days_for_shipping_real=INT,
    days_for_shipment_scheduled=INT,
    late_delivery_risk=INT,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    unit_price=DOUBLE,
    unit_cost=DOUBLE,
    margin_pct=DOUBLE,
    order_item_quantity=BIGINT,
    order_item_discount_rate=DOUBLE,
    order_item_product_price=DOUBLE,
    order_item_total=DOUBLE,
    order_item_profit_ratio=DOUBLE,
    benefit_per_order=DOUBLE,
    sales=DOUBLE,
    region=STRING,
    market=STRING,
    customer_segment=STRING,
    year=INT,
    month=INT,
    week=INT,
    day_of_week=INT,
)

RAW_ORDERS = build_schema(*build_schema(ingest_seq=BIGINT), *ORDER_LINES)

INCREMENTAL_ORDERS = build_schema(
    *build_schema(ingest_seq=BIGINT, batch_no=INT), *ORDER_LINES
)

ARCHIVED_LINES = build_schema(line_id=BIGINT, file_name=STRING, line_text=STRING)

PARTNER_ORDERS = build_schema(
    order_item_id=BIGINT,
    order_id=BIGINT,
    ordered_at=TIMESTAMP,
    order_status=STRING,
    shipping_mode=STRING,
    days_for_shipping_real=INT,
    product_id=STRING,
    unit_price=DOUBLE,
    unit_cost=DOUBLE,
    order_item_quantity=BIGINT,
    order_item_discount_rate=DOUBLE,
    region=STRING,
    market=STRING,
    customer_segment=STRING,
)

_PRODUCT = build_schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    unit_price=DOUBLE,
    unit_cost=DOUBLE,
    margin_pct=DOUBLE,
)

CATALOG = build_schema(*_PRODUCT, lead_time_days_min=INT, lead_time_days_max=INT)

SUBMITTED_FORECASTS = build_schema(
    forecast_id=BIGINT,
    model=STRING,
    product_id=STRING,
    region=STRING,
    week_start=DATE,
    y_pred=DOUBLE,
    issued_at=TIMESTAMP,
)

ARCHIVED_BYTES = build_schema(line_id=BIGINT, file_name=STRING, line_bytes=BinaryType())
COLUMN_MAPPING = build_schema(order_column=STRING, header=STRING)

HOLIDAYS = build_schema(holiday=STRING, ds=DATE, lower_window=INT, upper_window=INT)

PRODUCTS = build_schema(*_PRODUCT, lead_time_min=INT, lead_time_max=INT)

GEOGRAPHY = build_schema(market=STRING, region=STRING)

FACT = build_schema(
    order_item_id=BIGINT,
    order_id=BIGINT,
    order_date=DATE,
    shipping_date=DATE,
    order_status=STRING,
    shipping_mode=STRING,
    days_for_shipping_real=INT,
    days_for_shipment_scheduled=INT,
    late_delivery_risk=INT,
    product_id=STRING,
    quantity=BIGINT,
    unit_price=DOUBLE,
    unit_cost=DOUBLE,
    discount_rate=DOUBLE,
    sale_price=DOUBLE,
    line_total=DOUBLE,
    line_profit=DOUBLE,
    profit_ratio=DOUBLE,
    region=STRING,
    market=STRING,
    customer_segment=STRING,
)

WEEKLY = build_schema(
    week_start=DATE,
    year=INT,
    week_num=INT,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    region=STRING,
    total_quantity=BIGINT,
    total_revenue=DOUBLE,
    total_profit=DOUBLE,
    avg_discount_rate=DOUBLE,
    order_count=BIGINT,
    late_delivery_pct=DOUBLE,
)

MONTHLY = build_schema(
    year=INT,
    month=INT,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    region=STRING,
    total_quantity=BIGINT,
    total_revenue=DOUBLE,
    total_profit=DOUBLE,
    avg_unit_cost=DOUBLE,
    order_count=BIGINT,
)
