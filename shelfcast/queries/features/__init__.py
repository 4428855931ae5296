"""Features, categorical encodings, train/test splits and holiday tables for the forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import weekofyear

from shelfcast.forecasting import splits
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import iso_year
from shelfcast.operators import features, rollups
from shelfcast.operators.features import (
    EXTREME_FEATURES,
    LAG_FEATURES,
    ROLLING_FEATURES,
    SLOPE_FEATURE,
)
from shelfcast.plans.planning import build_features
from shelfcast.plans.warehouse import WEEKLY_EXPORT
from shelfcast.queries.orders import (
    fact_order_lines,
    save_weekly_demand,
    weekly_demand,
    weekly_demand_filled,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.series import CATEGORY_REVENUE
from shelfcast.sources.inputs import read_input

__all__ = [
    "year_over_year",
    "filled_demand_features",
    "category_revenue_features",
    "encode_categoricals",
]

_PRIOR_VALUE_FEATURES = [*LAG_FEATURES, *EXTREME_FEATURES, "yoy_qty"]
_HISTORY_FEATURES = [
    *_PRIOR_VALUE_FEATURES,
    *ROLLING_FEATURES,
    SLOPE_FEATURE,
    "yoy_growth",
    "demand_momentum",
]


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's demand with the same ISO week of the previous year."""
    iso_columns = alias_columns(
        iso_year=iso_year("week_start"), iso_week=weekofyear("week_start")
    )
    df = features.with_history_features(weekly_demand(spark, data_dir))
    return df.select(
        *SERIES_KEY,
        "week_start",
        *iso_columns,
        "total_quantity",
        "yoy_qty",
        "yoy_growth"
    )


def filled_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features over consecutive calendar weeks, zero-filling weeks without sales."""
    df = features.with_history_features(weekly_demand_filled(spark, data_dir))
    return df.select(*SERIES_KEY, "week_start", "total_quantity", *_HISTORY_FEATURES)


def category_revenue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features of weekly revenue per category and region."""
    revenue = rollups.aggregate_category_revenue(weekly_demand(spark, data_dir))
    df = features.with_history_features(revenue, CATEGORY_REVENUE)
    columns = [*CATEGORY_REVENUE.key, "week_start", "total_revenue", *_HISTORY_FEATURES]
    return df.select(columns).withColumnRenamed("yoy_qty", "yoy_revenue")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each series' product, category and region as consecutive integers."""
    return features.encode_categoricals(weekly_demand(spark, data_dir))
