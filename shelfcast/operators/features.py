"""Lag, rolling, trend, calendar and year-over-year features of weekly series.

Lags and window sizes are measured in rows per series. Fill missing weeks first so they match calendar weeks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    regr_slope,
    row_number,
    sin,
    stddev_samp,
    try_divide,
    weekofyear,
    when,
    year,
)

from shelfcast.functions.dates import iso_week_code
from shelfcast.operators.ranking import broadcast_if_small, build_ordinal_encodings
from shelfcast.scratch import materialize
from shelfcast.series import PRODUCT_UNITS, Series

LAGS = (1, 2, 4, 8, 12)
# Window sizes in rows for the rolling mean/stddev and min/max. Each window must be at least half full.
ROLLING_SPANS = (4, 8, 12)
EXTREMES_SPAN = 4
SLOPE_SPAN, SLOPE_MIN_ROWS = 8, 3
MOMENTUM_LAG = 4

# A week is flagged as a promotion above this mean discount, and as disrupted above this percentage of late lines.
PROMO_DISCOUNT = 0.10
DISRUPTION_LATE_PCT = 25

LAG_FEATURES = [f"lag_{lag}w" for lag in LAGS]
ROLLING_FEATURES = [
    f"roll_{statistic}_{span}w"
    for span in ROLLING_SPANS
    for statistic in ("mean", "std")
]
EXTREME_FEATURES = [f"roll_min_{EXTREMES_SPAN}w", f"roll_max_{EXTREMES_SPAN}w"]
SLOPE_FEATURE = f"trend_slope_{SLOPE_SPAN}w"
HISTORY_FEATURES = [*LAG_FEATURES, *ROLLING_FEATURES, *EXTREME_FEATURES, SLOPE_FEATURE]
CALENDAR_FEATURES = [
    "week_of_year",
    "month",
    "quarter",
    "sin_week",
    "cos_week",
    "sin_month",
    "cos_month",
    "is_q4",
    "is_q1",
]
EVENT_FLAGS = ["is_promo_week", "supply_disruption"]
GROWTH_FEATURES = ["yoy_qty", "yoy_growth", "demand_momentum"]
CODE_SUFFIX = "_enc"


def growth_rate(value: Column, previous: Column) -> Column:
    """Return the fractional change from ``previous``, or null where ``previous`` is null or 0."""
    return try_divide(value - previous, previous)


def with_history_features(
    weekly: DataFrame, series: Series = PRODUCT_UNITS
) -> DataFrame:
    """Add ``HISTORY_FEATURES`` and ``GROWTH_FEATURES`` of the target within each series.

    Ordering by ISO week code turns "the same week last year" into a range frame, so all
    features are computed with one shuffle, one sort and no self-join.
    """
    value = col(series.target)
    series_window = Window.partitionBy(*series.key).orderBy("_week_code")

    def rolling_agg(aggregate: Column, span: int, min_periods: int) -> Column:
        return when(
            col("_position") > min_periods,
            aggregate.over(series_window.rowsBetween(-span, -1)),
        )

    features = {f"lag_{lag}w": F.lag(value, lag).over(series_window) for lag in LAGS}
    for span in ROLLING_SPANS:
        features[f"roll_mean_{span}w"] = rolling_agg(avg(value), span, span // 2)
        features[f"roll_std_{span}w"] = rolling_agg(
            stddev_samp(value), span, span // 2
        ).otherwise(0.0)
    features[f"roll_min_{EXTREMES_SPAN}w"] = rolling_agg(
        F.min(value), EXTREMES_SPAN, EXTREMES_SPAN // 2
    )
    features[f"roll_max_{EXTREMES_SPAN}w"] = rolling_agg(
        F.max(value), EXTREMES_SPAN, EXTREMES_SPAN // 2
    )
    features[SLOPE_FEATURE] = rolling_agg(
        regr_slope(value, "_position"), SLOPE_SPAN, SLOPE_MIN_ROWS
    )
    features["yoy_qty"] = F.max(value).over(series_window.rangeBetween(-100, -100))
    growth_rates = {
        "yoy_growth": growth_rate(value, col("yoy_qty")),
        "demand_momentum": growth_rate(value, col(f"lag_{MOMENTUM_LAG}w")),
    }
    return (
        weekly.withColumn("_week_code", iso_week_code("week_start"))
        .withColumn("_position", row_number().over(series_window))
        .withColumns(features)
        .withColumns(growth_rates)
        .drop("_week_code", "_position")
    )


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` of a date. Cyclical sine/cosine encoding keeps December adjacent to January."""
    week = weekofyear(day)
    month = F.month(day)
    quarter = F.quarter(day)
    week_angle = week * math.tau / 52
    month_angle = month * math.tau / 12
    return {
        "week_of_year": week,
        "month": month,
        "quarter": quarter,
        "sin_week": sin(week_angle),
        "cos_week": cos(week_angle),
        "sin_month": sin(month_angle),
        "cos_month": cos(month_angle),
        "is_q4": _flag(quarter == 4),
        "is_q1": _flag(quarter == 1),
    }


def event_flags() -> dict[str, Column]:
    """Return the ``EVENT_FLAGS`` of a weekly row. Each flag is 0 where its input is null."""
    return {
        "is_promo_week": _flag(col("avg_discount_rate") > PROMO_DISCOUNT),
        "supply_disruption": _flag(col("late_delivery_pct") > DISRUPTION_LATE_PCT),
    }


def build_feature_matrix(
    weekly: DataFrame, series: Series = PRODUCT_UNITS
) -> DataFrame:
    """Add all features to a weekly table, keeping every row. Event flags require its discount and late delivery columns."""
    feature_columns = [
        "year",
        *HISTORY_FEATURES,
        *CALENDAR_FEATURES,
        *EVENT_FLAGS,
        *GROWTH_FEATURES,
    ]
    return (
        with_history_features(weekly, series)
        .withColumns(
            {
                "year": year("week_start"),
                **calendar_features("week_start"),
                **event_flags(),
            }
        )
        .select(*dict.fromkeys([*weekly.columns, *feature_columns]))
    )


def get_code_column_mapping(series: Series) -> dict[str, str]:
    """Map each key and label column of a series to the name of its encoded column."""
    first_key, *other_keys = series.key
    return {
        name: name + CODE_SUFFIX for name in (first_key, *series.labels, *other_keys)
    }


def encode_categoricals(weekly: DataFrame, series: Series = PRODUCT_UNITS) -> DataFrame:
    """Return one row per series, with consecutive ordinal codes for each key and label column in string sort order."""
    code_columns = get_code_column_mapping(series)
    series_df = materialize(weekly.select(series.columns).distinct())
    string_values = series_df.select(
        *(col(name).cast("string") for name in code_columns)
    )
    for name, codes in build_ordinal_encodings(
        string_values, list(code_columns)
    ).items():
        series_df = series_df.join(
            codes.toDF("value", code_columns[name]),
            col(name).cast("string") == col("value"),
        ).drop("value")
    return series_df


def apply_categorical_codes(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add the codes from ``encode_categoricals``. Unseen values get null; new combinations of known values are encoded."""
    for code_column in (
        name for name in encodings.columns if name.endswith(CODE_SUFFIX)
    ):
        name = code_column.removesuffix(CODE_SUFFIX)
        df = df.join(
            broadcast_if_small(encodings.select(name, code_column).distinct(), name),
            name,
            "left",
        )
    return df
