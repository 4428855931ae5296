"""Naive last-value forecasts, the baseline that every other model must beat."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, last, when

from shelfcast.forecasting.splits import NAIVE_MIN_TRAIN, Holdout, series_holdout_split
from shelfcast.functions.columns import alias_columns
from shelfcast.series import PRODUCT_UNITS, Series


def naive_one_step(weekly: DataFrame, series: Series = PRODUCT_UNITS) -> DataFrame:
    """Forecast each week as the value of the previous week with sales, or null for a series' first week."""
    previous_value = lag(series.target).over(series.window())
    forecast_cols = alias_columns(
        y_true=col(series.target), y_pred=previous_value.cast("double")
    )
    return weekly.select(*series.columns, "week_start", *forecast_cols)


def naive_holdout(
    weekly: DataFrame, holdout: Holdout = Holdout(), series: Series = PRODUCT_UNITS
) -> DataFrame:
    """Forward-fill each series' last training value as the forecast for its test weeks."""
    train_size = holdout.train_size(NAIVE_MIN_TRAIN)
    last_train_value = last(
        when(col("is_train"), col(series.target)), ignorenulls=True
    ).over(series.window())
    forecast_cols = alias_columns(
        step=(col("position") - train_size).cast("int"),
        train_size=train_size,
        y_true=col(series.target),
        y_pred=last_train_value.cast("double"),
    )
    forecasts = series_holdout_split(weekly, holdout, series).select(
        *series.columns, "week_start", *forecast_cols
    )
    return forecasts.filter("step > 0")
