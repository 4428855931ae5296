"""Forecast errors and accuracy metrics. Any table with ``model``, ``y_true`` and ``y_pred`` can be scored."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    stddev_samp,
    when,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numeric import clip_lower, is_finite
from shelfcast.operators.ranking import deduplicate_by_key
from shelfcast.schemas import FORECAST_KEY, SERIES_KEY, WEEKLY_KEY
from shelfcast.series import PRODUCT_UNITS, Series

# Sorting by these columns in descending order puts a forecast's latest revision first.
REVISION_ORDER = ("issued_at", "forecast_id")

# MAPE points by which a model must beat the baseline on a series, so floating-point noise cannot break a tie.
WINNING_MARGIN = 1e-6

ERROR_QUANTILES = {"ape_p50": 0.5, "ape_p90": 0.9, "ape_p99": 0.99}


def residual() -> Column:
    """Return actual minus forecast demand, which is positive when the forecast was too low."""
    return col("y_true") - col("y_pred")


def percentage_error() -> Column:
    """Return the absolute error as a percentage of actual demand, or null for a week without demand."""
    return when(col("y_true") > 0, F.abs(residual()) * 100 / col("y_true"))


def mape() -> Column:
    """Return the aggregate expression for mean absolute percentage error."""
    return avg(percentage_error())


def rmse() -> Column:
    """Return the aggregate expression for root mean squared error."""
    return sqrt(avg(F.pow(residual(), 2)))


def _metrics() -> list[Column]:
    # The standard deviation excludes bias, so it cannot exceed the RMSE. Cap it against floating-point error at zero bias.
    rmse_expr = rmse()
    return alias_columns(
        mape=mape(),
        rmse=rmse_expr,
        residual_std=least(stddev_pop(residual()), rmse_expr),
    )


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with no null key columns and a finite prediction."""
    return forecasts.filter(
        reduce(and_, map(isnotnull, FORECAST_KEY), is_finite("y_pred"))
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid revision of each forecast. An invalid revision does not supersede earlier ones."""
    return deduplicate_by_key(
        filter_valid_forecasts(forecasts),
        FORECAST_KEY,
        [desc(name) for name in REVISION_ORDER],
    )


def with_actuals(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add ``category`` and ``y_true``, and floor ``y_pred`` at 0. Forecasts for weeks without sales are dropped."""
    actuals = weekly.select(
        *WEEKLY_KEY, "category", col("total_quantity").alias("y_true")
    )
    # Force a sort-merge join: both sides grow with the data, but compress well enough to trigger an automatic broadcast.
    return forecasts.withColumn("y_pred", clip_lower("y_pred", 0.0)).join(
        actuals.hint("merge"), WEEKLY_KEY
    )


def forecast_errors(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Join the latest revision of each submitted forecast to actual demand and compute its residual."""
    scored = with_actuals(get_latest_forecasts(forecasts), weekly)
    return scored.select(
        *FORECAST_KEY, "category", "y_true", "y_pred", residual().alias("residual")
    )


def series_accuracy(forecasts: DataFrame, series: Series = PRODUCT_UNITS) -> DataFrame:
    """Compute MAPE, RMSE and the population standard deviation of residuals per model and series.

    ``train_size`` is included when present. Backtests have it; submitted forecasts do not.
    """
    train_size_aggs = (
        alias_columns(train_size=F.max("train_size"))
        if "train_size" in forecasts.columns
        else []
    )
    return forecasts.groupBy("model", *series.columns).agg(
        *_metrics(), *train_size_aggs, count("*").alias("test_size")
    )


def series_residual_stats(forecasts: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of residuals and the mean absolute error per model and series."""
    return forecasts.groupBy("model", *SERIES_KEY).agg(
        *alias_columns(
            residual_std=stddev_samp(residual()),
            mae=avg(F.abs(residual())),
            n_weeks=count("*"),
        )
    )


def pooled_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute each model's metrics over all its scored weeks, reported as a series named 'ALL'."""
    placeholder_keys = [lit("ALL").alias(name) for name in (*SERIES_KEY, "category")]
    return forecasts.groupBy("model", *placeholder_keys).agg(
        *_metrics(), count("*").alias("test_size")
    )


def weekly_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute metrics per model and week across all series."""
    return forecasts.groupBy("model", "week_start").agg(
        *alias_columns(
            n_series=count("*"), mape=mape(), rmse=rmse(), bias=avg(residual())
        )
    )


def union_results(metrics_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union metric tables by column name, tagging each with its ``origin``. Rows are not deduplicated."""
    tables = [
        table.select(lit(origin).alias("origin"), "*")
        for origin, table in metrics_by_origin.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def filter_common_weeks(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Keep the forecasts of ``models`` for the weeks in each series that all of them cover."""
    candidates = forecasts.filter(col("model").isin(*models))
    week_window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy("week_start")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        candidates.withColumn("_models", count("*").over(week_window))
        .filter(f"_models = {len(models)}")
        .drop("_models")
    )


def shared_week_comparison(
    forecasts: DataFrame, baseline: str, improved: str
) -> DataFrame:
    """Compare two models' accuracy per series on their common weeks, and pick the better one by MAPE."""
    scores = filter_common_weeks(forecasts, [baseline, improved]).groupBy(
        "model", *SERIES_KEY
    )
    scores = scores.agg(*alias_columns(n_weeks=count("*"), mape=mape(), rmse=rmse()))
    pivot_columns = [
        F.max(when(col("model") == model, col(metric))).alias(f"{metric}_{scenario}")
        for metric in ("mape", "rmse")
        for scenario, model in (("baseline", baseline), ("improved", improved))
    ]
    winner = when(
        col("mape_baseline") - col("mape_improved") > WINNING_MARGIN, improved
    ).otherwise(baseline)
    return (
        scores.groupBy(SERIES_KEY)
        .agg(F.max("n_weeks").alias("n_weeks"), *pivot_columns)
        .withColumn("better_model", winner)
    )


def approx_error_quantiles(
    forecasts: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate median and tail quantiles of weekly percentage errors per model and category, using mergeable sketches."""
    quantiles = percentile_approx(
        percentage_error(), list(ERROR_QUANTILES.values()), round(1 / relative_error)
    )
    estimates = [
        quantiles[index].alias(name) for index, name in enumerate(ERROR_QUANTILES)
    ]
    return forecasts.groupBy("model", "category").agg(count("*").alias("n"), *estimates)
