"""Accuracy metrics for forecasts submitted by external systems and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.forecasting.naive import naive_holdout
from shelfcast.operators import accuracy, comparison
from shelfcast.operators.comparison import FILED_MODELS, NAIVE
from shelfcast.queries.orders import materialize_weekly_units, weekly_demand
from shelfcast.schemas import METRIC_COLUMNS
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.sources.flat_files import write_csv
from shelfcast.sources.inputs import read_input

__all__ = [
    "forecast_errors",
    "forecast_accuracy",
    "series_residual_stats",
    "pooled_metrics",
    "shared_week_comparison",
    "approx_error_quantiles",
    "accuracy_by_category",
    "best_model",
]


def read_submitted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all submitted forecasts, including revisions and invalid rows."""
    return read_input(spark, data_dir, "outside_forecasts")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest version of each submitted forecast with actual weekly demand."""
    return accuracy.forecast_errors(
        read_submitted_forecasts(spark, data_dir), weekly_demand(spark, data_dir)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentage error, squared error and residual standard deviation per model and series."""
    return accuracy.series_accuracy(forecast_errors(spark, data_dir))


def series_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residuals' sample standard deviation and the mean absolute error per model and series."""
    return accuracy.series_residual_stats(forecast_errors(spark, data_dir))


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy pooled across all its evaluated weeks."""
    return accuracy.pooled_metrics(forecast_errors(spark, data_dir))


def shared_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and challenger models per series, using only weeks that both forecast."""
    errors = forecast_errors(spark, data_dir)
    return accuracy.shared_week_comparison(
        errors, FILED_MODELS.baseline, FILED_MODELS.improved
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail quantiles of weekly percentage error per model and category."""
    return accuracy.approx_error_quantiles(forecast_errors(spark, data_dir))


def add_baseline_metrics(submitted_metrics: DataFrame, weekly: DataFrame) -> DataFrame:
    """Union the submitted forecasts' per-series metrics with those of the naive backtest."""
    naive_metrics = accuracy.series_accuracy(
        naive_holdout(weekly).withColumn("model", lit(NAIVE))
    )
    combined = accuracy.union_results(
        {"outside": submitted_metrics, "backtest": naive_metrics}
    )
    return combined.select("origin", *METRIC_COLUMNS)


def compute_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series metrics for the submitted forecasts in ``data_dir`` and the naive baseline."""
    weekly = materialize_weekly_units(spark, data_dir)
    errors = accuracy.forecast_errors(read_submitted_forecasts(spark, data_dir), weekly)
    return add_baseline_metrics(accuracy.series_accuracy(errors), weekly)


def accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy across product categories."""
    return comparison.accuracy_by_category(compute_all_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate model and its improvement over both baselines."""
    return comparison.best_model(
        comparison.model_summary(compute_all_metrics(spark, data_dir), FILED_MODELS),
        FILED_MODELS,
    )
