"""Streaming jobs, backfilled from a data directory in several batches with a restart after each."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.accuracy import read_submitted_forecasts
from shelfcast.queries.orders import dim_products, materialize_weekly_units
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.sources.inputs import read_input
from shelfcast.streaming.deliveries import StreamJob, replay
from shelfcast.streaming.forecasts import ForecastAccuracy
from shelfcast.streaming.orders import (
    CategorySlidingWindows,
    DisruptionAlerts,
    FactIngest,
    WeeklyDemand,
)

__all__ = [
    "stream_fact_ingest",
    "stream_weekly_demand",
    "stream_category_12w",
    "stream_disruption_alerts",
    "stream_forecast_accuracy",
]


def _replay_orders(job: StreamJob, data_dir: str) -> DataFrame:
    replay(job, read_input(job.spark, data_dir, "raw_orders"), "ingest_seq")
    return job.result()


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table, deduplicating order lines by ID as they arrive."""
    return _replay_orders(
        FactIngest(spark, f"{resolve_output_dir(spark, output_dir)}/fact_stream"),
        data_dir,
    )


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly demand, updating it for late-arriving order lines."""
    return _replay_orders(
        WeeklyDemand(spark, f"{resolve_output_dir(spark, output_dir)}/weekly_stream"),
        data_dir,
    )


def stream_category_12w(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate units and revenue by category over 12-week sliding windows."""
    root = f"{resolve_output_dir(spark, output_dir)}/category_stream"
    return _replay_orders(
        CategorySlidingWindows(spark, root, materialize(dim_products(spark, data_dir))),
        data_dir,
    )


def stream_disruption_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weeks in which the late delivery rate for a region and shipping mode exceeds 25%."""
    return _replay_orders(
        DisruptionAlerts(
            spark, f"{resolve_output_dir(spark, output_dir)}/alert_stream"
        ),
        data_dir,
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's weekly accuracy, updating it as forecasts are submitted and revised."""
    job = ForecastAccuracy(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/accuracy_stream",
        materialize_weekly_units(spark, data_dir),
    )
    replay(job, read_submitted_forecasts(spark, data_dir), "forecast_id")
    return job.result()
