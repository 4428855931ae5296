"""Dashboard tables for the submitted forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, comparison, inventory
from shelfcast.operators.comparison import FILED_MODELS
from shelfcast.queries.accuracy import (
    compute_all_metrics,
    add_baseline_metrics,
    read_submitted_forecasts,
)
from shelfcast.queries.inventory import catalog, build_scenario_policies
from shelfcast.queries.orders import materialize_weekly_units, weekly_demand
from shelfcast.scratch import materialize, materialize_all, resolve_output_dir
from shelfcast.sources.flat_files import write_csv, write_csv_tables

__all__ = []


def _read_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.get_latest_forecasts(read_submitted_forecasts(spark, data_dir))
