"""The four forecasting models, trained on weekly demand and evaluated on a holdout of the latest weeks."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting import naive, recursive, splits
from shelfcast.operators import rollups
from shelfcast.operators.accuracy import series_accuracy
from shelfcast.operators.features import build_feature_matrix
from shelfcast.plans.planning import score_stored_weeks
from shelfcast.plans.warehouse import Warehouse
from shelfcast.queries.loads import iter_incremental_batches
from shelfcast.queries.orders import load_fact_and_products, weekly_demand
from shelfcast.schemas import METRIC_COLUMNS, SERIES_KEY, WEEKLY_KEY
from shelfcast.scratch import materialize, materialize_all, resolve_output_dir
from shelfcast.series import CATEGORY_REVENUE, PRODUCT_UNITS, Series
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import read_input

__all__ = [
    "series_holdout_split",
    "naive_one_step",
    "naive_holdout",
]


def series_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split and smoothing method for each series with enough history."""
    df = splits.series_holdout_split(weekly_demand(spark, data_dir))
    return df.select(
        *SERIES_KEY,
        "week_start",
        "position",
        "n_weeks",
        "is_train",
        "is_smoothing_train",
        "route"
    )


def naive_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each week as the demand in the series' previous week with sales."""
    return naive.naive_one_step(weekly_demand(spark, data_dir)).drop("category")


def naive_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' test weeks by carrying its last training value forward."""
    return naive.naive_holdout(weekly_demand(spark, data_dir)).drop("category")
