"""The planning pipeline with the fitted models: run end to end, resumed, or up to model comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import accuracy, cleaning, rollups
from shelfcast.operators.comparison import FITTED_MODELS
from shelfcast.operators.features import build_feature_matrix
from shelfcast.operators.inventory import (
    SCENARIOS,
    PolicyAssumptions,
    filter_matched_series,
    pivot_scenarios,
)
from shelfcast.plans.planning import (
    BacktestResults,
    PlanOptions,
    PlanPaths,
    backtest_models,
    run_plan,
    write_model_comparison,
)
from shelfcast.queries.orders import save_weekly_demand
from shelfcast.schemas import SERIES_KEY
from shelfcast.scratch import materialize, materialize_all, resolve_output_dir
from shelfcast.session import use_small_partitions
from shelfcast.sources.folders import get_input_bytes
from shelfcast.sources.inputs import input_path, read_input

__all__ = ["end_to_end_savings", "resume_from_weekly"]


def _paths(spark: SparkSession, data_dir: str, output_dir: str | None) -> PlanPaths:
    return PlanPaths(
        orders=input_path(data_dir, "raw_orders"),
        output=resolve_output_dir(spark, output_dir),
        catalog=input_path(data_dir, "sku_catalog"),
        holidays=input_path(data_dir, "trade_holidays"),
    )


def end_to_end_savings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: PlanOptions = PlanOptions(),
) -> DataFrame:
    """Run the full pipeline and return the annual inventory savings of the boosted model over Holt-Winters."""
    return run_plan(spark, _paths(spark, data_dir, output_dir), options).savings


def resume_from_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service_level: float = 0.98,
) -> DataFrame:
    """Save weekly demand, resume the pipeline from it at ``service_level``, and return costs per series."""
    paths = _paths(spark, data_dir, output_dir)
    save_weekly_demand(spark, data_dir, paths.weekly)

    options = PlanOptions(
        assumptions=PolicyAssumptions(service_level),
        skip_warehouse=True,
        skip_additive=True,
    )
    shared_columns = ["avg_weekly_demand", "lead_time_weeks", "eoq_units"]
    scenario_columns = ["residual_std", "safety_stock_units", "total_cost"]
    pivoted_df = pivot_scenarios(
        run_plan(spark, paths, options).costs, [*shared_columns, *scenario_columns]
    )
    return filter_matched_series(pivoted_df).select(
        *SERIES_KEY,
        *(col(f"{name}_baseline").alias(name) for name in shared_columns),
        *(f"{name}_{scenario}" for name in scenario_columns for scenario in SCENARIOS),
        (col("total_cost_baseline") - col("total_cost_improved")).alias("savings"),
    )
