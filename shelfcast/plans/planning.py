"""End-to-end pipeline: load order lines, backtest four models, cost two inventory policies and estimate savings."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from shelfcast import schemas
from shelfcast.forecasting.additive import TOP_PRODUCTS, top_product_forecasts
from shelfcast.forecasting.boosted import (
    ROUTINE_STOPPING,
    BoostedModel,
    Stopping,
    boosted_backtest,
)
from shelfcast.forecasting.model_inputs import (
    CODES,
    PREVIOUS_SIGNALS,
    with_previous_signals,
)
from shelfcast.forecasting.recursive import recursive_forecast
from shelfcast.forecasting.smoothing import baseline_forecasts
from shelfcast.forecasting.splits import Holdout
from shelfcast.operators import accuracy, analytics, holidays, impact, inventory, views
from shelfcast.operators.comparison import FITTED_MODELS, model_summary
from shelfcast.operators.features import build_feature_matrix
from shelfcast.operators.inventory import PolicyAssumptions
from shelfcast.plans import reports
from shelfcast.plans.warehouse import (
    PRODUCTS_EXPORT,
    WEEKLY_EXPORT,
    Warehouse,
    build_warehouse,
)
from shelfcast.scratch import materialize
from shelfcast.session import run_concurrently, use_small_partitions
from shelfcast.sources.flat_files import (
    read_csv,
    read_weekly_csv,
    write_csv,
    write_csv_tables,
)
from shelfcast.sources.folders import (
    get_input_bytes,
    exists,
    is_complete,
    require_path_exists,
)
from shelfcast.sources.inputs import read_catalog, read_holidays

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PlanPaths:
    """Input paths and output root directory for the pipeline. Inputs are ``.parquet`` tables or CSV."""

    orders: str
    output: str
    catalog: str | None = None
    holidays: str | None = None

    @property
    def warehouse(self) -> str:
        return f"{self.output}/warehouse"

    @property
    def tables(self) -> str:
        return f"{self.output}/tables"

    @property
    def weekly(self) -> str:
        return f"{self.tables}/{WEEKLY_EXPORT}"

    @property
    def results(self) -> str:
        return f"{self.output}/results"

    @property
    def dashboard(self) -> str:
        return f"{self.output}/dashboard"

    @property
    def charts(self) -> str:
        return f"{self.output}/charts"


@dataclass(frozen=True)
class PlanOptions:
    """Pipeline options. ``top_products`` limits the additive model to the top N products (None fits all).
    ``skip_warehouse`` resumes from saved weekly demand if available. ``chart_tables`` also exports chart data.
    """

    holdout: Holdout = Holdout()
    assumptions: PolicyAssumptions = PolicyAssumptions()
    top_products: int | None = TOP_PRODUCTS
    skip_warehouse: bool = False
    skip_additive: bool = False
    chart_tables: bool = False
    stopping: Stopping = ROUTINE_STOPPING


@dataclass(frozen=True)
class BacktestResults:
    """Holdout forecasts and per-series metrics for all models, plus the fitted boosted model."""

    forecasts: DataFrame
    metrics: DataFrame
    boosted_model: BoostedModel


@dataclass(frozen=True)
class PlanResult:
    """Pipeline outputs. ``costs`` holds the policy and costs per series and scenario; ``savings`` is a single row."""

    backtests: BacktestResults
    model_summary: DataFrame
    costs: DataFrame
    savings: DataFrame


def build_features(spark: SparkSession, weekly_csv: str, output_path: str) -> DataFrame:
    """Build the feature matrix from saved weekly demand, write it as CSV and return it.

    The returned DataFrame reads from the written files, which avoids repeating the shuffle or storing a second copy.
    """
    weekly_df = read_weekly_csv(spark, weekly_csv)
    features_df = build_feature_matrix(weekly_df)
    with use_small_partitions(spark, get_input_bytes(weekly_df)):
        write_csv(features_df, output_path)
    return read_csv(spark, output_path, features_df.schema)


def write_forecasts(
    spark: SparkSession,
    weekly_csv: str,
    output_path: str,
    horizon: int = 12,
    model_path: str | None = None,
) -> None:
    """Write a ``horizon``-week forecast for every series.

    Load the model from ``model_path`` if it exists. Otherwise fit a new one, saving it if a path is given.
    """
    weekly_df = materialize(read_weekly_csv(spark, weekly_csv))
    if model_path and exists(spark, model_path):
        model = BoostedModel.load(spark, model_path)
    else:
        model, _ = boosted_backtest(build_feature_matrix(weekly_df))
        if model_path:
            model.save(model_path)
    write_csv(recursive_forecast(weekly_df, model, horizon), output_path)


def score_stored_weeks(
    spark: SparkSession, model_path: str, warehouse_dir: str
) -> DataFrame:
    """Score the warehouse weeks that are newer than the saved model.

    The output includes the encoded columns, ``lag_1w`` and ``roll_mean_8w`` as they were passed to the model.
    """
    weekly_df = Warehouse(
        spark, require_path_exists(spark, warehouse_dir)
    ).weekly.read()
    scored_df = BoostedModel.load(spark, model_path).score_new_weeks(weekly_df)
    feature_cols = [
        zeroifnull(name).cast("double").alias(name)
        for name in ("lag_1w", "roll_mean_8w")
    ]
    y_true = col("total_quantity").alias("y_true")
    return scored_df.select(
        *schemas.SERIES_KEY,
        "week_start",
        "category",
        *CODES,
        *feature_cols,
        y_true,
        "y_pred",
    )


def backtest_models(
    weekly_df: DataFrame,
    features_df: DataFrame,
    holidays_df: DataFrame | None,
    options: PlanOptions = PlanOptions(),
) -> BacktestResults:
    """Backtest the models concurrently on materialized weekly demand and features, each with its own training set.

    The boosted model is evaluated one week ahead and the others over the full holdout period, so its
    accuracy gain includes the benefit of reforecasting every week.
    """
    holdout = options.holdout
    jobs = [
        lambda: boosted_backtest(
            features_df, holdout.train_fraction, stopping=options.stopping
        ),
        lambda: materialize(baseline_forecasts(weekly_df, holdout)),
    ]
    if not options.skip_additive:
        jobs.append(
            lambda: materialize(
                top_product_forecasts(
                    weekly_df, holidays_df, holdout, options.top_products
                )
            )
        )
    (boosted_model, boosted_df), *other_dfs = run_concurrently(
        weekly_df.sparkSession, *jobs
    )
    forecasts_df = reduce(
        lambda left, right: left.unionByName(right), other_dfs, boosted_df
    )
    return BacktestResults(
        forecasts_df, materialize(accuracy.series_accuracy(forecasts_df)), boosted_model
    )


def write_model_comparison(metrics_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the fitted models' per-series metrics and their summary, and return the summary."""
    summary_df = materialize(model_summary(metrics_df, FITTED_MODELS))
    order_col = FITTED_MODELS.model_order().alias("model_order")
    metric_cols = summary_df.drop("model", "n_series").columns
    sorted_df = summary_df.select("model", order_col, "n_series", *metric_cols).orderBy(
        "model_order"
    )
    write_csv_tables(
        {reports.SERIES_METRICS: metrics_df, reports.MODEL_SUMMARY: sorted_df},
        output_dir,
    )
    return sorted_df


def _load_demand_and_holidays(
    spark: SparkSession, paths: PlanPaths, options: PlanOptions
) -> tuple[DataFrame, DataFrame]:
    """Return materialized weekly demand and the public holiday calendar for the years it covers."""
    if options.skip_warehouse and is_complete(spark, paths.weekly):
        log.info("Resuming from %s", paths.weekly)
        weekly_df = materialize(read_weekly_csv(spark, paths.weekly))
        return weekly_df, holidays.holiday_calendar(weekly_df, "week_start")
    log.info("Loading %s", paths.orders)
    warehouse = build_warehouse(spark, paths.orders, paths.warehouse, paths.tables)
    return warehouse.weekly.read(), holidays.holiday_calendar(warehouse.fact.read())


def load_catalog_with_fallback(
    spark: SparkSession, path: str | None, products: Callable[[], DataFrame]
) -> DataFrame:
    """Read the catalog at ``path``, falling back to one derived from the product dimension returned by ``products``."""
    if path and exists(spark, path):
        return read_catalog(spark, path)
    log.warning("No catalog found; using the product dimension's prices and lead times")
    return inventory.catalog_from_products(products())


def _build_chart_tables(
    weekly_df: DataFrame, heatmap_df: DataFrame, plan: PlanResult
) -> dict[str, DataFrame]:
    return {
        reports.DEMAND_MATRIX: views.demand_matrix(weekly_df).for_file(),
        reports.OVERSTOCK_MATRIX: views.overstock_matrix(heatmap_df).for_file(),
        "seasonality_profile": analytics.seasonality_profile(weekly_df),
        "top_sku_forecasts": views.top_sku_forecasts(
            weekly_df, plan.backtests.forecasts, FITTED_MODELS.improved
        ),
        "feature_importance": plan.backtests.boosted_model.feature_importance(),
        "top_safety_stock": views.top_safety_stock(plan.costs, weekly_df),
        "impact_waterfall": views.impact_waterfall(plan.savings),
    }


def _plan_inventory(
    weekly_df: DataFrame,
    catalog_df: DataFrame,
    holidays_df: DataFrame,
    paths: PlanPaths,
    options: PlanOptions,
) -> PlanResult:
    """Backtest the models on materialized weekly demand, compute both policies' costs and write the results."""
    spark = weekly_df.sparkSession
    log.info("Backtesting the forecasters")
    features_df = materialize(with_previous_signals(build_feature_matrix(weekly_df)))
    backtests, _ = run_concurrently(
        spark,
        lambda: backtest_models(weekly_df, features_df, holidays_df, options),
        lambda: write_csv(
            features_df.drop(*PREVIOUS_SIGNALS),
            f"{paths.results}/{reports.FEATURE_MATRIX}",
        ),
    )

    log.info("Pricing the stock policies")
    inputs_df = inventory.policy_inputs(backtests.metrics, weekly_df, FITTED_MODELS)
    summary_df, costs_df = run_concurrently(
        spark,
        lambda: write_model_comparison(backtests.metrics, paths.results),
        lambda: materialize(
            impact.scenario_costs(
                inventory.compute_inventory_policy(
                    inputs_df, catalog_df, options.assumptions
                )
            )
        ),
    )
    savings_df = materialize(impact.impact_summary(costs_df, FITTED_MODELS))
    plan = PlanResult(backtests, summary_df, costs_df, savings_df)

    log.info("Writing the results under %s", paths.output)
    series_impact_df = impact.impact_by_series(costs_df)
    heatmap_df = views.cost_heatmap(series_impact_df, weekly_df)
    results = {
        reports.IMPACT_SUMMARY: savings_df,
        reports.IMPACT_BY_SERIES: series_impact_df,
        **reports.policy_tables(costs_df),
    }
    dashboard = reports.dashboard_tables(
        weekly_df,
        backtests.forecasts,
        summary_df,
        heatmap_df,
        savings_df,
        FITTED_MODELS,
    )
    run_concurrently(
        spark,
        lambda: write_csv_tables(results, paths.results),
        lambda: write_csv_tables(dashboard, paths.dashboard),
    )
    if options.chart_tables:
        write_csv_tables(_build_chart_tables(weekly_df, heatmap_df, plan), paths.charts)
    return plan


def run_plan(
    spark: SparkSession, paths: PlanPaths, options: PlanOptions = PlanOptions()
) -> PlanResult:
    """Run the pipeline end to end, overwriting the result files of any previous run."""
    trade_events_df = (
        read_holidays(spark, paths.holidays)
        if paths.holidays and not options.skip_additive
        else None
    )
    weekly_df, public_holidays_df = _load_demand_and_holidays(spark, paths, options)
    load_products = partial(
        read_csv, spark, f"{paths.tables}/{PRODUCTS_EXPORT}", schemas.PRODUCTS
    )
    catalog_df = load_catalog_with_fallback(spark, paths.catalog, load_products)
    with use_small_partitions(spark, get_input_bytes(weekly_df)):
        return _plan_inventory(
            weekly_df,
            catalog_df,
            holidays.holiday_weeks(public_holidays_df, trade_events_df),
            paths,
            options,
        )
