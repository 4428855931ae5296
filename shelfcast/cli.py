"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.forecasting.additive import TOP_PRODUCTS
from shelfcast.forecasting.boosted import ROUTINE_STOPPING
from shelfcast.forecasting.splits import Holdout
from shelfcast.operators.inventory import PolicyAssumptions, policy_summary
from shelfcast.plans.planning import (
    PlanOptions,
    PlanPaths,
    build_features,
    write_forecasts,
    run_plan,
    score_stored_weeks,
)
from shelfcast.plans.warehouse import Warehouse
from shelfcast.queries.catalog import QUERIES
from shelfcast.session import build_session
from shelfcast.sources.flat_files import write_csv
from shelfcast.sources.folders import require_path_exists
from shelfcast.sources.foreign_orders import ExportFormat, read_external_orders
from shelfcast.sources.inputs import read_extract
from shelfcast.sources.stored_table import DEFAULT_GRAIN, GRAINS
from shelfcast.streaming import deliveries
from shelfcast.streaming.forecasts import ForecastAccuracy
from shelfcast.streaming.orders import (
    CategorySlidingWindows,
    DisruptionAlerts,
    FactIngest,
    WeeklyDemand,
)

# Maps each streaming job name to its class and optional warehouse lookup table.
STREAMING_JOBS = {
    "fact": (FactIngest, None),
    "weekly": (WeeklyDemand, None),
    "alerts": (DisruptionAlerts, None),
    "categories": (CategorySlidingWindows, "products"),
    "accuracy": (ForecastAccuracy, "weekly"),
}


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole job, from order lines to yearly savings."""
    options = PlanOptions(
        holdout=Holdout(args.train_fraction, args.min_weeks),
        assumptions=PolicyAssumptions(
            args.service_level, args.holding_rate, args.order_cost
        ),
        top_products=args.top_products or None,
        skip_warehouse=args.skip_warehouse,
        skip_additive=args.skip_additive,
        chart_tables=args.chart_tables,
        stopping=replace(
            ROUTINE_STOPPING, patience=args.patience, min_gain=args.min_gain
        ),
    )
    plan = run_plan(
        spark, PlanPaths(args.orders, args.output, args.catalog, args.holidays), options
    )
    plan.model_summary.show(truncate=False)
    policy_summary(plan.costs).orderBy("scenario").show(truncate=False)
    plan.savings.show(vertical=True, truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an order extract into a new or existing warehouse."""
    if args.format:
        export_format = ExportFormat.from_json(args.format.read_text(encoding="utf-8"))
        extract = read_external_orders(spark, args.orders, export_format)
    else:
        extract = read_extract(spark, args.orders)
    warehouse = Warehouse(spark, args.warehouse, args.grain)
    warehouse.load(extract)
    if args.export:
        warehouse.export(args.export)
    warehouse.row_counts().show(truncate=False)


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn saved weekly demand into the feature matrix."""
    build_features(spark, args.weekly, args.output)


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast every series past the end of saved weekly demand."""
    write_forecasts(spark, args.weekly, args.output, args.horizon, args.model)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a warehouse's newest weeks with a saved boosted model."""
    write_csv(score_stored_weeks(spark, args.model, args.warehouse), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    job_class, lookup_name = STREAMING_JOBS[args.job]
    job_args = [args.grain] if job_class is WeeklyDemand else []
    if lookup_name:
        if not args.warehouse:
            raise ValueError(f"The {args.job} stream needs --warehouse")
        lookup_table = getattr(Warehouse(spark, args.warehouse), lookup_name)
        require_path_exists(spark, lookup_table.path)
        job_args.append(lookup_table.read())
    deliveries.run_stream(
        job_class(spark, args.output, *job_args), args.inbox, args.every
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if args.csv:
        write_csv(result, args.csv)
    else:
        result.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasts and stock policies on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    orders_help = "order extract in Parquet or CSV files"
    weekly_help = "weekly demand as headed CSV"
    plan = add_command(
        "plan",
        _run_plan,
        orders=orders_help,
        output="folder for the warehouse and all results",
    )
    plan.add_argument(
        "--catalog", help="product catalog; without one, terms come from the orders"
    )
    plan.add_argument(
        "--holidays", help="the firm's own events, for the additive model"
    )
    plan.add_argument("--train-fraction", type=float, default=Holdout.train_fraction)
    plan.add_argument(
        "--min-weeks",
        type=int,
        default=Holdout.min_weeks,
        help="shortest series to backtest",
    )
    plan.add_argument(
        "--service-level", type=float, default=PolicyAssumptions.service_level
    )
    plan.add_argument(
        "--holding-rate", type=float, default=PolicyAssumptions.holding_rate
    )
    plan.add_argument("--order-cost", type=float, default=PolicyAssumptions.order_cost)
    plan.add_argument(
        "--top-products",
        type=int,
        default=TOP_PRODUCTS,
        help="for the additive model; 0 fits all",
    )
    plan.add_argument(
        "--patience",
        type=int,
        default=ROUTINE_STOPPING.patience,
        help="trees to wait for a gain",
    )
    plan.add_argument(
        "--min-gain",
        type=float,
        default=ROUTINE_STOPPING.min_gain,
        help="share of the error to cut",
    )
    plan.add_argument(
        "--skip-warehouse",
        action="store_true",
        help="start from saved weekly demand if there is any",
    )
    plan.add_argument("--skip-additive", action="store_true")
    plan.add_argument(
        "--chart-tables",
        action="store_true",
        help="also write the data of the standard charts",
    )

    load = add_command(
        "load", _run_load, orders=orders_help, warehouse="folder of the stored tables"
    )
    load.add_argument("--export", help="folder for CSV copies of the tables")
    load.add_argument(
        "--format", type=Path, help="JSON file that describes another system's export"
    )

    add_command(
        "features", _run_features, weekly=weekly_help, output="folder for the matrix"
    )

    forecast = add_command(
        "forecast", _run_forecast, weekly=weekly_help, output="folder for the forecasts"
    )
    forecast.add_argument("--horizon", type=int, default=12, help="weeks ahead")
    forecast.add_argument(
        "--model",
        help="folder of the boosted model; fitted and saved there if it doesn't exist",
    )

    add_command(
        "score",
        _run_score,
        model="a saved model",
        warehouse="folder of the stored tables",
        output="folder for CSV",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("inbox", help="folder in which deliveries arrive")
    stream.add_argument("output", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--warehouse", help="where to look up products or weekly demand"
    )
    stream.add_argument(
        "--every",
        help="keep running, and look this often ('5 minutes'); else drain and stop",
    )

    for command in (load, stream):
        command.add_argument(
            "--grain",
            choices=GRAINS,
            default=DEFAULT_GRAIN,
            help="period of new tables' partitions",
        )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("data", help="folder of the input tables")
    query.add_argument(
        "--csv", help="write the whole result there, instead of showing its first rows"
    )
    query.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
