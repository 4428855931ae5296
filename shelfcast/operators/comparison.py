"""Rank forecasting models by their per-series metrics."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, expr, when

from shelfcast.functions.columns import lookup, alias_columns
from shelfcast.functions.numeric import percent, round_half_up

NAIVE = "Naive"
HOLT_WINTERS = "Holt-Winters"
BOOSTED = "GBT"
ADDITIVE = "Additive"


@dataclass(frozen=True)
class ComparisonConfig:
    """Configuration for a model comparison.

    ``notes`` describes the known models in display order; others come last. Inventory costs are computed for
    ``baseline`` and ``improved``. ``benchmarks`` maps each benchmark model to its improvement column.
    """

    notes: Mapping[str, str]
    baseline: str
    improved: str
    benchmarks: Mapping[str, str]

    def model_order(self) -> Column:
        """Return the 1-based display position of a row's ``model``."""
        return lookup(
            "model",
            {model: position for position, model in enumerate(self.notes, 1)},
            len(self.notes) + 1,
        )


FITTED_MODELS = ComparisonConfig(
    notes={
        NAIVE: "Repeats the last training week",
        HOLT_WINTERS: "Smoothed level, trend and 52-week season of each series",
        BOOSTED: "Boosted trees over all series, one week ahead",
        ADDITIVE: "Trend with changepoints, plus yearly cycle and holiday effects",
    },
    baseline=HOLT_WINTERS,
    improved=BOOSTED,
    benchmarks={
        NAIVE: "vs_naive_improvement_pct",
        HOLT_WINTERS: "vs_hw_improvement_pct",
    },
)

FILED_MODELS = ComparisonConfig(
    notes={
        NAIVE: FITTED_MODELS.notes[NAIVE],
        "Incumbent": "The forecasting system in use today",
        "Challenger": "The system proposed to replace it",
        "Planner": "Forecasts entered by hand",
    },
    baseline="Incumbent",
    improved="Challenger",
    benchmarks={
        NAIVE: "vs_naive_improvement_pct",
        "Incumbent": "vs_baseline_improvement_pct",
    },
)


def rounded_mean_and_median(
    df: DataFrame, key_columns: list[str], digits: int
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and exact ``median`` of non-null ``value`` per key, rounded to ``digits``.

    Spark's built-in median buffers a whole group in one task. This instead builds a histogram with one
    bin per rounded value. If both middle values share a bin, anything between its min and max rounds
    to the same result; otherwise they are the max of one bin and the min of the next.
    """
    value = col("value")
    bins = df.filter(value.isNotNull()).groupBy(
        *key_columns, round_half_up(value, digits).alias("bin")
    )
    bins = bins.agg(
        *alias_columns(
            size=count("*"),
            total=F.sum(value),
            least=F.min(value),
            greatest=F.max(value),
        )
    )
    cumulative_window = Window.partitionBy(key_columns).orderBy("bin")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = bins.withColumns(
        {
            "through": F.sum("size").over(cumulative_window),
            "n": F.sum("size").over(full_window),
        }
    )
    lower_middle = expr("min(greatest) FILTER (WHERE 2 * through >= n)")
    upper_middle = expr("min(least) FILTER (WHERE 2 * through > n)")
    return bins.groupBy(key_columns).agg(
        *alias_columns(
            n=F.sum("size"),
            mean=round_half_up(F.sum("total") / F.sum("size"), digits),
            median=round_half_up((lower_middle + upper_middle) / 2, digits),
        )
    )


def model_summary(metrics: DataFrame, config: ComparisonConfig) -> DataFrame:
    """Summarize each model's mean and median MAPE and RMSE across series, and its improvement over each benchmark.

    Improvements are computed from the rounded means so that readers can reproduce them from the table.
    """
    unpivoted = metrics.unpivot("model", ["mape", "rmse"], "metric", "value")
    statistics = rounded_mean_and_median(unpivoted, ["model", "metric"], digits=1)
    pivot_columns = [
        expr(
            f"max({statistic}) FILTER (WHERE metric = '{metric}') AS {statistic}_{metric}"
        )
        for metric in ("mape", "rmse")
        for statistic in ("mean", "median")
    ]
    summary = statistics.groupBy("model").agg(
        *pivot_columns, expr("max(if(metric = 'mape', n, 0)) AS n_series")
    )
    model_mape = col("mean_mape")
    improvements = {}
    for benchmark, column in config.benchmarks.items():
        benchmark_mape = F.max(when(col("model") == benchmark, model_mape)).over(
            Window.partitionBy()
        )
        improvements[column] = percent(benchmark_mape - model_mape, benchmark_mape)
    return summary.withColumns(improvements).orderBy(config.model_order(), "model")


def accuracy_by_category(metrics: DataFrame) -> DataFrame:
    """Compute mean MAPE per model and category, with the most accurate model first in each category."""
    return (
        metrics.groupBy("model", "category")
        .agg(
            *alias_columns(
                mean_mape=round_half_up(avg("mape"), 1), n_series=count("mape")
            )
        )
        .orderBy("category", "mean_mape", "model")
    )


def best_model(summary: DataFrame, config: ComparisonConfig) -> DataFrame:
    """Return the summary row with the lowest mean MAPE, breaking ties by display order."""
    best = summary.orderBy(
        asc_nulls_last("mean_mape"), config.model_order(), "model"
    ).limit(1)
    return best.select("model", "mean_mape", "n_series", *config.benchmarks.values())
