"""Time-based train/test splits of weekly demand, per series or at a global cutoff date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numeric import clip_lower
from shelfcast.series import PRODUCT_UNITS, Series

SEASON_WEEKS = 52

# Number of rows to hold out when a series would otherwise have an empty test set.
FALLBACK_TEST_ROWS = 4

# Minimum number of training rows for each per-series model.
NAIVE_MIN_TRAIN = 4
ADDITIVE_MIN_TRAIN = 12
SMOOTHING_MIN_TRAIN = SEASON_WEEKS + 4

# Smoothing needs this many rows in total, and two seasons of training rows to separate seasonality from trend.
SMOOTHING_MIN_ROWS = SEASON_WEEKS + 8
SEASONAL_MIN_TRAIN = 2 * SEASON_WEEKS


@dataclass(frozen=True)
class Holdout:
    """Backtest settings: train on the first ``train_fraction`` of each series with at least ``min_weeks`` rows."""

    train_fraction: float = 0.75
    min_weeks: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must lie between 0 and 1")
        if self.min_weeks <= FALLBACK_TEST_ROWS:
            raise ValueError(f"min_weeks must exceed {FALLBACK_TEST_ROWS}")

    def train_size(self, min_train_rows: int) -> Column:
        """Return the training set size for a series of ``n_weeks`` rows.

        The size is at least ``min_train_rows``, unless that leaves no test rows, in which case
        ``FALLBACK_TEST_ROWS`` rows are held out.
        """
        n_weeks = col("n_weeks")
        target_size = clip_lower(floor(n_weeks * self.train_fraction), min_train_rows)
        return when(target_size < n_weeks, target_size).otherwise(
            n_weeks - FALLBACK_TEST_ROWS
        )


def select_smoothing_model(train_size: Column) -> Column:
    """Select the most complex smoothing model that a series' history supports: 'naive', 'trend' or 'seasonal'."""
    too_short = col("n_weeks") < SMOOTHING_MIN_ROWS
    return (
        when(too_short, "naive")
        .when(train_size < SEASONAL_MIN_TRAIN, "trend")
        .otherwise("seasonal")
    )


def series_holdout_split(
    weekly: DataFrame, holdout: Holdout = Holdout(), series: Series = PRODUCT_UNITS
) -> DataFrame:
    """Filter to series long enough to backtest, adding row position, both training flags and the model ``route``."""
    ordered_window = series.window()
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = {
        "position": row_number().over(ordered_window).cast("bigint"),
        "n_weeks": count("*").over(full_window),
    }
    smoothing_train_size = holdout.train_size(SMOOTHING_MIN_TRAIN)
    split_cols = {
        "is_train": col("position") <= holdout.train_size(NAIVE_MIN_TRAIN),
        "is_smoothing_train": col("position") <= smoothing_train_size,
        "route": select_smoothing_model(smoothing_train_size),
    }
    return (
        weekly.withColumns(count_cols)
        .filter(col("n_weeks") >= holdout.min_weeks)
        .withColumns(split_cols)
    )


def collect_series_histories(
    weekly: DataFrame, series: Series, min_weeks: int = 1, extra: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series with ``n_weeks`` and a time-ordered ``history`` of (week_start, y_true, *extra)."""
    week_struct = struct("week_start", col(series.target).alias("y_true"), *extra)
    histories = weekly.groupBy(*series.key).agg(
        *(F.max(label).alias(label) for label in series.labels),
        *alias_columns(
            n_weeks=count("*"), history=sort_array(collect_list(week_struct))
        ),
    )
    return histories.filter(col("n_weeks") >= min_weeks)


def training_values(field: str) -> Column:
    """Return the values of ``field`` for the first ``train_size`` weeks of ``history``."""
    return F.slice(f"history.{field}", 1, col("train_size").cast("int"))


def held_out_weeks() -> Column:
    """Return the entries of ``history`` after the first ``train_size`` weeks."""
    return F.slice("history", (col("train_size") + 1).cast("int"), size("history"))


def compute_cutoff_week(df: DataFrame, fraction: float) -> DataFrame:
    """Find the first week at which the cumulative row count reaches ``fraction`` of the total.

    Returns a single row with ``cutoff_week`` and the row counts on each side. Rows are aggregated by
    week first, so the running-total window holds only one row per week.
    """
    ordered_window = Window.orderBy("week_start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy("week_start").count()
    counts = counts.withColumns(
        {
            "through": F.sum("count").over(ordered_window),
            "total": F.sum("count").over(full_window),
        }
    )
    candidate_weeks = counts.filter(col("through") >= floor(col("total") * fraction))
    return candidate_weeks.selectExpr(
        "min(week_start) AS cutoff_week",
        "min(through) AS rows_through",
        "max(total - through) AS rows_after",
    )


def global_time_split(
    df: DataFrame, fraction: float = Holdout.train_fraction
) -> DataFrame:
    """Add ``cutoff_week`` and ``is_train`` using one cutoff for all series, so no week spans train and test."""
    cutoff = compute_cutoff_week(df, fraction).select("cutoff_week").scalar()
    return df.withColumn("cutoff_week", cutoff).withColumn(
        "is_train", col("week_start") <= col("cutoff_week")
    )
