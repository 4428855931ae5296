import pytest

from shelfcast.forecasting import naive, splits
from shelfcast.forecasting.splits import Holdout
from tests.builders import (
    collect_column,
    monday,
    make_df,
    collect_sorted_tuples,
    weekly_demand,
)


def test_training_sizes_and_routes_by_series_length(spark):
    weekly_df = weekly_demand(
        spark,
        **{
            f"p{n_weeks}": [5] * n_weeks
            for n_weeks in (19, 20, 56, 57, 59, 60, 138, 139)
        },
    )
    split_df = splits.series_holdout_split(weekly_df).selectExpr(
        "n_weeks",
        "route",
        "int(is_train) AS naive",
        "int(is_smoothing_train) AS smoothing",
    )
    assert collect_sorted_tuples(
        split_df.groupBy("n_weeks", "route").sum("naive", "smoothing")
    ) == [
        (20, "naive", 15, 16),
        (56, "naive", 42, 52),
        (57, "naive", 42, 56),
        (59, "naive", 44, 56),
        (60, "trend", 45, 56),
        (138, "trend", 103, 103),
        (139, "seasonal", 104, 104),
    ]


@pytest.mark.parametrize("arguments", [(0.0, 20), (1.0, 20), (0.75, 4)])
def test_holdout_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Holdout(*arguments)


@pytest.mark.parametrize(
    ("weeks", "cutoff"),
    [([0, 1, 2, 3], 2), ([0, 1, 1, 1, 1, 1, 1, 2], 1), ([5], 5), ([0, 1], 0)],
)
def test_global_time_split_respects_week_boundaries(spark, weeks, cutoff):
    split_df = splits.global_time_split(
        make_df(spark, "week_start date", [(monday(week),) for week in weeks])
    )
    assert collect_sorted_tuples(split_df) == [
        (monday(week), monday(cutoff), week <= cutoff) for week in weeks
    ]


def test_naive_forecasts_use_row_offsets_not_calendar_weeks(spark):
    weekly_df = weekly_demand(
        spark, hose=[1, 2, 3, None, 4, 5, 6, None, None, 7, 8], rake=[9]
    )
    assert collect_column(naive.naive_one_step(weekly_df), "y_pred", "y_true") == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        None,
    ]
    holdout_df = naive.naive_holdout(weekly_df, Holdout(min_weeks=5))
    assert collect_sorted_tuples(
        holdout_df, "step", "train_size", "y_true", "y_pred"
    ) == [(1, 6, 7, 6.0), (2, 6, 8, 6.0)]
