import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, median

import pytest

from shelfcast import schemas
from shelfcast.operators import accuracy, comparison
from shelfcast.operators.comparison import FILED_MODELS
from tests.builders import (
    NAN,
    collect_column,
    monday,
    make_df,
    collect_sorted_tuples,
    weekly_demand,
)


def make_scored_forecasts(spark, rows):
    dated_rows = [(model, monday(week), *values) for model, week, *values in rows]
    df = make_df(
        spark, "model string, week_start date, y_true bigint, y_pred double", dated_rows
    )
    return df.selectExpr(
        "*", "'hose' AS product_id", "'North' AS region", "'Garden' AS category"
    )


def make_model_summary(spark, **mapes):
    rows = [(model, mape, 1.0) for model, values in mapes.items() for mape in values]
    return comparison.model_summary(
        make_df(spark, "model string, mape double, rmse double", rows), FILED_MODELS
    )


def test_metrics_match_hand_computed_values(spark):
    scored_df = make_scored_forecasts(
        spark, [("A", 0, 0, 5.0), ("A", 1, 10, 8.0), ("A", 2, 20, 25.0)]
    )
    for metrics in (
        accuracy.series_accuracy(scored_df),
        accuracy.pooled_metrics(scored_df),
    ):
        assert collect_sorted_tuples(metrics, "mape", "rmse", "residual_std")[
            0
        ] == pytest.approx((22.5, 4.2426, 3.2998), abs=1e-4)
    (residual_stats,) = collect_sorted_tuples(
        accuracy.series_residual_stats(scored_df), "residual_std", "mae"
    )
    assert residual_stats == pytest.approx((4.0415, 4), abs=1e-4)


def test_errors_use_latest_valid_forecast_version(spark):
    early = datetime(2020, 12, 1)
    late = datetime(2020, 12, 2)
    submissions = [
        (1, 0, 1.0, late),
        (2, 0, 2.0, early),
        (3, 1, 3.0, early),
        (4, 1, -4.0, early),
        (5, 2, 5.0, early),
        (6, 2, NAN, late),
        (7, 3, 7.0, late),
    ]
    rows = [
        (submission_id, "A", "hose", "North", monday(week), *rest)
        for submission_id, week, *rest in submissions * 2
    ]
    errors = accuracy.forecast_errors(
        make_df(spark, schemas.SUBMITTED_FORECASTS, rows),
        weekly_demand(spark, hose=[10] * 3),
    )
    weekly_errors = collect_sorted_tuples(errors, "week_start", "y_pred", "residual")
    assert weekly_errors == [(monday(0), 1, 9), (monday(1), 0, 10), (monday(2), 5, 5)]


def test_comparison_uses_only_shared_weeks_and_prefers_baseline_on_tie(spark):
    scored_df = make_scored_forecasts(
        spark,
        [("A", 0, 10, 8.0), ("B", 0, 10, 12.0), ("A", 1, 10, 90.0), ("C", 1, 10, 10.0)],
    )
    assert collect_sorted_tuples(
        accuracy.shared_week_comparison(scored_df, "A", "B")
    ) == [("hose", "North", 1, 20.0, 20.0, 2.0, 2.0, "A")]


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(5)
    errors = {
        "many": sorted(rng.expovariate(0.05) for _ in range(40_000)),
        "one": [3.0],
        "equal": [2.0] * 9,
    }
    scored_df = make_scored_forecasts(
        spark,
        [
            (model, 0, 100, 100 + error)
            for model, values in errors.items()
            for error in values
        ],
    )
    for row in accuracy.approx_error_quantiles(scored_df.repartition(7)).collect():
        values = errors[row.model]
        assert row.n == len(values)
        for name, quantile in accuracy.ERROR_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.002) * row.n))
            max_rank = math.ceil((quantile + 0.002) * row.n)
            assert (
                values[min_rank - 1] - 1e-9 <= row[name] <= values[max_rank - 1] + 1e-9
            )


def test_binned_medians_are_exact(spark):
    rng = random.Random(2)
    groups = [
        [
            Decimal(rng.randrange(rng.choice([20, 5000]))) / 100
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(600)
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ] + [(0, None)]
    expected = [
        (
            key,
            len(values),
            *(
                float(agg(values).quantize(Decimal("0.1"), ROUND_HALF_UP))
                for agg in (mean, median)
            ),
        )
        for key, values in enumerate(groups)
    ]
    assert (
        collect_sorted_tuples(
            comparison.rounded_mean_and_median(
                make_df(spark, "k int, value double", rows), ["k"], 1
            )
        )
        == expected
    )


def test_improvement_uses_rounded_means_and_is_null_without_benchmark(spark):
    summary_df = make_model_summary(
        spark, Other=[0.46], Planner=[0.14], Naive=[0.2, 0.32]
    )
    assert collect_column(summary_df, "model") == ["Naive", "Planner", "Other"]
    assert collect_column(summary_df, "vs_naive_improvement_pct") == [0.0, 66.7, -66.7]
    assert collect_column(summary_df, "vs_baseline_improvement_pct") == [None] * 3


def test_best_model_breaks_ties_by_display_order(spark):
    summary_df = make_model_summary(
        spark,
        Alpha=[0.0],
        Planner=[0.01],
        Incumbent=[0.04],
        Naive=[9.0],
        Unscored=[None],
    )
    assert collect_sorted_tuples(comparison.best_model(summary_df, FILED_MODELS)) == [
        ("Incumbent", 0.0, 1, 100.0, None)
    ]
    assert comparison.best_model(make_model_summary(spark), FILED_MODELS).isEmpty()
