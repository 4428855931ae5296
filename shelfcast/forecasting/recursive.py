"""Recursive multi-step forecasting, where each week's prediction feeds the next week's features.

Each series is a single row holding its recent demand, so a forecast step is a projection over all
series and there is no shuffle between steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    col,
    concat,
    date_add,
    expr,
    get,
    posexplode_outer,
    reverse,
    struct,
    year,
)

from shelfcast.forecasting.boosted import BoostedModel
from shelfcast.forecasting.splits import collect_series_histories
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import iso_week_code
from shelfcast.operators.features import (
    EVENT_FLAGS,
    EXTREME_FEATURES,
    EXTREMES_SPAN,
    LAGS,
    MOMENTUM_LAG,
    ROLLING_SPANS,
    SLOPE_FEATURE,
    SLOPE_MIN_ROWS,
    SLOPE_SPAN,
    calendar_features,
    event_flags,
    growth_rate,
    apply_categorical_codes,
)
from shelfcast.scratch import materialize

# The same week of the previous year is at most this many rows back.
LOOKBACK_ROWS = 53

# The query plan grows with every step, so materialize at this interval to truncate the lineage.
STEPS_PER_PASS = 4

_STEP_FIELDS = (
    "week_start date, lag_1w double, roll_mean_4w double, forecast_qty double"
)


def _next_week_features() -> dict[str, Column]:
    """Build the features for ``week_start`` from prior demand in ``recent`` (latest first) and ``recent_weeks``."""

    def window_sql(span: int) -> str:
        return f"slice(recent, 1, {span})"

    def sum_sql(span: int, term: str) -> str:
        return f"aggregate(transform({window_sql(span)}, (y, age) -> {term}), 0D, (sum, term) -> sum + term)"

    def stat_or_zero(min_rows: int, stat_sql: str) -> Column:
        return expr(f"if(size(recent) >= {min_rows}, {stat_sql}, 0D)")

    features = {f"lag_{lag}w": get("recent", lag - 1) for lag in LAGS}
    for span in ROLLING_SPANS:
        n = f"least(size(recent), {span})"
        # Shift by the latest value to keep both variance sums small, for numerical stability.
        sum_sq_dev = f"{sum_sql(span, 'pow(y - recent[0], 2)')} - pow({sum_sql(span, 'y - recent[0]')}, 2) / {n}"
        features[f"roll_mean_{span}w"] = stat_or_zero(
            span // 2, f"{sum_sql(span, 'y')} / {n}"
        )
        features[f"roll_std_{span}w"] = stat_or_zero(
            span // 2, f"sqrt(({sum_sq_dev}) / ({n} - 1))"
        )
    for name, sql_func in zip(
        EXTREME_FEATURES, ("array_min", "array_max"), strict=True
    ):
        features[name] = stat_or_zero(
            EXTREMES_SPAN // 2, f"{sql_func}({window_sql(EXTREMES_SPAN)})"
        )
    n = f"least(size(recent), {SLOPE_SPAN})"
    cross_product_sum = sum_sql(SLOPE_SPAN, f"y * (({n} - 1) / 2 - age)")
    features[SLOPE_FEATURE] = stat_or_zero(
        SLOPE_MIN_ROWS, f"12 * {cross_product_sum} / (pow({n}, 3) - {n})"
    )
    prior_year_position = array_position(
        "recent_weeks", iso_week_code("week_start") - 100
    ).cast("int")
    return {
        **features,
        **calendar_features("week_start"),
        "year": year("week_start"),
        "yoy_qty": get("recent", prior_year_position - 1),
        "prev_demand_momentum": growth_rate(
            get("recent", 0), get("recent", MOMENTUM_LAG)
        ),
    }


def _build_initial_state(weekly: DataFrame, model: BoostedModel) -> DataFrame:
    enriched = weekly.withColumns(
        {**event_flags(), "week_code": iso_week_code("week_start")}
    )
    histories = collect_series_histories(
        enriched, model.series, extra=[*EVENT_FLAGS, "week_code"]
    )
    state = histories.withColumn(
        "history", F.slice(reverse("history"), 1, LOOKBACK_ROWS)
    ).selectExpr(
        *model.series.columns,
        "history[0].week_start AS week_start",
        "cast(history.y_true AS array<double>) AS recent",
        "history.week_code AS recent_weeks",
        *(f"history[0].{flag} AS prev_{flag}" for flag in EVENT_FLAGS),
        f"cast(array() AS array<struct<{_STEP_FIELDS}>>) AS steps",
    )
    return apply_categorical_codes(state, model.codes)


def recursive_forecast(
    weekly: DataFrame, model: BoostedModel, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` weeks beyond each series' last observed week.

    The output includes the ``lag_1w`` and ``roll_mean_4w`` features used at each step. The last
    observed promotion and disruption flags are carried forward to future weeks.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    state = _build_initial_state(weekly, model)
    features = _next_week_features()
    state_cols = state.columns
    step_result = struct(
        "week_start", "lag_1w", "roll_mean_4w", col("y_pred").alias("forecast_qty")
    )
    state_updates = {
        "recent": array_prepend("recent", col("y_pred")),
        "recent_weeks": array_prepend("recent_weeks", iso_week_code("week_start")),
        "steps": concat("steps", array(step_result)),
    }
    for step in range(horizon):
        if step % STEPS_PER_PASS == 0:
            state = materialize(state)
        next_week = state.withColumn(
            "week_start", date_add("week_start", 7)
        ).withColumns(features)
        state = model.predict(next_week).withColumns(state_updates).select(state_cols)
    # A non-outer explode makes Spark infer a filter on the array and inline every step's expressions into it.
    steps = state.select(
        *model.series.key, posexplode_outer("steps").alias("offset", "step")
    )
    return steps.select(
        *model.series.key, *alias_columns(step_ahead=col("offset") + 1), "step.*"
    )
