import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfcast.functions import dates
from shelfcast.functions.numeric import (
    decimal_mean,
    finite_or_null,
    money_sum,
    percent,
    round_half_up,
)
from tests.builders import INF, NAN, collect_column, make_df


def evaluate(spark, expression, values, data_type="double"):
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return collect_column(df.withColumn("result", expression), "result", "n")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-(10**12), 10**12), min_size=20), st.integers(0, 4))
def test_rounding_matches_decimal_arithmetic(spark, unscaled_values, scale):
    values = [
        (Decimal(unscaled) + Decimal(digit) / 10).scaleb(-scale)
        for unscaled in unscaled_values
        for digit in (0, 4, 5, 6)
    ]
    expected = [
        float(value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP))
        for value in values
    ]
    assert (
        evaluate(spark, round_half_up(col("x"), scale), map(float, values)) == expected
    )


def test_rounding_edge_cases(spark):
    values = [1.005, -1.005, 1.00499999999, -0.001, 12345678901234.56, 2.0**200, None]
    rounded = evaluate(spark, round_half_up(col("x"), 2), values)
    assert rounded == [1.01, -1.01, 1.0, 0.0, 12345678901234.56, 2.0**200, None]
    assert math.copysign(1, rounded[3]) == 1


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, percent(lit(1.0), "x"), [0.0, 16.0, -16.0]) == [
        None,
        6.3,
        -6.3,
    ]


def test_finite_or_null_replaces_nan_and_infinities(spark):
    assert evaluate(spark, finite_or_null("x"), [NAN, INF, -INF, None, -2.0]) == [
        None,
        None,
        None,
        None,
        -2.0,
    ]


def test_aggregates_do_not_accumulate_floating_point_error(spark):
    df = spark.range(2_000_000).selectExpr(
        "0.07D AS amount", "if(id % 2 = 0, 0.1D, 0.0125D) AS rate"
    )
    assert tuple(
        df.agg(money_sum("amount"), round_half_up(decimal_mean("rate"), 4)).first()
    ) == (140000.0, 0.0563)


def test_week_arithmetic_matches_the_standard_library(spark):
    days = [date(2019, 12, 20) + timedelta(days=n) for n in range(2300)]
    mondays = [day - timedelta(days=day.weekday()) for day in days]
    assert evaluate(spark, dates.week_start("x"), days, "date") == mondays
    assert evaluate(spark, dates.monday_of_year("x"), mondays, "date") == [
        int(day.strftime("%W")) for day in mondays
    ]
    assert evaluate(spark, dates.iso_week_code("x"), days, "date") == [
        int(day.strftime("%G%V")) for day in days
    ]
