"""Tests for business reports and dashboard views, using small inputs with hand-calculated expected results."""

import pytest

from shelfcast.operators import accuracy, cleaning, comparison, rollups
from shelfcast.scratch import materialize, materialize_all
from tests.builders import (
    monday,
    make_raw_orders,
    make_df,
    collect_sorted_tuples,
    weekly_demand,
)

BALL_PRODUCT = {
    "product_id": "ball",
    "product_name": "B" * 40,
    "category": "Sports",
    "unit_price": 10.0,
    "unit_cost": 8.0,
}
METRICS_SCHEMA = "model string, category string, mape double, rmse double"


def collect_tuples(df):
    return list(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def sales(spark):
    """Return the fact and product tables. Unit revenue/profit after discount is 90/30 for a lamp and 9/1 for a ball."""
    raw_df = make_raw_orders(
        spark,
        {"order_item_quantity": 2},
        {
            "order_item_quantity": 6,
            "order_date": monday(52),
            "late_delivery_risk": 1,
            "days_for_shipping_real": 9,
        },
        {
            "order_item_quantity": 1,
            "region": "South",
            "customer_segment": "Household",
            "shipping_mode": "Same Day",
        },
        {**BALL_PRODUCT, "order_item_quantity": 10},
    )
    return materialize_all(
        cleaning.fact_order_lines(raw_df), cleaning.dim_products(raw_df)
    )


@pytest.fixture(scope="module")
def weekly(sales):
    return materialize(rollups.weekly_demand(*sales))


@pytest.fixture(scope="module")
def metrics(spark):
    rows = [
        ("Incumbent", "Sports", 40.0, 4.0),
        ("Incumbent", "Sports", 20.0, 2.0),
        ("Incumbent", "Garden", None, 9.0),
    ]
    return make_df(
        spark,
        METRICS_SCHEMA,
        [*rows, ("Other", "Sports", 15.0, 1.0), ("Naive", "Garden", 60.0, 6.0)],
    )


def test_metrics_are_unioned_and_aggregated_by_category(spark, metrics):
    fitted_df = make_df(spark, "mape double, model string", [(5.0, "Own")])
    combined_df = accuracy.union_results(
        {"filed": metrics.filter("model = 'Naive'"), "fitted": fitted_df}
    )
    assert collect_sorted_tuples(combined_df) == [
        ("filed", "Naive", "Garden", 60.0, 6.0),
        ("fitted", "Own", None, 5.0, None),
    ]
    assert collect_sorted_tuples(comparison.accuracy_by_category(metrics)) == [
        ("Incumbent", "Garden", None, 0),
        ("Incumbent", "Sports", 30.0, 2),
        ("Naive", "Garden", 60.0, 1),
        ("Other", "Sports", 15.0, 1),
    ]
