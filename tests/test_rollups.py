from datetime import date

import pytest

from shelfcast.operators import cleaning, rollups
from shelfcast.queries.plain_sql import render_sql
from tests.builders import monday, make_raw_orders, collect_sorted_tuples, weekly_demand


def make_fact_and_products(spark, *overrides):
    raw_df = make_raw_orders(spark, *overrides)
    return cleaning.fact_order_lines(raw_df), cleaning.dim_products(raw_df)


def test_year_is_derived_from_week_start(spark):
    order_dates = [
        date(2022, 1, 2),
        date(2022, 1, 3),
        date(1996, 1, 1),
        date(1997, 1, 1),
    ]
    weekly_df = rollups.weekly_demand(
        *make_fact_and_products(spark, *({"order_date": day} for day in order_dates))
    )
    assert collect_sorted_tuples(weekly_df, "week_start", "year", "week_num") == [
        (date(1996, 1, 1), 1996, 1),
        (date(1996, 12, 30), 1996, 53),
        (date(2021, 12, 27), 2021, 52),
        (date(2022, 1, 3), 2022, 1),
    ]


def test_weekly_measures(spark):
    lines = [
        {"late_delivery_risk": 1},
        {"order_item_discount_rate": 0.0, "order_item_quantity": 10},
        {"order_id": 2},
    ]
    measures = [
        "total_quantity",
        "total_revenue",
        "total_profit",
        "avg_discount_rate",
        "order_count",
    ]
    weekly_df = rollups.weekly_demand(*make_fact_and_products(spark, *lines))
    assert collect_sorted_tuples(weekly_df, *measures, "late_delivery_pct") == [
        (14, 1360.0, 520.0, 0.0667, 2, 33.33)
    ]


def test_reconciliation_reports_sales_of_unnamed_products(spark):
    unnamed = {"product_id": "ghost", "product_name": None}
    cancelled = {"product_id": "idle", "order_status": "Cancelled"}
    fact_df, products_df = make_fact_and_products(
        spark, {}, {"order_date": date(2021, 2, 1)}, unnamed, cancelled
    )
    weekly_df = rollups.weekly_demand(fact_df, products_df)
    monthly_df = rollups.monthly_sku(fact_df, products_df)
    assert collect_sorted_tuples(
        rollups.reconcile_sales_totals(
            fact_df, products_df, weekly_df, monthly_df.filter("month = 1")
        )
    ) == [
        ("ghost", False, 1, 2, 0, 0, 180.0, 0.0, 0.0),
        ("lamp", True, 2, 4, 4, 2, 360.0, 360.0, 180.0),
    ]


def test_missing_weeks_are_filled_only_within_series_date_range(spark):
    filled_df = rollups.fill_missing_weeks(
        weekly_demand(spark, hose=[None, 3, None, None, 4], rake=[7])
    )
    assert collect_sorted_tuples(
        filled_df, "product_id", "week_start", "total_quantity", "is_filled"
    ) == [
        ("hose", monday(1), 3, False),
        ("hose", monday(2), 0, True),
        ("hose", monday(3), 0, True),
        ("hose", monday(4), 4, False),
        ("rake", monday(0), 7, False),
    ]


def test_top_products_break_ties_by_id(spark):
    top_df = rollups.top_volume_series(
        weekly_demand(spark, rake=[5], hose=[2, 3], spade=[9]), 2
    )
    ranked_rows = collect_sorted_tuples(
        top_df, "product_rank", "product_id", "total_quantity"
    )
    assert ranked_rows == [(1, "spade", 9), (2, "hose", 2), (2, "hose", 3)]
