import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import schemas
from shelfcast.operators import accuracy, cleaning, rollups
from shelfcast.sources import folders
from shelfcast.streaming import deliveries, versions
from shelfcast.streaming.forecasts import ForecastAccuracy
from shelfcast.streaming.orders import (
    CategorySlidingWindows,
    DisruptionAlerts,
    FactIngest,
    WeeklyDemand,
)
from tests.builders import (
    monday,
    make_raw_orders,
    make_df,
    collect_sorted_tuples,
    weekly_demand,
)
from tests.comparing import assert_tables_equal


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_orders(
        spark,
        {
            "order_item_id": 1,
            "order_status": "Cancelled",
            "product_name": "First name",
            "category": "Sports",
        },
        {"order_item_id": 1, "order_item_quantity": 3},
        {"order_item_id": 2, "product_id": "ghost", "order_item_quantity": 0},
        {"order_item_id": 1, "order_date": monday(60), "late_delivery_risk": 1},
        {"order_item_id": 3, "order_date": monday(1), "late_delivery_risk": 1},
        {"order_item_id": 4},
        {"order_item_id": 1, "order_date": monday(120), "late_delivery_risk": 1},
        {
            "order_item_id": 5,
            "order_date": monday(30),
            "product_id": "ghost",
            "product_name": None,
        },
        {"order_item_id": 6, "order_id": 2},
    )


def run_batch(job, batch_df):
    batch_df.write.parquet(f"{job.root}/inbox", mode="append")
    deliveries.start(job, f"{job.root}/inbox").awaitTermination()


def run_batches_with_retry(job, first_df, second_df, third_df):
    """Run three micro-batches, failing the second after all its writes but before its commit so Spark retries it."""
    run_batch(job, first_df)
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("lost the cluster")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        run_batch(job, second_df)
    job.apply = original_apply
    run_batch(job, third_df.union(second_df))


def run_batches_in_reverse(job, raw_df):
    """Run micro-batches in reverse ingest order so stored order lines and product names are superseded twice."""
    run_batches_with_retry(
        job,
        *(
            raw_df.filter(raw_df.ingest_seq.between(min_seq, min_seq + 2))
            for min_seq in (7, 4, 1)
        ),
    )
    return job.result()


def test_streaming_fact_table_matches_batch(spark, raw, tmp_path):
    assert_tables_equal(
        run_batches_in_reverse(FactIngest(spark, str(tmp_path)), raw),
        cleaning.fact_order_lines(raw),
    )


def test_streaming_weekly_demand_matches_batch(spark, raw, tmp_path):
    expected_df = rollups.weekly_demand(
        cleaning.fact_order_lines(raw), cleaning.dim_products(raw)
    )
    assert_tables_equal(
        run_batches_in_reverse(WeeklyDemand(spark, str(tmp_path)), raw), expected_df
    )


def test_each_order_line_is_counted_in_twelve_sliding_windows(spark, raw, tmp_path):
    windows_df = run_batches_in_reverse(
        CategorySlidingWindows(spark, str(tmp_path), cleaning.dim_products(raw)), raw
    )
    lines = [
        ("Sports", 0, 3),
        ("Sports", 0, 2),
        ("Sports", 0, 2),
        ("Sports", 1, 2),
        ("Furniture", 30, 2),
    ]
    expected_rows = [
        (
            category,
            monday(start),
            monday(start) + timedelta(days=84),
            len(units),
            sum(units),
            90.0 * sum(units),
        )
        for category in ("Furniture", "Sports")
        for start in range(-20, 140)
        if (
            units := [
                qty
                for line_category, week, qty in lines
                if line_category == category and start <= week < start + 12
            ]
        )
    ]
    assert collect_sorted_tuples(windows_df) == expected_rows


def test_alerts_for_superseded_order_lines_are_retracted(spark, raw, tmp_path):
    alerts_df = run_batches_in_reverse(DisruptionAlerts(spark, str(tmp_path)), raw)
    assert collect_sorted_tuples(alerts_df) == [
        (monday(1), "North", "Standard Class", 1, 100.0)
    ]


def test_alert_is_retracted_when_late_rate_drops_to_25_percent(spark, tmp_path):
    job = DisruptionAlerts(spark, str(tmp_path))
    orders_df = make_raw_orders(spark, {"late_delivery_risk": 1}, {}, {}, {})
    run_batch(job, orders_df.limit(0))
    assert job.result().isEmpty()
    run_batch(job, orders_df.filter("ingest_seq < 4"))
    assert collect_sorted_tuples(job.result(), "shipments", "late_delivery_pct") == [
        (3, 33.33)
    ]
    run_batch(job, orders_df.filter("ingest_seq = 4"))
    assert job.result().isEmpty()


def test_forecast_accuracy_handles_out_of_order_revisions(spark, tmp_path):
    submissions = [
        (1, 0, 1e15, 2),
        (2, 60, 8.0, 5),
        (3, 0, 9.0, 3),
        (4, 60, 1.0, 4),
        (5, 0, 7.0, 3),
        (6, 1, None, 9),
    ]
    rows = [
        (forecast_id, "A", "hose", "North", monday(week), units, datetime(2020, 1, day))
        for forecast_id, week, units, day in submissions
    ]
    forecasts_df = make_df(spark, schemas.SUBMITTED_FORECASTS, rows)
    weekly_df = weekly_demand(spark, hose=[10] * 70)
    job = ForecastAccuracy(spark, str(tmp_path), weekly_df)
    run_batches_with_retry(
        job,
        *(
            forecasts_df.filter(forecasts_df.forecast_id.between(min_id, min_id + 1))
            for min_id in (1, 3, 5)
        ),
    )
    assert collect_sorted_tuples(job.result(), "week_start", "bias") == [
        (monday(0), 3.0),
        (monday(60), 2.0),
    ]
    assert_tables_equal(
        job.result(),
        accuracy.weekly_accuracy(accuracy.forecast_errors(forecasts_df, weekly_df)),
    )


def test_versioned_table_compacts_batches_despite_failures(
    spark, tmp_path, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise OSError("lost the cluster")

    monkeypatch.setattr(versions, "FOLD", 3)
    rng, schema, expected_state = (
        random.Random(0),
        schemas.build_schema(id=schemas.BIGINT, sent=schemas.BIGINT),
        {},
    )
    table = versions.VersionedTable(
        spark, str(tmp_path), schema, ["id"], ["sent"], rising="id"
    )
    for batch_id in range(22):
        rows = [
            (rng.randrange(2 * batch_id + 3), rng.randrange(10**9)) for _ in range(6)
        ]
        if batch_id in (9, 12, 13):
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(folders, "touch", simulate_cluster_failure)
                table.record(make_df(spark, schema, rows), batch_id)
        for _ in range(2):
            table.record(make_df(spark, schema, rows), batch_id)
        previous_rows = set(expected_state.items())
        expected_state = dict(sorted([*previous_rows, *rows], reverse=True))
        assert collect_sorted_tuples(table.current()) == sorted(expected_state.items())
        expected_changes = [
            (*row, 1 if row in expected_state.items() else -1)
            for row in previous_rows ^ set(expected_state.items())
        ]
        assert collect_sorted_tuples(table.changes(batch_id)) == sorted(
            expected_changes
        )
    assert len(list(tmp_path.iterdir())) == 7


def test_weekly_demand_replay_with_compaction_matches_batch_and_removes_staged_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD", 2)
    unnamed = {"product_id": "ghost", "product_name": None}
    raw_df = make_raw_orders(
        spark,
        unnamed,
        {},
        {**unnamed, "order_date": monday(70)},
        {},
        {"product_id": "ghost"},
    )
    job = WeeklyDemand(spark, str(tmp_path))
    deliveries.replay(job, raw_df, "ingest_seq", deliveries=5)
    assert_tables_equal(
        job.result(),
        rollups.weekly_demand(
            cleaning.fact_order_lines(raw_df), cleaning.dim_products(raw_df)
        ),
    )
    assert not [*tmp_path.glob("replayed/*"), *tmp_path.glob("_waiting*")]


def test_replay_handles_empty_table(spark, tmp_path):
    job = DisruptionAlerts(spark, str(tmp_path))
    deliveries.replay(job, make_raw_orders(spark), "ingest_seq")
    assert job.result().isEmpty()
