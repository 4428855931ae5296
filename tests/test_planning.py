import pytest

from shelfcast import cli, schemas
from shelfcast.operators.features import build_feature_matrix
from shelfcast.plans.planning import PlanOptions
from shelfcast.queries import dashboard, orders, planning
from shelfcast.queries.plain_sql import render_sql
from shelfcast.sources.flat_files import read_csv
from tests.builders import collect_sorted_tuples
from tests.comparing import assert_tables_equal, read_csv_records


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("plan")


@pytest.fixture(scope="module")
def savings(spark, tiny_data, output):
    """Return the savings row from an initial run with skip_warehouse set but no saved weekly demand to reuse."""
    options = PlanOptions(skip_warehouse=True, chart_tables=True, top_products=3)
    (row,) = planning.end_to_end_savings(
        spark, tiny_data, str(output), options
    ).collect()
    return row


def get_series_keys(records):
    return {(record["product_id"], record["region"]) for record in records}


def test_feature_and_forecast_commands_read_saved_weekly_demand(
    spark, tiny_data, savings, output, tmp_path
):
    weekly_path = f"{output}/tables/weekly_demand"
    cli.main(["features", weekly_path, f"{tmp_path}/features"])
    expected_df = build_feature_matrix(orders.weekly_demand(spark, tiny_data))
    assert_tables_equal(
        read_csv(spark, f"{tmp_path}/features", expected_df.schema), expected_df
    )
    cli.main(
        [
            "forecast",
            weekly_path,
            f"{tmp_path}/ahead",
            "--horizon",
            "2",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    assert (
        len(read_csv_records(tmp_path / "ahead"))
        == 2 * expected_df.select(schemas.SERIES_KEY).distinct().count()
    )
