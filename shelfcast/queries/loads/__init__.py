"""Warehouse loads: the initial load, incremental loads, and recovery from an interrupted load."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from shelfcast import schemas
from shelfcast.operators import cleaning
from shelfcast.plans.warehouse import Warehouse, build_warehouse
from shelfcast.queries import feeds, orders
from shelfcast.scratch import materialize, resolve_output_dir, create_scratch_dir
from shelfcast.sources.foreign_orders import ExportFormat, read_external_orders
from shelfcast.sources.inputs import input_path, read_input

__all__ = [
    "warehouse_build",
    "append_new_keys",
]


def _get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, f"{resolve_output_dir(spark, output_dir)}/warehouse")


def iter_incremental_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_number, batch)`` for each incremental extract, in ascending order."""
    incremental_orders = read_input(spark, data_dir, "later_orders")
    for (batch_number,) in sorted(
        incremental_orders.select("batch_no").distinct().collect()
    ):
        yield batch_number, incremental_orders.filter(col("batch_no") == batch_number)


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order extract into a warehouse, export its tables as CSV, and return the row counts."""
    output_root = resolve_output_dir(spark, output_dir)
    extract_path = input_path(data_dir, "raw_orders")
    return build_warehouse(
        spark, extract_path, f"{output_root}/warehouse", f"{output_root}/tables"
    ).row_counts()


def append_new_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incremental batch's new order lines to the fact table and return them with their ``batch_no``."""
    warehouse = _get_warehouse(spark, output_dir)
    warehouse.append_lines(orders.fact_order_lines(spark, data_dir), load_no=0)
    batch_numbers = []
    for batch_number, batch in iter_incremental_batches(spark, data_dir):
        batch_numbers.append(batch_number)
        warehouse.append_lines(
            cleaning.fact_order_lines(batch), load_no=len(batch_numbers)
        )
    batch_no_col = get(lit(batch_numbers).cast("array<int>"), col("load_no") - 1)
    return (
        warehouse.fact.read()
        .filter("load_no > 0")
        .select(*schemas.FACT.names, batch_no_col.alias("batch_no"))
    )
