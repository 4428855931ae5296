"""Incrementally loaded order warehouse: a staging table, two dimensions, a fact table and two aggregates.

A load has two phases. ``store_lines`` appends the extract's rows with new keys, tagged with the load
number. ``refresh_aggregates`` recomputes the weeks and months affected by those rows, then marks
the load complete. Both phases are idempotent, so an interrupted load can simply be rerun.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from shelfcast import schemas
from shelfcast.functions.columns import alias_columns
from shelfcast.operators import cleaning, rollups
from shelfcast.operators.restatement import (
    SALES_DAY,
    Restatement,
    affected_days,
    unlisted_days,
    weekly_changes,
)
from shelfcast.schemas import (
    INT,
    MONTHLY_KEY,
    SERIES_KEY,
    STRING,
    WEEKLY_KEY,
    build_schema,
)
from shelfcast.scratch import scratch_scope
from shelfcast.session import run_concurrently, use_small_partitions
from shelfcast.sources import folders
from shelfcast.sources.extract import Extract
from shelfcast.sources.flat_files import write_csv_tables
from shelfcast.sources.inputs import read_extract
from shelfcast.sources.stored_table import (
    COMPRESSION,
    DEFAULT_GRAIN,
    EventTable,
    GrowingTable,
    PeriodTable,
    read_if_written,
)

STAGING_TABLE = "raw_orders"
TABLE_NAMES = (
    STAGING_TABLE,
    "fact_order_lines",
    "dim_products",
    "dim_geography",
    "agg_weekly_demand",
    "agg_monthly_sku",
)
MALFORMED_TABLE = "malformed_lines"

WEEKLY_EXPORT = "weekly_demand"
PRODUCTS_EXPORT = "dim_products"

# Product descriptions are deduplicated within each task before the shuffle, so larger tasks shuffle far less.
_DIMENSION_TASK_BYTES = 128 * 2**20


def get_weekly_table(spark: SparkSession, path: str, grain: str) -> PeriodTable:
    """Return the weekly demand table at ``path``."""
    return PeriodTable(
        spark, path, schemas.WEEKLY, WEEKLY_KEY, "week_start", SERIES_KEY, grain=grain
    )


def get_unmatched_days_table(spark: SparkSession, root: str) -> GrowingTable:
    """Return the ``unlisted_days`` table, which avoids a full fact table scan for each new product."""
    schema = build_schema(*(schemas.FACT[name] for name in SALES_DAY))
    return GrowingTable(spark, f"{root}/unlisted_days", schema, SALES_DAY)


class Warehouse:
    """Tables under one root directory. New tables are partitioned by ``grain``; use "week" for the largest datasets."""

    def __init__(
        self, spark: SparkSession, root: str, grain: str = DEFAULT_GRAIN
    ) -> None:
        self.spark = spark
        self.root = root
        self.grain = grain
        _, fact, products, geography, weekly, monthly = (
            f"{root}/{name}" for name in TABLE_NAMES
        )
        fact_schema = build_schema(*schemas.FACT, load_no=INT)
        malformed_schema = build_schema(file_name=STRING, line_text=STRING)
        self.fact = EventTable(
            spark,
            fact,
            fact_schema,
            ["order_item_id"],
            "order_date",
            ["product_id"],
            grain=grain,
        )
        self.products = GrowingTable(
            spark,
            products,
            build_schema(*schemas.PRODUCTS, load_no=INT),
            ["product_id"],
        )
        self.geography = GrowingTable(spark, geography, schemas.GEOGRAPHY, ["market"])
        self.weekly = get_weekly_table(spark, weekly, grain)
        month_start = "make_date(year, month, 1)"
        self.monthly = PeriodTable(
            spark,
            monthly,
            schemas.MONTHLY,
            MONTHLY_KEY,
            month_start,
            SERIES_KEY,
            grain=grain,
        )
        self.malformed = GrowingTable(
            spark, f"{root}/{MALFORMED_TABLE}", malformed_schema, malformed_schema.names
        )
        self._unlisted = get_unmatched_days_table(spark, root)

    def load(self, extract: Extract) -> None:
        """Load an extract. Rows whose key already exists are ignored, so loading is idempotent."""
        self.store_lines(extract)
        self.refresh_aggregates()

    def store_lines(self, extract: Extract) -> None:
        """Overwrite the staging table and append new products, markets, order lines and malformed records."""
        lines = extract.lines
        arrival = extract.arrival
        load_no = self._open_load()
        input_bytes = folders.get_input_bytes(lines)
        coalesced = lines.coalesce(
            max(
                self.spark.sparkContext.defaultParallelism,
                input_bytes // _DIMENSION_TASK_BYTES,
            )
        )
        write_jobs = [
            lambda: self.append_lines(
                cleaning.fact_lines_low_shuffle(lines, arrival), load_no
            ),
            lambda: self.append_products(
                cleaning.dim_products(coalesced, arrival), load_no
            ),
            lambda: self.geography.append_new_keys(
                cleaning.dim_geography(lines, arrival)
            ),
        ]
        staging_path = f"{self.root}/{STAGING_TABLE}"
        if not folders.reads_from_path(lines, staging_path):
            staging_path = folders.require_safe_overwrite(self.spark, staging_path)
            write_jobs.append(
                lambda: lines.write.parquet(
                    staging_path, mode="overwrite", compression=COMPRESSION
                )
            )
        if extract.malformed is not None:
            write_jobs.append(lambda: self.malformed.append_new_keys(extract.malformed))
        with scratch_scope(self.spark), use_small_partitions(self.spark, input_bytes):
            run_concurrently(self.spark, *write_jobs)

    def append_lines(self, lines: DataFrame, load_no: int) -> None:
        """Append cleaned order lines whose ID is not already in the fact table."""
        self.fact.append_new_keys(lines.withColumn("load_no", lit(load_no)))

    def append_products(self, products: DataFrame, load_no: int) -> None:
        """Append products that are not already in the product dimension."""
        self.products.append_new_keys(products.withColumn("load_no", lit(load_no)))

    def refresh_aggregates(self, rebuild: bool = False) -> None:
        """Refresh the weekly and monthly aggregates from the fact table and mark the load complete.

        ``rebuild`` forces a full refresh, partitioned by this warehouse's ``grain``.
        """
        load_no = self._open_load()
        # An interrupted refresh may have replaced only some partitions, so a full refresh is required.
        interrupted = folders.exists(self.spark, self._marker(load_no, "refreshing"))
        folders.touch(self.spark, self._marker(load_no, "refreshing"))
        tables_exist = all(
            table.exists() for table in (self.weekly, self.monthly, self._unlisted)
        )
        fact = self.fact.read()
        with scratch_scope(self.spark), use_small_partitions(
            self.spark, folders.get_input_bytes(fact)
        ):
            if tables_exist and not (interrupted or rebuild):
                pending = self.pending()
                run_concurrently(
                    self.spark,
                    lambda: self.weekly.replace_keys(*pending.weeks()),
                    lambda: self.monthly.replace_keys(*pending.months()),
                    lambda: self._unlisted.append_new_keys(
                        unlisted_days(pending.days, pending.products)
                    ),
                )
            else:
                products = self.products.read()
                grain = self.grain if rebuild else self.fact.stored_grain()
                weekly_rollup = partial(rollups.weekly_demand, products=products)
                monthly_rollup = partial(rollups.monthly_sku, products=products)
                run_concurrently(
                    self.spark,
                    lambda: self.weekly.overwrite(
                        rollups.rollup_with_single_shuffle(weekly_rollup, fact), grain
                    ),
                    lambda: self.monthly.overwrite(
                        rollups.rollup_with_single_shuffle(monthly_rollup, fact), grain
                    ),
                    lambda: self._unlisted.append_new_keys(
                        unlisted_days(fact, products)
                    ),
                )
        folders.touch(self.spark, self._marker(load_no, "done"))

    def pending(self) -> Restatement:
        """Return the restatement for rows in the current load that the aggregates don't reflect yet."""
        products = self.products.read()
        is_new = col("load_no") == self._open_load()
        days = affected_days(
            self.fact.read().filter(is_new),
            products.filter(is_new),
            self._unlisted.read(),
        )
        return Restatement(days, self.fact.read_during, products)

    def pending_weekly_changes(self) -> DataFrame:
        """Return the weekly demand rows the next refresh will insert or update, with old and new values."""
        affected_keys, recomputed = self.pending().weeks()
        return weekly_changes(
            self.weekly.read().join(affected_keys, WEEKLY_KEY, "left_semi"), recomputed
        )

    def export(self, output_dir: str) -> None:
        """Write the five cleaned tables as CSV with headers. Aggregates are sorted by period, product and region."""
        exports = {
            WEEKLY_EXPORT: self.weekly.read().orderBy(WEEKLY_KEY),
            "monthly_sku": self.monthly.read().orderBy(MONTHLY_KEY),
            "fact_lines": self.fact.read().select(schemas.FACT.names),
            PRODUCTS_EXPORT: self.products.read().select(schemas.PRODUCTS.names),
            "dim_geography": self.geography.read(),
        }
        with use_small_partitions(
            self.spark, folders.get_input_bytes(exports[WEEKLY_EXPORT])
        ):
            write_csv_tables(exports, output_dir)

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for the six tables. The count is null for a missing table."""
        counts = []
        for name in TABLE_NAMES:
            path = f"{self.root}/{name}"
            row_count = when(lit(folders.exists(self.spark, path)), count("*"))
            df = read_if_written(self.spark, path, build_schema())
            counts.append(
                df.agg(*alias_columns(table_name=lit(name), row_count=row_count))
            )
        return reduce(lambda left, right: left.union(right), counts)

    def _marker(self, load_no: int | str, state: str) -> str:
        return f"{self.root}/_loads/{load_no}.{state}"

    def _open_load(self) -> int:
        """Return the current load number: the last completed load plus one."""
        done_markers = folders.glob_basenames(self.spark, self._marker("*", "done"))
        return max((int(name.split(".")[0]) for name in done_markers), default=0) + 1


def build_warehouse(
    spark: SparkSession, input_path: str, warehouse_dir: str, export_dir: str
) -> Warehouse:
    """Load the extract at ``input_path`` and export the tables. Raise an error if the input is missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.load(read_extract(spark, input_path))
    warehouse.export(export_dir)
    return warehouse
