"""Incrementally maintain tables from a stream of raw order lines.

Each table matches its batch equivalent regardless of micro-batch boundaries or restarts: late data is
never dropped, and a line is retracted if an earlier version of it arrives.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode, isnotnull

from shelfcast import schemas
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numeric import to_cents, percent
from shelfcast.operators import cleaning, rollups
from shelfcast.operators.features import DISRUPTION_LATE_PCT
from shelfcast.operators.restatement import Restatement, affected_days, unlisted_days
from shelfcast.plans.warehouse import get_unmatched_days_table, get_weekly_table
from shelfcast.schemas import INGEST_ORDER, BIGINT, build_schema
from shelfcast.session import run_concurrently
from shelfcast.sources.folders import is_complete
from shelfcast.sources.ranges import in_spans
from shelfcast.sources.stored_table import DEFAULT_GRAIN
from shelfcast.streaming.versions import VersionedTable

WINDOW_WEEKS = 12


def _update_running_totals(
    path: str, changes: DataFrame, key_columns: list[str], batch_id: int
) -> DataFrame:
    """Add a micro-batch's changes to the running totals per key and return the new totals.

    Batches alternate between two directories, so a replayed batch can still read the previous totals.
    """
    reader = changes.sparkSession.read.schema(changes.schema)
    combined = (
        changes.union(reader.parquet(f"{path}/{(batch_id - 1) % 2}"))
        if batch_id
        else changes
    )
    totals = combined.groupBy(key_columns).agg(
        *(
            F.sum(name).alias(name)
            for name in changes.columns
            if name not in key_columns
        )
    )
    totals.write.parquet(f"{path}/{batch_id % 2}", mode="overwrite")
    return reader.parquet(f"{path}/{batch_id % 2}")


def _aggregate_sliding_windows(weekly_totals: DataFrame) -> DataFrame:
    """Sum weekly category totals over 12-week sliding windows, without exploding individual order lines."""
    window_starts = array(
        *(date_sub("week_start", 7 * offset) for offset in range(WINDOW_WEEKS))
    )
    return (
        weekly_totals.withColumn("window_start", explode(window_starts))
        .groupBy(
            "category",
            "window_start",
            date_add("window_start", 7 * WINDOW_WEEKS).alias("window_end"),
        )
        .agg(
            *alias_columns(
                order_lines=F.sum("order_lines"),
                units=F.sum("units"),
                revenue=F.sum("cents") / 100,
            )
        )
    )


class _OrderStream:
    """Stores the earliest valid version of each order line, with only the fact ``columns`` a job needs."""

    schema = schemas.RAW_ORDERS

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str]) -> None:
        self.spark, self.root = spark, root
        key_columns = ["order_item_id"]
        state_schema = build_schema(
            *(
                field
                for field in schemas.FACT
                if field.name in (*key_columns, *columns)
            ),
            ingest_seq=BIGINT,
        )
        self._lines = VersionedTable(
            spark,
            f"{root}/lines",
            state_schema,
            key_columns,
            INGEST_ORDER,
            rising="order_item_id",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return cleaning.price_lines(
            cleaning.filter_valid_lines(df), keep=INGEST_ORDER
        ).select(self._lines.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.record(batch_df, batch_id)


class FactIngest(_OrderStream):
    """The cleaned fact table, deduplicated by order line ID."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, schemas.FACT.names)

    def result(self) -> DataFrame:
        return self._lines.current().select(schemas.FACT.names)


class WeeklyDemand(_OrderStream):
    """Weekly demand per product and region. Each micro-batch restates only the affected weeks."""

    def __init__(
        self, spark: SparkSession, root: str, grain: str = DEFAULT_GRAIN
    ) -> None:
        super().__init__(spark, root, rollups.ROLLED_UP_COLUMNS)
        product_schema = build_schema(
            *(
                self.schema[name]
                for name in ("product_id", "product_name", "category", *INGEST_ORDER)
            )
        )
        self._products = VersionedTable(
            spark, f"{root}/products", product_schema, ["product_id"], INGEST_ORDER
        )
        self._weekly = get_weekly_table(spark, f"{root}/weekly_demand", grain)
        self._unlisted = get_unmatched_days_table(spark, root)

    def prepare(self, df: DataFrame) -> DataFrame:
        # An invalid line may still carry usable product attributes, so cleaning is deferred to ``apply``.
        return df.filter(isnotnull("product_id"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch may have failed midway through swapping partitions of the weekly table.
        is_replay = self._lines.has_seen(batch_id) or self._products.has_seen(batch_id)
        # Pre-aggregate identical product attributes to avoid sorting all order lines by product.
        product_groups = cleaning.filter_complete_product_rows(batch_df).groupBy(
            "product_id", "product_name", "category"
        )
        run_concurrently(
            self.spark,
            partial(super().apply, super().prepare(batch_df), batch_id),
            partial(
                self._products.record,
                product_groups.agg(F.min("ingest_seq").alias("ingest_seq")),
                batch_id,
            ),
        )
        fact = self._lines.current()
        products = self._products.current()
        if is_replay or not is_complete(self.spark, self._weekly.path):
            sales, restate = fact, partial(
                self._weekly.overwrite, rollups.weekly_demand(fact, products)
            )
        else:
            history = (
                fact if self._products.was_revised(batch_id) else self._unlisted.read()
            )
            sales = affected_days(
                self._lines.changes(batch_id), self._products.changes(batch_id), history
            )
            restatement = Restatement(
                sales,
                lambda date_ranges: fact.filter(
                    in_spans("order_date", date_ranges, dates=True)
                ),
                products,
            )
            restate = partial(self._weekly.replace_keys, *restatement.weeks())
        run_concurrently(
            self.spark,
            restate,
            lambda: self._unlisted.append_new_keys(unlisted_days(sales, products)),
        )

    def result(self) -> DataFrame:
        return self._weekly.read()


class CategorySlidingWindows(_OrderStream):
    """Order lines, units and revenue per category over 12-week sliding windows starting each Monday."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame) -> None:
        super().__init__(
            spark, root, ["order_date", "product_id", "quantity", "line_total"]
        )
        self._products = products

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        sign = col("sign")
        measures = alias_columns(
            order_lines=F.sum(sign),
            units=F.sum(sign * col("quantity")),
            cents=F.sum(sign * to_cents("line_total")),
        )
        by_product = (
            rollups.with_week(self._lines.changes(batch_id))
            .groupBy("product_id", "week_start")
            .agg(*measures)
        )
        changes = rollups.with_product(by_product, self._products).drop(
            "product_id", "product_name"
        )
        weekly_totals = _update_running_totals(
            f"{self.root}/totals", changes, ["category", "week_start"], batch_id
        )
        _aggregate_sliding_windows(
            weekly_totals.filter("order_lines > 0")
        ).write.parquet(f"{self.root}/spans", mode="overwrite")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/spans")


class DisruptionAlerts(_OrderStream):
    """Alerts for each week, region and shipping mode where more than 25% of order lines are late.

    Totals are kept for every group, so an alert is retracted when on-time lines bring the rate back down.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, ["order_date", "region", "shipping_mode", "late_delivery_risk"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        key_columns = ["week_start", "region", "shipping_mode"]
        counts = alias_columns(
            shipments=F.sum("sign"), late=F.sum(col("sign") * col("late_delivery_risk"))
        )
        changes = (
            rollups.with_week(self._lines.changes(batch_id))
            .groupBy(key_columns)
            .agg(*counts)
        )
        totals = _update_running_totals(
            f"{self.root}/totals", changes, key_columns, batch_id
        )
        late_rates = totals.select(
            *key_columns,
            "shipments",
            percent("late", "shipments", 2).alias("late_delivery_pct"),
        )
        alerts = late_rates.filter(col("late_delivery_pct") > DISRUPTION_LATE_PCT)
        alerts.write.parquet(f"{self.root}/alerts", mode="overwrite")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/alerts")
