"""Weekly and monthly aggregations of order lines, and the per-series tables derived from them.

Order lines are always aggregated before the join with the product dimension. This limits join
skew: even a high-volume product contributes only one row per period and region.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    month,
    rint,
    sequence,
    stddev_samp,
    try_divide,
    when,
    year,
)

from shelfcast import schemas
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import monday_of_year, week_start
from shelfcast.functions.numeric import decimal_mean, money_sum, percent, round_half_up
from shelfcast.operators.ranking import get_top_n_rows
from shelfcast.schemas import MONTHLY_KEY, SERIES_KEY, WEEKLY_KEY
from shelfcast.series import CATEGORY_REVENUE, PRODUCT_UNITS, Series

# Fact columns required by the weekly and monthly aggregations.
ROLLED_UP_COLUMNS = [
    "order_id",
    "order_date",
    *SERIES_KEY,
    "quantity",
    "unit_cost",
    "discount_rate",
    "line_total",
    "line_profit",
    "late_delivery_risk",
]

# Products with at least this many lines are skewed keys. At most _MAX_SKEW of them are handled separately.
SKEW_THRESHOLD_LINES = 100_000
_MAX_SKEW = 10_000


def with_week(lines: DataFrame) -> DataFrame:
    """Add each line's ``week_start`` (Monday) and the ``year`` of that date."""
    monday = week_start("order_date")
    return lines.withColumns({"week_start": monday, "year": year(monday)})


def with_month(lines: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of each line."""
    return lines.withColumns({"year": year("order_date"), "month": month("order_date")})


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``category``, dropping rows with no match in the product dimension."""
    return df.join(
        products.select("product_id", "product_name", "category"), "product_id"
    )


def sales_aggregations() -> list[Column]:
    """Return aggregate expressions for total units, revenue and profit over fact rows."""
    return alias_columns(
        total_quantity=F.sum("quantity"),
        total_revenue=money_sum("line_total"),
        total_profit=money_sum("line_profit"),
    )


def aggregate_weekly(fact: DataFrame) -> DataFrame:
    """Aggregate sales by week, product and region, including the first and last order dates."""
    measures = alias_columns(
        avg_discount_rate=round_half_up(decimal_mean("discount_rate"), 4),
        order_count=count_distinct("order_id"),
        late_delivery_pct=percent(F.sum("late_delivery_risk"), count("*"), 2),
        first_order_date=F.min("order_date"),
        last_order_date=F.max("order_date"),
    )
    return with_week(fact).groupBy(WEEKLY_KEY).agg(*sales_aggregations(), *measures)


def enrich_weekly_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add product and calendar columns to ``aggregate_weekly`` output to match the weekly demand schema."""
    calendar_columns = {
        "year": year("week_start"),
        "week_num": monday_of_year("week_start"),
    }
    return (
        with_product(totals, products)
        .withColumns(calendar_columns)
        .select(schemas.WEEKLY.names)
    )


def weekly_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per week, product and region with sales. All forecasting uses this grain."""
    return enrich_weekly_totals(aggregate_weekly(fact), products)


def aggregate_monthly(fact: DataFrame) -> DataFrame:
    """Aggregate sales by calendar month, product and region."""
    measures = alias_columns(
        avg_unit_cost=round_half_up(decimal_mean("unit_cost"), 4),
        order_count=count_distinct("order_id"),
    )
    return with_month(fact).groupBy(MONTHLY_KEY).agg(*sales_aggregations(), *measures)


def enrich_monthly_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add product columns to ``aggregate_monthly`` output to match the monthly schema."""
    return with_product(totals, products).select(schemas.MONTHLY.names)


def monthly_sku(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per calendar month, product and region with sales."""
    return enrich_monthly_totals(aggregate_monthly(fact), products)


def rollup_with_single_shuffle(
    rollup: Callable[[DataFrame], DataFrame],
    lines: DataFrame,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Apply a weekly or monthly ``rollup`` to ``lines``, for jobs that need its distinct order count.

    A distinct count normally takes two shuffles, and partial aggregation saves little for products with few
    lines per week. Lines are instead repartitioned once by product, which the dimension join reuses. Only
    skewed products are partially aggregated before shuffling. They are detected eagerly; pass ``sales`` if it
    is a cheaper source of the ``product_id`` values.
    """
    line_counts = (
        (lines if sales is None else sales).groupBy("product_id").count().dropna()
    )
    skewed_counts = (
        line_counts.filter(col("count") >= SKEW_THRESHOLD_LINES)
        .orderBy(desc("count"))
        .limit(_MAX_SKEW)
    )
    if not (skewed_ids := [product_id for product_id, _ in skewed_counts.collect()]):
        return rollup(lines.repartition("product_id"))
    is_skewed = col("product_id").isin(skewed_ids)
    return rollup(lines.filter(~is_skewed).repartition("product_id")).union(
        rollup(lines.filter(is_skewed))
    )


def fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Zero-fill missing weeks between each series' first and last sale.

    Each row is exploded to cover the gap until the next sale, which avoids a calendar join.
    """
    next_sale_week = lead("week_start").over(PRODUCT_UNITS.window())
    gaps = weekly.withColumn(
        "gap_days", coalesce(datediff(next_sale_week, "week_start") - 7, lit(0))
    )
    exploded = gaps.withColumn("days_on", explode(sequence(lit(0), "gap_days", lit(7))))
    is_filled = col("days_on") > 0
    measures = ["total_quantity", "total_revenue", "order_count"]
    return exploded.select(
        date_add("week_start", "days_on").alias("week_start"),
        *SERIES_KEY,
        "category",
        *(when(is_filled, 0).otherwise(col(name)).alias(name) for name in measures),
        is_filled.alias("is_filled"),
    )


def aggregate_category_revenue(weekly: DataFrame) -> DataFrame:
    """Aggregate weekly revenue by category and region for the ``CATEGORY_REVENUE`` series.

    Discount and late delivery rates, if present in ``weekly``, are unweighted means across products.
    """
    rate_columns = [
        name
        for name in ("avg_discount_rate", "late_delivery_pct")
        if name in weekly.columns
    ]
    # Scale to whole numbers and divide once, so floating-point error can't push a mean past a flag's threshold.
    means = {
        name: try_divide(F.sum(rint(col(name) * 10_000)), count(name) * 10_000)
        for name in rate_columns
    }
    measures = alias_columns(total_revenue=money_sum("total_revenue"), **means)
    return weekly.groupBy(*CATEGORY_REVENUE.key, "week_start").agg(*measures)


def series_demand_stats(weekly: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each series' demand over weeks with sales."""
    return weekly.groupBy(SERIES_KEY).agg(
        *alias_columns(
            n_weeks=count("*"),
            avg_weekly_demand=avg("total_quantity"),
            weekly_std=stddev_samp("total_quantity"),
        )
    )


def top_volume_series(
    weekly: DataFrame, top_n: int, series: Series = PRODUCT_UNITS
) -> DataFrame:
    """Return all rows of the ``top_n`` products by units sold, adding ``product_units`` and ``product_rank``.

    For any other ``series``, group by its first key column and rank by the sum of its target.
    """
    key_col = series.key[0]
    totals = weekly.groupBy(key_col).agg(F.sum(series.target).alias("product_units"))
    return weekly.join(
        get_top_n_rows(totals, top_n, [desc("product_units"), key_col], "product_rank"),
        key_col,
    )


def reconcile_sales_totals(
    fact: DataFrame, products: DataFrame, weekly: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return each sold product's units and revenue from the fact table and both aggregates.

    The totals match unless the product is missing from the dimension, which excludes it from both aggregates.
    """
    sources = [
        fact.selectExpr(
            "product_id",
            "1 AS fact_lines",
            "quantity AS fact_units",
            "line_total AS fact_revenue",
        ),
        weekly.selectExpr(
            "product_id",
            "total_quantity AS weekly_units",
            "total_revenue AS weekly_revenue",
        ),
        monthly.selectExpr(
            "product_id",
            "total_quantity AS monthly_units",
            "total_revenue AS monthly_revenue",
        ),
        products.selectExpr("product_id", "true AS listed"),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    ).fillna(0)
    totals = combined.groupBy("product_id").agg(
        (count("listed") > 0).alias("in_dimension"),
        *(
            F.sum(name).alias(name)
            for name in ["fact_lines", "fact_units", "weekly_units", "monthly_units"]
        ),
        *(
            money_sum(name).alias(name)
            for name in ["fact_revenue", "weekly_revenue", "monthly_revenue"]
        ),
    )
    return totals.filter("fact_lines > 0")
