"""Inventory policies: safety stock, reorder point, order quantity and their annual cost.

Safety stock covers forecast error over the lead time, so a more accurate forecast needs less of it.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.functions.columns import lookup, alias_columns
from shelfcast.functions.numeric import (
    clip_lower,
    decimal_mean,
    decimal_sum,
    finite_or_null,
    money_sum,
    percent,
    round_half_up,
)
from shelfcast.operators.comparison import ComparisonConfig
from shelfcast.operators.rollups import series_demand_stats
from shelfcast.schemas import SERIES_KEY

WEEKS_PER_YEAR = 52
SCENARIOS = ("baseline", "improved")

# Z-scores for common service levels, as listed in standard planning tables.
SAFETY_FACTORS = {0.90: 1.28, 0.95: 1.645, 0.98: 2.054, 0.99: 2.326}

# Defaults for values missing from the catalog. The default price is the cost times the markup.
DEFAULT_PRODUCT_TERMS = {
    "unit_cost": 20.0,
    "margin_pct": 0.30,
    "lead_time_days_min": 7,
    "lead_time_days_max": 14,
}
DEFAULT_MARKUP = 1.4
MIN_LEAD_TIME_WEEKS = 0.5

# Accepted column names for mean demand and standard deviation, in order of preference.
DEMAND_COLUMNS = ("avg_weekly_demand", "mean_weekly_demand", "avg_demand")
STDDEV_COLUMNS = ("residual_std", "demand_std", "weekly_std")
# A missing standard deviation defaults to this fraction of demand. All are floored at MIN_STDDEV.
DEFAULT_STDDEV_RATIO = 0.25
MIN_STDDEV = 0.1

PRODUCT_TERM_COLUMNS = [
    "unit_cost",
    "unit_price",
    "margin_pct",
    "lead_time_days_min",
    "lead_time_days_max",
    "lead_time_weeks",
    "catalog_missing",
]
POLICY_COLUMNS = [
    *SERIES_KEY,
    "avg_weekly_demand",
    "residual_std",
    "unit_cost",
    "lead_time_weeks",
    "catalog_missing",
    "safety_stock_units",
    "reorder_point_units",
    "annual_demand",
    "eoq_units",
    "annual_holding_cost",
    "annual_order_cost",
    "total_annual_inventory_cost",
    "service_level",
    "holding_rate",
]


@dataclass(frozen=True)
class PolicyAssumptions:
    """Inventory policy parameters: the probability of no stockout during the lead time, the annual
    holding cost as a fraction of unit cost, and the fixed cost per order."""

    service_level: float = 0.95
    holding_rate: float = 0.20
    order_cost: float = 50.0

    def __post_init__(self) -> None:
        if not 0 < self.service_level < 1:
            raise ValueError("service_level must lie between 0 and 1")
        if self.holding_rate < 0 or self.order_cost < 0:
            raise ValueError("holding_rate and order_cost must not be negative")


def get_safety_factor(service_level: float) -> float:
    """Return the z-score for a service level from ``SAFETY_FACTORS``, falling back to the normal quantile."""
    return SAFETY_FACTORS.get(service_level) or NormalDist().inv_cdf(service_level)


def catalog_from_products(products: DataFrame) -> DataFrame:
    """Convert the product dimension to a catalog, for use when none is provided."""
    return products.withColumnsRenamed(
        {"lead_time_min": "lead_time_days_min", "lead_time_max": "lead_time_days_max"}
    )


def with_product_terms(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``PRODUCT_TERM_COLUMNS`` from a catalog with one row per product, filling each missing value with its default."""
    catalog_terms = catalog.select(
        "product_id",
        *(
            finite_or_null(name).alias(name)
            for name in ("unit_cost", "unit_price", "margin_pct")
        ),
        "lead_time_days_min",
        "lead_time_days_max",
        lit(False).alias("catalog_missing"),
    )
    mean_lead_time = (
        col("lead_time_days_min").cast("double") + col("lead_time_days_max")
    ) / 14
    derived_columns = {
        "unit_price": coalesce("unit_price", col("unit_cost") * DEFAULT_MARKUP),
        "lead_time_weeks": clip_lower(mean_lead_time, MIN_LEAD_TIME_WEEKS),
    }
    joined = df.join(catalog_terms, "product_id", "left").fillna(
        {**DEFAULT_PRODUCT_TERMS, "catalog_missing": True}
    )
    return joined.withColumns(derived_columns).select(
        *df.columns, *PRODUCT_TERM_COLUMNS
    )


def normalize_demand_stats(stats: DataFrame) -> DataFrame:
    """Set ``avg_weekly_demand`` and ``residual_std`` from the accepted column names, defaulting and flooring the latter."""
    demand = next((col(name) for name in DEMAND_COLUMNS if name in stats.columns), None)
    if demand is None:
        raise ValueError(f"Series statistics need one of the columns {DEMAND_COLUMNS}")
    stddev = next(
        (finite_or_null(name) for name in STDDEV_COLUMNS if name in stats.columns),
        lit(None),
    )
    clipped_stddev = clip_lower(
        coalesce(stddev, demand * DEFAULT_STDDEV_RATIO), MIN_STDDEV
    )
    return stats.withColumns(
        {"avg_weekly_demand": demand.cast("double"), "residual_std": clipped_stddev}
    )


def policy_inputs(
    metrics: DataFrame, weekly: DataFrame, config: ComparisonConfig
) -> DataFrame:
    """Join each series' mean demand to its forecast error for the baseline and improved models."""
    models = (config.baseline, config.improved)
    scenario = lookup("model", dict(zip(models, SCENARIOS, strict=True))).alias(
        "scenario"
    )
    errors = metrics.filter(col("model").isin(*models)).select(
        scenario, *SERIES_KEY, "model", "residual_std"
    )
    inputs = normalize_demand_stats(
        errors.join(series_demand_stats(weekly), SERIES_KEY)
    )
    return inputs.select(
        "scenario", *SERIES_KEY, "model", "avg_weekly_demand", "residual_std"
    )


def compute_inventory_policy(
    stats: DataFrame,
    catalog: DataFrame,
    assumptions: PolicyAssumptions | Sequence[PolicyAssumptions] = PolicyAssumptions(),
) -> DataFrame:
    """Add product terms and ``POLICY_COLUMNS`` to series statistics, with one row per input row and set of assumptions.

    Quantities are rounded to their reported precision, and downstream formulas use the rounded values.
    """
    assumption_sets = (
        [assumptions] if isinstance(assumptions, PolicyAssumptions) else assumptions
    )
    inputs = with_product_terms(normalize_demand_stats(stats), catalog).select(
        "*", inline(array(*map(_as_struct, assumption_sets)))
    )

    demand = col("avg_weekly_demand")
    lead_time = col("lead_time_weeks")
    order_cost = col("order_cost")
    annual_demand = demand * WEEKS_PER_YEAR
    unit_holding_cost = col("unit_cost") * col("holding_rate")
    eoq = round_half_up(
        sqrt(try_divide(annual_demand * order_cost * 2, unit_holding_cost)), 1
    )
    quantities = {
        "safety_stock_units": round_half_up(
            clip_lower(col("z") * col("residual_std") * sqrt(lead_time), 0.0), 1
        ),
        "annual_demand": annual_demand,
        "eoq_units": when((unit_holding_cost > 0) & (demand > 0), eoq).otherwise(0.0),
    }
    safety_stock = col("safety_stock_units")
    derived_columns = {
        "reorder_point_units": round_half_up(
            clip_lower(demand * lead_time + safety_stock, 0.0), 1
        ),
        "annual_holding_cost": round_half_up(safety_stock * unit_holding_cost, 2),
        "annual_order_cost": round_half_up(
            zeroifnull(try_divide(annual_demand * order_cost, "eoq_units")), 2
        ),
    }
    total_cost = round_half_up(col("annual_holding_cost") + col("annual_order_cost"), 2)
    return (
        inputs.withColumns(quantities)
        .withColumns(derived_columns)
        .withColumn("total_annual_inventory_cost", total_cost)
    )


def _as_struct(assumptions: PolicyAssumptions) -> Column:
    values = {**asdict(assumptions), "z": get_safety_factor(assumptions.service_level)}
    return struct(*(lit(float(value)).alias(name) for name, value in values.items()))


def pivot_scenarios(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot to one row per series with ``<measure>_<scenario>`` columns. ``matched`` flags series in both scenarios."""
    in_scenario = {scenario: col("scenario") == scenario for scenario in SCENARIOS}
    pivot_columns = [
        F.max(when(in_scenario[scenario], col(measure))).alias(f"{measure}_{scenario}")
        for measure in measures
        for scenario in SCENARIOS
    ]
    return df.groupBy(SERIES_KEY).agg(
        *pivot_columns, (count("*") == len(SCENARIOS)).alias("matched")
    )


def filter_matched_series(pivoted: DataFrame) -> DataFrame:
    """Keep the rows from ``pivot_scenarios`` that have both scenarios."""
    return pivoted.filter("matched").drop("matched")


def policy_comparison(policy: DataFrame) -> DataFrame:
    """Compare the baseline and improved policies for each series that has both, and compute annual savings."""
    measures = [
        "safety_stock_units",
        "annual_holding_cost",
        "total_annual_inventory_cost",
        "residual_std",
    ]
    baseline_cost, improved_cost = (
        col(f"total_annual_inventory_cost_{scenario}") for scenario in SCENARIOS
    )
    return (
        filter_matched_series(pivot_scenarios(policy, measures))
        .withColumn("annual_savings", round_half_up(baseline_cost - improved_cost, 2))
        .withColumn("savings_pct", percent("annual_savings", baseline_cost))
    )


def policy_summary(policy: DataFrame) -> DataFrame:
    """Aggregate safety stock and annual costs per scenario across all its series."""
    return policy.groupBy("scenario").agg(
        *alias_columns(
            n_series=count("*"),
            total_safety_stock=decimal_sum("safety_stock_units"),
            avg_safety_stock=decimal_mean("safety_stock_units"),
            total_holding_cost=money_sum("annual_holding_cost"),
            total_order_cost=money_sum("annual_order_cost"),
            total_inventory_cost=money_sum("total_annual_inventory_cost"),
        )
    )
