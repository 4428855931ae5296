import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, expr, when

from shelfcast.operators import cleaning
from tests.builders import (
    INF,
    NAN,
    collect_column,
    make_raw_orders,
    collect_sorted_tuples,
)

REQUIRED_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "order_status",
    "shipping_mode",
    "product_id",
    "order_item_quantity",
    "unit_price",
    "unit_cost",
    "order_item_discount_rate",
    "region",
    "market",
    "customer_segment",
]


def test_amounts_are_recomputed_from_capped_discount(spark):
    raw_df = make_raw_orders(
        spark, {}, {"order_item_discount_rate": 0.8}, {"order_item_discount_rate": -0.1}
    )
    assert collect_sorted_tuples(
        cleaning.fact_order_lines(raw_df),
        "discount_rate",
        "sale_price",
        "line_total",
        "line_profit",
    ) == [
        (-0.1, 110.0, 220.0, 100.0),
        (0.1, 90.0, 180.0, 60.0),
        (0.5, 50.0, 100.0, -20.0),
    ]


def test_line_amounts_match_decimal_arithmetic(spark):
    rng, lines, expected = random.Random(7), [], []
    for item_id in range(1, 20_001):
        price = Decimal(rng.randrange(1, 10 ** rng.randint(2, 7))) / rng.choice(
            [100, 1000]
        )
        discount = Decimal(rng.randrange(-4, 21) * 25) / 1000
        sale_price = price * (1 - discount)
        # Keep the cost close to the sale price to exercise floating-point cancellation in the profit.
        cost = max(
            round(sale_price, 2) + Decimal(rng.randint(-3, 3)) / 100, Decimal("0.01")
        )
        quantity = rng.randint(1, 10 ** rng.randint(0, 4))
        inputs = {
            "unit_price": price,
            "unit_cost": cost,
            "order_item_discount_rate": discount,
        }
        lines.append(
            {
                "order_item_quantity": quantity,
                **{name: float(value) for name, value in inputs.items()},
            }
        )
        exact = [
            (sale_price, "0.0001"),
            (sale_price * quantity, "0.01"),
            ((sale_price - cost) * quantity, "0.01"),
        ]
        expected.append(
            (
                item_id,
                *(
                    float(value.quantize(Decimal(unit), ROUND_HALF_UP))
                    for value, unit in exact
                ),
            )
        )
    fact_df = cleaning.fact_order_lines(make_raw_orders(spark, *lines))
    assert (
        collect_sorted_tuples(
            fact_df, "order_item_id", "sale_price", "line_total", "line_profit"
        )
        == expected
    )


def test_invalid_lines_are_rejected_with_first_matching_reason(spark):
    cases = [
        *(({name: None}, "missing_field") for name in REQUIRED_COLUMNS),
        ({"unit_price": NAN}, "missing_field"),
        ({"unit_cost": INF}, "missing_field"),
        ({"order_item_discount_rate": -INF, "unit_price": 0.0}, "missing_field"),
        ({"order_item_quantity": 0}, "not_positive"),
        ({"unit_price": -0.0}, "not_positive"),
        ({"unit_cost": -1.0, "order_status": "Cancelled"}, "not_positive"),
        ({"order_status": "Cancelled"}, "cancelled"),
    ]
    raw_df = make_raw_orders(spark, *(overrides for overrides, _ in cases))
    assert cleaning.fact_order_lines(raw_df).isEmpty()
    assert collect_column(
        cleaning.rejected_order_lines(raw_df), "reason", "ingest_seq"
    ) == [reason for _, reason in cases]


def test_valid_edge_case_lines_are_retained(spark):
    missing_optional = {
        "late_delivery_risk": None,
        "order_item_profit_ratio": NAN,
        "product_name": None,
    }
    raw_df = make_raw_orders(
        spark,
        {"order_status": "cancelled"},
        {"order_status": "Cancelled "},
        missing_optional,
    )
    fact_df = cleaning.fact_order_lines(raw_df)
    assert collect_sorted_tuples(
        fact_df, "order_item_id", "late_delivery_risk", "profit_ratio"
    ) == [
        (1, 0, 0.3333),
        (2, 0, 0.3333),
        (3, 0, None),
    ]


def test_deduplication_keeps_first_valid_record_and_quarantines_others(spark):
    versions = [(9, 90), (1, 0), (5, 50), (5, 50), (5, 50)]
    raw_df = make_raw_orders(
        spark,
        *(
            {"order_item_id": 1, "ingest_seq": seq, "order_item_quantity": quantity}
            for seq, quantity in versions
        ),
    )
    assert collect_column(cleaning.fact_order_lines(raw_df), "quantity") == [50]
    rejected_df = cleaning.rejected_order_lines(raw_df)
    assert rejected_df.columns == [*raw_df.columns, "reason"]
    reasons = collect_sorted_tuples(rejected_df, "ingest_seq", "reason")
    assert reasons == [
        (1, "not_positive"),
        (5, "duplicate"),
        (5, "duplicate"),
        (9, "duplicate"),
    ]


def test_deduplication_handles_skewed_key(spark):
    skewed_id = when(col("n") % 3 == 0, 0).otherwise(col("n")).cast("bigint")
    replicated_df = (
        make_raw_orders(spark, {})
        .withColumn("n", expr("explode(sequence(1, 30000))"))
        .repartition(8)
    )
    raw_df = replicated_df.withColumns(
        {"order_item_id": skewed_id, "ingest_seq": skewed_id}
    ).drop("n")
    assert (
        cleaning.fact_order_lines(raw_df).count(),
        cleaning.rejected_order_lines(raw_df).count(),
    ) == (20_001, 9_999)


def test_dim_products_keeps_first_complete_record(spark):
    raw_df = make_raw_orders(
        spark,
        {"product_name": None},
        {"margin_pct": NAN},
        {
            "product_name": "First",
            "category": "Sports",
            "unit_price": 7.0,
            "order_status": "Cancelled",
        },
        {"product_name": "Later"},
        {"product_name": "Later"},
        {"product_id": "Lamp", "category": "sports"},
        {"product_id": "free", "unit_cost": 0.0},
    )
    products = cleaning.dim_products(raw_df)
    assert collect_sorted_tuples(
        products,
        "product_id",
        "product_name",
        "unit_price",
        "lead_time_min",
        "lead_time_max",
    ) == [
        ("Lamp", "Desk Lamp", 100.0, 7, 14),
        ("lamp", "First", 7.0, 4, 12),
    ]


def test_dim_geography_keeps_first_region_per_market(spark):
    raw_df = make_raw_orders(
        spark,
        {"region": None},
        {"region": "South", "unit_price": None},
        {},
        {},
        {"market": None},
    )
    assert collect_sorted_tuples(cleaning.dim_geography(raw_df)) == [
        ("Harbour", "South")
    ]
