"""Edge cases for reports and quality checks that the larger test datasets do not cover."""

from datetime import date
from decimal import Decimal

from tests.support.results import collect_sorted_rows
from tests.support.sources import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_order_item,
    make_order,
    make_product,
    write_sources,
)
from tillhouse.analytics.orders import order_value_by_payment
from tillhouse.analytics.products import discount_response, product_abc_classes
from tillhouse.quality.integrity import summarize_version_chains
from tillhouse.reports import business
from tillhouse.storage.frames import create_small_df


def write_sales_sources(folder, products, line_items):
    """Write source tables with a single order containing the given line items."""
    rows = [
        make_order_item(f"L{i}", "S1", **overrides)
        for i, overrides in enumerate(line_items)
    ]
    return write_sources(
        folder, a_products=products, a_orders=[make_order("S1")], a_order_items=rows
    )


def test_monthly_revenue_is_chronological_and_limited_to_date_dimension(
    spark, tmp_path
):
    days = [date(2025, 4, 1), date(2025, 2, 1), date(2024, 12, 1), date(2022, 12, 31)]
    source = write_sources(
        tmp_path,
        a_orders=[make_order(str(day), order_date=day) for day in days],
        a_order_items=[
            make_order_item(f"{day}-{n}", str(day)) for day in days for n in range(2)
        ],
    )
    assert [
        tuple(row) for row in business.report_monthly_revenue(spark, source).collect()
    ] == [
        (2024, "December", 1, 20),
        (2025, "February", 1, 20),
        (2025, "April", 1, 20),
    ]


def test_top_products_groups_and_breaks_ties_by_name(spark, tmp_path):
    names = {"P1": "Vase", "P2": "vase ", "P3": "Rug", "P4": "Lamp"}
    products = [make_product(key, product_name=name) for key, name in names.items()]
    source = write_sales_sources(
        tmp_path, products, [{"product_id": key} for key in names]
    )
    top_products = business.report_top_products(spark, source, top=2).collect()
    assert [(row.product_name, row.revenue) for row in top_products] == [
        ("Vase", 20),
        ("Lamp", 10),
    ]


def test_payment_reports_aggregate_at_line_item_and_order_grain(spark, tmp_path):
    source = write_sources(
        tmp_path,
        a_orders=[make_order("S1", total_amount=10), make_order("S2", total_amount=20)],
        b_order_log=[
            make_order(key, total_amount=45, payment_method="CRD")
            for key in ("S1", "S2")
        ],
        a_order_items=[
            make_order_item("L1", "S1"),
            make_order_item("L2", "S2"),
            make_order_item("L3", "S2"),
        ],
    )
    by_line_item = collect_sorted_rows(business.report_payment_methods(spark, source))
    assert by_line_item == [("Card", 2, Decimal("16.67"))]
    assert collect_sorted_rows(order_value_by_payment(spark, source)) == [
        ("Card", 4, 120, 30, 20)
    ]


def test_abc_class_ends_at_cumulative_revenue_threshold(spark, tmp_path):
    revenues = {"P1": 80, "P2": 15, "P3": 5, "P4": -7}
    line_items = [
        {"product_id": key, "line_total": amount} for key, amount in revenues.items()
    ]
    source = write_sales_sources(
        tmp_path, [make_product(key) for key in (*revenues, "P5")], line_items
    )
    assert [
        row[2:] for row in collect_sorted_rows(product_abc_classes(spark, source))
    ] == [
        (80, 80, "A"),
        (15, 95, "B"),
        (5, 100, "C"),
        (-7, None, "C"),
        (0, None, "C"),
    ]


def test_discount_regression_handles_zero_variance(spark, tmp_path):
    products = [
        make_product("P1", category="Same Discount"),
        make_product("P2", category="Same Units"),
    ]
    line_items = [
        *(
            {"product_id": "P1", "discount": "0.1", "quantity": units}
            for units in (1, 2, 3)
        ),
        *(
            {"product_id": "P2", "discount": discount}
            for discount in (None, "0.2", "15")
        ),
    ]
    regression_df = discount_response(
        spark, write_sales_sources(tmp_path, products, line_items)
    ).drop("datasource")
    assert collect_sorted_rows(regression_df) == [
        ("Same Discount", 3, None, None, None),
        ("Same Units", 2, 0, 1, None),
    ]


def test_broken_version_chains_are_counted(spark):
    versions = [
        ("sound", DAY_1, DAY_2, False),
        ("sound", DAY_2, DAY_2, True),
        ("two current", DAY_1, DAY_1, True),
        ("two current", DAY_2, DAY_2, True),
        ("none current", DAY_1, DAY_2, False),
        ("gap", DAY_1, DAY_2, False),
        ("gap", DAY_3, DAY_3, True),
    ]
    audit_schema = {
        "inserted_date": "date",
        "modified_date": "date",
        "is_current": "boolean",
    }
    history_df = create_small_df(spark, {"key": "string", **audit_schema}, versions)
    counts_df = summarize_version_chains(
        history_df.selectExpr("*", "'store-a' AS datasource"), "key"
    )
    assert collect_sorted_rows(counts_df) == [("store-a", 4, 7, 2, 3)]
