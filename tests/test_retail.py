"""Test the retail marts with handwritten sample data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from gridgap.retail import marts, queries
from gridgap.retail.analyses import store_customers
from gridgap.retail.staging import DRINK_TYPE, FOOD_TYPE, stage_tables
from gridgap.sources.tables import RETAIL_TABLES, RetailTables
from tests.support import create_df, to_sorted_rows

ALMOST_MIDNIGHT = datetime(2031, 5, 17, 23, 59, 59, 999999)
RETAIL_DATA = {
    "raw_customers": [("ada", "Ada"), ("bo", "Bo"), ("cy", "Cy")],
    "raw_orders": [
        ("o2", "ada", datetime(2031, 5, 17, 8), "s1", 900, 90, 990),
        ("o1", "ada", ALMOST_MIDNIGHT, "s1", 1150, 115, 1265),
        ("o3", "bo", None, "s1", 0, 0, 0),
    ],
    "raw_items": [("i1", "o1", "toast"), ("i2", "o1", "tea"), ("i3", "o2", "toast")],
    "raw_stores": [("s1", "Harbour", ALMOST_MIDNIGHT, 0.1)],
    "raw_products": [
        ("toast", "Toast", FOOD_TYPE, 900, None),
        ("tea", "Tea", DRINK_TYPE, 250, None),
    ],
    "raw_supplies": [
        ("m1", "Bread", 120, True, "toast"),
        ("m2", "Box", 7, False, "toast"),
        ("m2", "Box", 7, False, "tea"),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    return RetailTables(
        *(create_df(spark, name, RETAIL_DATA[name]) for name in RETAIL_TABLES)
    )


def test_timestamp_just_before_midnight_truncates_to_same_date(raw):
    assert to_sorted_rows(stage_tables(raw).stores, "opened_date") == [
        (date(2031, 5, 17),)
    ]


def test_supply_costs_are_aggregated_before_joining_order_items(raw):
    item_costs = to_sorted_rows(
        marts.order_items(stage_tables(raw)), "order_item_id", "supply_cost"
    )
    assert item_costs == [
        ("i1", Decimal("1.27")),
        ("i2", Decimal("0.07")),
        ("i3", Decimal("1.27")),
    ]


def test_order_flags_match_item_counts_and_both_are_null_without_items(raw):
    item_type_columns = (
        "count_food_items",
        "count_drink_items",
        "is_food_order",
        "is_drink_order",
    )
    assert to_sorted_rows(
        marts.orders(stage_tables(raw)),
        "order_id",
        *item_type_columns,
        "customer_order_number",
    ) == [
        ("o1", 1, 1, True, True, 1),
        ("o2", 1, 0, True, False, 2),
        ("o3", None, None, None, None, 1),
    ]


def test_customers_are_new_until_their_second_order(raw):
    columns = (
        "customer_id",
        "count_lifetime_orders",
        "lifetime_spend",
        "customer_type",
    )
    assert to_sorted_rows(marts.customers(stage_tables(raw)), *columns) == [
        ("ada", 2, Decimal("22.55"), "returning"),
        ("bo", 1, 0, "new"),
        ("cy", None, None, "new"),
    ]


def test_approx_customer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    orders_df = spark.range(200_000).select(
        F.lit("s1").alias("location_id"),
        F.col("id").cast("string").alias("customer_id"),
        F.make_date(F.lit(2030), (F.col("id") % 2 + 1).cast("int"), F.lit(1)).alias(
            "order_date"
        ),
    )
    estimates = dict(
        to_sorted_rows(store_customers(orders_df), "period", "approx_customers")
    )
    assert estimates == pytest.approx(
        {"2030-01": 100_000, "2030-02": 100_000, "all": 200_000}, rel=0.03
    )
    assert (
        dict(
            to_sorted_rows(
                store_customers(orders_df.union(orders_df).coalesce(1)),
                "period",
                "approx_customers",
            )
        )
        == estimates
    )
