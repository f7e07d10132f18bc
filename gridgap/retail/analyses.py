"""Product margins, cohort retention and distinct customers per store, computed from the staged tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridgap.operators.joins import lookup_join
from gridgap.retail.marts import TOTAL_TYPE, with_product_details
from gridgap.sources.tables import RetailTables

# Each sketch retains 2^14 hashes: counts are exact up to that many customers, with a 0.8% standard error beyond.
_HLL_LG_CONFIG_K = 14


def product_margins(staged: RetailTables) -> DataFrame:
    """Compute units, revenue, supply cost and margin per product and month, excluding products with no price.

    Order items are aggregated before prices are joined, so that join sees only one row per product and month.
    """
    dated_orders = staged.orders.where(F.col("order_date").isNotNull())
    order_months = dated_orders.groupBy(
        "order_id", F.trunc("order_date", "month").alias("month")
    ).count()
    items = lookup_join(staged.items, order_months, ["order_id"], "inner")
    monthly_sales = items.groupBy("product_id", "month").agg(
        F.sum("count").alias("units")
    )
    priced_sales = with_product_details(
        monthly_sales, staged.products, staged.supplies
    ).dropna(subset="product_price")
    price = F.col("product_price")
    cost = F.col("supply_cost")
    unit_amounts = {"revenue": price, "supply_cost": cost, "margin": price - cost}
    totals = (
        (amount * F.col("units")).cast(TOTAL_TYPE).alias(name)
        for name, amount in unit_amounts.items()
    )
    return priced_sales.select("product_id", "month", "product_name", "units", *totals)


def cohort_retention(staged: RetailTables) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month."""
    order_months = F.collect_set(F.trunc("order_date", "month")).alias("months")
    customer_months = staged.orders.groupBy("customer_id").agg(order_months)
    known_customers = customer_months.join(
        staged.customers.select("customer_id").distinct(), "customer_id"
    )
    activity = known_customers.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )


def store_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, plus a per-store total under the period ``all``.

    The monthly sketches are merged for the total, so the orders are scanned once. Theta sketches retain the
    smallest hashes, so row order and duplicates do not affect the estimate.
    """
    valid_orders = orders.dropna(subset=["location_id", "customer_id", "order_date"])
    monthly_sketches = valid_orders.groupBy(
        "location_id", F.trunc("order_date", "month").alias("month")
    ).agg(
        F.count("*").alias("order_rows"),
        F.theta_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    return period_sketches.groupBy("location_id", "period").agg(
        F.sum("order_rows").alias("order_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _HLL_LG_CONFIG_K)).alias(
            "approx_customers"
        ),
    )
