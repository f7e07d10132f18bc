"""The order item, order and customer marts, built from the staged tables.

Ids are not deduplicated here: an order that appears twice joins to each of its items twice, and the data
quality checks report it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.numeric import cents_to_dollars
from gridgap.operators.joins import lookup_join, salted_left_join
from gridgap.operators.ranking import add_row_number
from gridgap.sources.tables import RetailTables

TOTAL_TYPE = "decimal(26,2)"
PRODUCT_DETAIL_COLUMNS = (
    "product_name",
    "product_price",
    "is_food_item",
    "is_drink_item",
)
ORDER_ITEM_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "order_date",
    *PRODUCT_DETAIL_COLUMNS,
    "supply_cost",
)

# A customer's orders are numbered by date; the other columns are tie-breakers that keep the result deterministic.
_ORDER_SORT_COLUMNS = (
    "order_date",
    "order_id",
    "location_id",
    "subtotal_cents",
    "tax_paid_cents",
    "order_total_cents",
)


def dollar_total(cents_col: str) -> Column:
    """Return an aggregate expression for the exact sum of a cents column, in dollars."""
    return cents_to_dollars(F.sum(cents_col), precision=26)


def with_product_details(
    df: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Add product name, price, flags and total supply cost by ``product_id``, preserving the row count."""
    supply_costs = supplies.groupBy("product_id").agg(
        F.sum("supply_cost").alias("supply_cost")
    )
    enriched_df = lookup_join(
        df, products.select("product_id", *PRODUCT_DETAIL_COLUMNS), ["product_id"]
    )
    return lookup_join(enriched_df, supply_costs, ["product_id"])


def order_items(staged: RetailTables) -> DataFrame:
    """Return every order item with its order date and product details."""
    dated_items = salted_left_join(
        staged.items, staged.orders.select("order_id", "order_date"), "order_id"
    )
    return with_product_details(dated_items, staged.products, staged.supplies).select(
        *ORDER_ITEM_COLUMNS
    )


def with_order_item_totals(df: DataFrame, staged: RetailTables) -> DataFrame:
    """Add per-order totals of :func:`order_items`, multiplying by each order's row count to avoid a join fan-out."""
    items = with_product_details(staged.items, staged.products, staged.supplies)
    amount_aggs = {
        "order_cost": F.sum("supply_cost"),
        "order_items_subtotal": F.sum("product_price"),
    }
    count_aggs = {
        "count_food_items": F.count_if("is_food_item"),
        "count_drink_items": F.count_if("is_drink_item"),
        "count_order_items": F.count("order_item_id"),
    }
    base_totals = items.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in (amount_aggs | count_aggs).items())
    )
    duplicate_orders = (
        staged.orders.groupBy("order_id")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    multiplier = F.coalesce("copies", F.lit(1))
    order_totals = base_totals.join(duplicate_orders, "order_id", "left").select(
        "order_id",
        *(
            (F.col(name) * multiplier).cast(TOTAL_TYPE).alias(name)
            for name in amount_aggs
        ),
        *((F.col(name) * multiplier).alias(name) for name in count_aggs),
        (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"),
    )
    return lookup_join(df, order_totals, ["order_id"])


def orders(staged: RetailTables) -> DataFrame:
    """Return every order with its item totals (null if it has no items) and its per-customer sequence number."""
    order_by = [F.asc_nulls_last(column) for column in _ORDER_SORT_COLUMNS]
    numbered_orders = add_row_number(
        staged.orders, "customer_id", order_by, "customer_order_number"
    )
    enriched_orders = with_order_item_totals(numbered_orders, staged)
    return enriched_orders.select(
        *enriched_orders.drop("customer_order_number").columns, "customer_order_number"
    )


def lifetime_aggregates(order_count: Column) -> list[Column]:
    """Return the lifetime aggregate expressions for a customer's staged orders, counting them with ``order_count``."""
    return [
        order_count.alias("count_lifetime_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        dollar_total("subtotal_cents").alias("lifetime_spend_pretax"),
        dollar_total("tax_paid_cents").alias("lifetime_tax_paid"),
        dollar_total("order_total_cents").alias("lifetime_spend"),
    ]


def with_customer_type(lifetime_metrics: DataFrame) -> DataFrame:
    """Add ``customer_type``: ``returning`` for customers with more than one order, otherwise ``new``."""
    is_returning = F.col("count_lifetime_orders") > 1
    return lifetime_metrics.withColumn(
        "customer_type", F.when(is_returning, "returning").otherwise("new")
    )


def customers(staged: RetailTables) -> DataFrame:
    """Return every customer with lifetime order and spend metrics (null if they have no orders)."""
    lifetime_metrics = staged.orders.groupBy("customer_id").agg(
        *lifetime_aggregates(F.count_distinct("order_id"))
    )
    return with_customer_type(
        lookup_join(staged.customers, lifetime_metrics, ["customer_id"])
    )
