"""Data quality checks for the retail models, and reports on the rows that fail them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.operators.checks import (
    AcceptedValues,
    Equals,
    NotNull,
    Relationship,
    Unique,
)
from gridgap.operators.joins import lookup_join
from gridgap.retail.marts import TOTAL_TYPE, with_order_item_totals
from gridgap.retail.staging import DRINK_TYPE, FOOD_TYPE
from gridgap.scratch import checkpoint
from gridgap.sources.tables import RetailTables
from gridgap.sources.warehouse import Warehouse

_MODEL_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_locations": "location_id",
    "stg_products": "product_id",
    "stg_supplies": "supply_uuid",
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}

RETAIL_CHECKS = (
    *(
        check(model, key)
        for model, key in _MODEL_KEYS.items()
        for check in (NotNull, Unique)
    ),
    NotNull("stg_order_items", "order_id"),
    Relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
    Relationship("order_items", "order_id", "orders", "order_id"),
    Relationship("orders", "customer_id", "stg_customers", "customer_id"),
    AcceptedValues("customers", "customer_type", ("new", "returning")),
    Equals("stg_orders", "order_total", "subtotal + tax_paid"),
    Equals("orders", "order_total", "subtotal + tax_paid"),
    Equals("orders", "order_items_subtotal", "subtotal"),
    Equals("customers", "lifetime_spend", "lifetime_spend_pretax + lifetime_tax_paid"),
)

_RAW_RELATIONSHIPS = {
    "item_order": Relationship("items", "order_id", "orders", "id"),
    "order_customer": Relationship("orders", "customer", "customers", "id"),
    "item_product": Relationship("items", "sku", "products", "sku"),
    "order_store": Relationship("orders", "store_id", "stores", "id"),
}


def find_duplicate_keys(raw: RetailTables) -> DataFrame:
    """Return duplicate IDs. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    reports = []
    for name, df in {
        "raw_customers": raw.customers,
        "raw_orders": raw.orders,
        "raw_items": raw.items,
    }.items():
        versions = _deduplicate_with_counts(df.where(F.col("id").isNotNull()))
        counts = versions.groupBy(
            F.lit(name).alias("table_name"), F.col("id").alias("key_value")
        ).agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        reports.append(counts.where("row_count > 1"))
    return reduce(DataFrame.union, reports)


def find_invalid_product_types(raw: RetailTables) -> DataFrame:
    """Return product types that are neither food nor drink, with their product and order item counts."""
    item_counts = raw.items.groupBy("sku").agg(F.count("*").alias("lines"))
    invalid_products = raw.products.where(
        ~F.col("type").isin(FOOD_TYPE, DRINK_TYPE)
    ).join(item_counts, "sku", "left")
    return invalid_products.groupBy(F.col("type").alias("product_type")).agg(
        F.count("*").alias("product_count"),
        F.zeroifnull(F.sum("lines")).alias("line_count"),
    )


def find_orphan_keys(raw: RetailTables) -> DataFrame:
    """Return foreign keys with no matching order, customer, product or store, with a row count for each."""
    reports = (
        check.violations(raw._asdict()).select(
            F.lit(name).alias("link"),
            F.col(check.subject).alias("key_value"),
            "row_count",
        )
        for name, check in _RAW_RELATIONSHIPS.items()
    )
    return reduce(DataFrame.union, reports)


def find_amount_violations(staged: RetailTables) -> DataFrame:
    """Return orders whose total is not subtotal plus tax, or whose subtotal is not the sum of their items."""
    rules = {
        "total": (F.col("order_total"), F.col("subtotal") + F.col("tax_paid")),
        "lines": (F.col("subtotal"), F.col("order_items_subtotal")),
    }
    comparisons = (
        F.struct(
            F.lit(name).alias("rule_name"),
            stated.cast(TOTAL_TYPE).alias("stated"),
            computed.cast(TOTAL_TYPE).alias("computed"),
        )
        for name, (stated, computed) in rules.items()
    )
    orders = with_order_item_totals(staged.orders, staged)
    violations = orders.select(
        "order_id", "order_date", F.inline(F.array(*comparisons))
    ).where("stated != computed")
    difference = (
        (F.col("stated") - F.col("computed")).cast(TOTAL_TYPE).alias("difference")
    )
    return violations.select(
        "rule_name", "order_id", "order_date", "stated", "computed", difference
    )


def validate_orders(raw: RetailTables) -> DataFrame:
    """Return each distinct order row with its occurrence count (``copies``) and any quarantine ``reasons``."""
    deduplicated = _deduplicate_with_counts(raw.orders)
    conflicts = (
        deduplicated.groupBy("id")
        .agg(F.count("copies").alias("versions"))
        .where("versions > 1")
    )
    orphan_keys = (
        _RAW_RELATIONSHIPS["order_customer"]
        .violations(raw._asdict())
        .select("customer", F.lit(True).alias("is_unknown"))
    )
    rejection_rules = {
        "null_id": F.col("id").isNull(),
        "conflicting_id": F.col("versions").isNotNull(),
        "unknown_customer": F.col("is_unknown"),
        "total_mismatch": F.col("order_total") != F.col("subtotal") + F.col("tax_paid"),
    }
    reasons = F.nullif(
        F.concat_ws(
            ",",
            *(F.when(condition, name) for name, condition in rejection_rules.items())
        ),
        F.lit(""),
    )
    validated = lookup_join(
        lookup_join(deduplicated, conflicts, ["id"]), orphan_keys, ["customer"]
    ).withColumn("reasons", reasons)
    return validated.select(
        *deduplicated.columns,
        "reasons",
        F.col("reasons").isNotNull().alias("is_quarantined")
    )


def quarantine_orders(raw: RetailTables, warehouse: Warehouse) -> DataFrame:
    """Write validated orders to ``clean_orders`` and ``quarantined_orders`` and return the union of both tables."""
    validated = checkpoint(validate_orders(raw))
    tables = {
        "clean_orders": validated.where("NOT is_quarantined"),
        "quarantined_orders": validated.where("is_quarantined"),
    }
    return reduce(DataFrame.union, warehouse.publish(tables).values())


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
