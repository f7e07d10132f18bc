"""Row-level validation that flags raw retail rows that would fail a data quality check on the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.keys import generate_surrogate_key
from gridgap.operators.joins import lookup_join
from gridgap.retail.staging import ORDER_AMOUNT_COLUMNS
from gridgap.scratch import scratch_table
from gridgap.session import run_concurrently
from gridgap.sources.tables import RetailTables


def validate_tables(raw: RetailTables) -> dict[str, DataFrame]:
    """Return deduplicated customers, orders, items and supplies, keyed by table name, with a rejection ``reason``.

    Rules run in three stages, each on the rows that passed the earlier ones: keys must be non-null and unique; orders
    must reconcile and reference a valid customer; items must reference a valid order. ``reason`` is the first rule
    that a row violates, or null if the row is valid.
    """
    customers, orders, items = run_concurrently(
        raw.orders.sparkSession,
        lambda: scratch_table(_validate_keys(raw.customers, F.col("id"))),
        lambda: scratch_table(_validate_keys(raw.orders, F.col("id"))),
        lambda: scratch_table(_validate_keys(raw.items, F.col("id"))),
    )
    priced_items = lookup_join(
        filter_valid_rows(items), raw.products.select("sku", "price"), ["sku"]
    )
    item_totals = priced_items.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("price").alias("line_sum")
    )
    enriched_orders = lookup_join(
        lookup_join(orders, _get_valid_ids(customers, "customer"), ["customer"]),
        item_totals,
        ["id"],
    )
    order_rejection_rules = {
        "null_amount": F.exists(
            F.array(*ORDER_AMOUNT_COLUMNS), lambda amount: amount.isNull()
        ),
        "total_mismatch": F.col("order_total") != F.col("subtotal") + F.col("tax_paid"),
        "unknown_customer": F.col("customer").isNotNull() & F.col("is_kept").isNull(),
        "subtotal_mismatch": F.col("subtotal") != F.col("line_sum"),
    }
    orders = scratch_table(
        _with_rejection_reason(enriched_orders, order_rejection_rules).select(
            *orders.columns
        )
    )

    enriched_items = lookup_join(
        items, _get_valid_ids(orders, "order_id"), ["order_id"]
    )
    return {
        "raw_customers": customers,
        "raw_orders": orders,
        "raw_items": _with_rejection_reason(
            enriched_items, {"unknown_order": F.col("is_kept").isNull()}
        ).select(*items.columns),
        "raw_supplies": _validate_keys(
            raw.supplies, generate_surrogate_key("id", "sku")
        ),
    }


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the ``reason`` column."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def _validate_keys(df: DataFrame, key: Column) -> DataFrame:
    keyed = df.distinct().withColumns(
        {"key": key, "reason": F.lit(None).cast("string")}
    )
    duplicate_keys = keyed.groupBy("key").count().where(F.col("count") > 1)
    rejection_rules = {
        "null_id": F.col("key").isNull(),
        "conflicting_id": F.col("count").isNotNull(),
    }
    return _with_rejection_reason(
        lookup_join(keyed, duplicate_keys, ["key"]), rejection_rules
    ).select(*df.columns, "reason")


def _get_valid_ids(validated: DataFrame, alias: str) -> DataFrame:
    return filter_valid_rows(validated).select(
        F.col("id").alias(alias), F.lit(True).alias("is_kept")
    )


def _with_rejection_reason(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return df.withColumn(
        "reason",
        F.coalesce(
            "reason", *(F.when(condition, name) for name, condition in rules.items())
        ),
    )
