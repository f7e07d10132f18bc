"""Retail datasets, each computed from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridgap.retail import analyses, marts, quality, staging
from gridgap.sources.tables import RetailTables, read_table
from gridgap.sources.warehouse import Warehouse


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers with columns renamed to match the marts."""
    return staging.stage_customers(read_table(spark, data_dir, "raw_customers"))


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with an order date and amounts in both cents and dollars."""
    return staging.stage_orders(read_table(spark, data_dir, "raw_orders"))


def staged_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order items with columns renamed to match the marts."""
    return staging.stage_order_items(read_table(spark, data_dir, "raw_items"))


def products_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the product catalogue."""
    return _materialize(
        "products", staging.stage_products(read_table(spark, data_dir, "raw_products"))
    )


def locations_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return stores with their tax rate and opening date."""
    return _materialize(
        "locations", staging.stage_locations(read_table(spark, data_dir, "raw_stores"))
    )


def supplies_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each product's supplies and their cost."""
    return _materialize(
        "supplies", staging.stage_supplies(read_table(spark, data_dir, "raw_supplies"))
    )


def order_items_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return order items with order date, product details and supply cost."""
    return _materialize(
        "order_items", marts.order_items(_read_staged_tables(spark, data_dir))
    )


def orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return orders with cost, food and drink mix and per-customer sequence number."""
    return _materialize("orders", marts.orders(_read_staged_tables(spark, data_dir)))


def customers_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return customers with their lifetime orders and spend."""
    return _materialize(
        "customers", marts.customers(_read_staged_tables(spark, data_dir))
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer, order and order item IDs, and whether their rows conflict."""
    return quality.find_duplicate_keys(RetailTables.read(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product types that are neither food nor drink, with the number of affected order items."""
    return quality.find_invalid_product_types(RetailTables.read(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys with no matching order, customer, product or store."""
    return quality.find_orphan_keys(RetailTables.read(spark, data_dir))


def order_amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose amounts do not reconcile, with the difference."""
    return quality.find_amount_violations(_read_staged_tables(spark, data_dir))


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deduplicated orders into clean and quarantined tables and return the union of both."""
    return quality.quarantine_orders(
        RetailTables.read(spark, data_dir), Warehouse.scratch(spark)
    )


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and margins per product."""
    return analyses.product_margins(_read_staged_tables(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return analyses.cohort_retention(_read_staged_tables(spark, data_dir))


def store_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts per store, by month and overall."""
    return analyses.store_customers(staged_orders(spark, data_dir))


def _read_staged_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    return staging.stage_tables(RetailTables.read(spark, data_dir))


def _materialize(table_name: str, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).replace(table_name, df)
