"""Retail staging models that standardize column names, dollar amounts and dates without filtering any rows.

The models are defined as SQL views so that a warehouse can persist them for other sessions.
"""

from pyspark.sql import DataFrame

from gridgap.functions.keys import generate_surrogate_key_sql
from gridgap.sources.tables import RetailTables
from gridgap.sources.warehouse import View

# The product types that the catalogue uses for food and for drink.
FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"

ORDER_AMOUNT_COLUMNS = ("subtotal", "tax_paid", "order_total")

_CENTS_TO_DOLLARS_SQL = "CAST({} * 0.01 AS DECIMAL(16, 2)) AS {}"

STAGING_VIEWS = {
    "stg_customers": View(
        "raw_customers", ["id AS customer_id", "name AS customer_name"]
    ),
    "stg_orders": View(
        "raw_orders",
        [
            "id AS order_id",
            "store_id AS location_id",
            "customer AS customer_id",
            *(f"{column} AS {column}_cents" for column in ORDER_AMOUNT_COLUMNS),
            *(
                _CENTS_TO_DOLLARS_SQL.format(column, column)
                for column in ORDER_AMOUNT_COLUMNS
            ),
            "to_date(ordered_at) AS order_date",
        ],
    ),
    "stg_order_items": View(
        "raw_items", ["id AS order_item_id", "order_id", "sku AS product_id"]
    ),
    "stg_locations": View(
        "raw_stores",
        [
            "id AS location_id",
            "name AS location_name",
            "tax_rate",
            "to_date(opened_at) AS opened_date",
        ],
    ),
    "stg_products": View(
        "raw_products",
        [
            "sku AS product_id",
            *(
                f"{column} AS product_{column}"
                for column in ("name", "type", "description")
            ),
            _CENTS_TO_DOLLARS_SQL.format("price", "product_price"),
            f"type <=> '{FOOD_TYPE}' AS is_food_item",
            f"type <=> '{DRINK_TYPE}' AS is_drink_item",
        ],
    ),
    "stg_supplies": View(
        "raw_supplies",
        [
            f"{generate_surrogate_key_sql('id', 'sku')} AS supply_uuid",
            "id AS supply_id",
            "sku AS product_id",
            "name AS supply_name",
            _CENTS_TO_DOLLARS_SQL.format("cost", "supply_cost"),
            "perishable AS is_perishable_supply",
        ],
    ),
}


def stage_customers(customers: DataFrame) -> DataFrame:
    """Stage customers with their ID and name."""
    return _apply_staging_view("stg_customers", customers)


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage orders with an order date and amounts in both cents and dollars."""
    return _apply_staging_view("stg_orders", orders)


def stage_order_items(items: DataFrame) -> DataFrame:
    """Stage order items, with one row per unit sold."""
    return _apply_staging_view("stg_order_items", items)


def stage_locations(stores: DataFrame) -> DataFrame:
    """Stage stores with their tax rate and opening date."""
    return _apply_staging_view("stg_locations", stores)


def stage_products(products: DataFrame) -> DataFrame:
    """Stage products with their price in dollars and non-null food and drink flags."""
    return _apply_staging_view("stg_products", products)


def stage_supplies(supplies: DataFrame) -> DataFrame:
    """Stage supplies with a surrogate key on supply ID and SKU, since products can share a supply."""
    return _apply_staging_view("stg_supplies", supplies)


def stage_tables(raw: RetailTables) -> RetailTables:
    """Stage all six retail tables."""
    return RetailTables(*map(_apply_staging_view, STAGING_VIEWS, raw))


def _apply_staging_view(view: str, raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*STAGING_VIEWS[view].select)
