"""The retail warehouse: six staging views and six materialized marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridgap.operators.checks import require_passed, run_checks
from gridgap.retail import marts
from gridgap.retail.quality import RETAIL_CHECKS
from gridgap.retail.screening import filter_valid_rows, validate_tables
from gridgap.retail.staging import STAGING_VIEWS
from gridgap.sources.tables import RETAIL_TABLES, RetailTables
from gridgap.sources.warehouse import Release, Warehouse

RETAIL_MODELS = (
    *STAGING_VIEWS,
    "locations",
    "products",
    "supplies",
    "order_items",
    "orders",
    "customers",
)
REPORT_TABLE = "retail_quality_report"


def build_retail_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all twelve models from the warehouse's raw tables without validation, and publish them together."""
    with warehouse.release() as release:
        return _add_models(release, sources={})


def check_retail_models(models: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Run the retail data quality checks, write the report, and raise an error if any check fails."""
    require_passed(warehouse.replace(REPORT_TABLE, run_checks(models, RETAIL_CHECKS)))


def run_retail(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the models from the valid raw rows, and publish them only if they pass all checks.

    Valid rows are written to ``<table>_kept``. Invalid rows go to ``<table>_quarantine`` with a rejection reason.
    """
    validated_tables = validate_tables(
        RetailTables(*map(warehouse.read, RETAIL_TABLES))
    )
    with warehouse.release() as release:
        quarantine_tables = {
            f"{name}_quarantine": df.dropna(subset="reason")
            for name, df in validated_tables.items()
        }
        release.add(
            {
                f"{name}_kept": filter_valid_rows(df)
                for name, df in validated_tables.items()
            }
            | quarantine_tables
        )
        models = _add_models(
            release, sources={name: f"{name}_kept" for name in validated_tables}
        )
        check_retail_models(models, warehouse)
    return models


def _add_models(release: Release, sources: Mapping[str, str]) -> dict[str, DataFrame]:
    """Add the models, dimensions first because other marts read them. ``sources`` maps raw tables to replacements."""
    views = release.add(
        {
            name: view._replace(source=sources.get(view.source, view.source))
            for name, view in STAGING_VIEWS.items()
        }
    )
    staged = RetailTables(*views.values())
    dimensions = release.add(
        {
            "locations": staged.stores,
            "products": staged.products,
            "supplies": staged.supplies,
        }
    )
    inputs = staged._replace(
        products=dimensions["products"], supplies=dimensions["supplies"]
    )
    facts = release.add(
        {
            "order_items": marts.order_items(inputs),
            "orders": marts.orders(inputs),
            "customers": marts.customers(inputs),
        }
    )
    return views | dimensions | facts
