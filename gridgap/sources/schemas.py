"""Explicit schemas for the raw tables. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "countries": "code string, iso3 string, name string, lat double, lon double",
    "weather_sites": "code string, name string, city string, lat double, lon double",
    "feed_payloads": (
        "payload_id bigint, feed string, country_code string, country_name string, city string, "
        "indicator_code string, indicator_name string, fetched_at timestamp_ntz, status int, "
        "body string, error string"
    ),
    "feed_recordings": (
        "recording_id bigint, url string, recorded_at timestamp_ntz, elapsed_ms bigint, status int, body string, "
        "error string"
    ),
    "raw_indicators": (
        "id bigint, country_code string, country_name string, indicator_code string, "
        "indicator_name string, year int, value double, ingested_at timestamp_ntz"
    ),
    "raw_climate": (
        "id bigint, country_code string, country_name string, city string, date date, "
        "solar_irradiance_wm2 double, max_temp_c double, precipitation_mm double, wind_speed_ms double, "
        "ingested_at timestamp_ntz"
    ),
    "raw_displacement": (
        "id bigint, country_code string, country_name string, year int, refugees bigint, "
        "asylum_seekers bigint, idps bigint, stateless bigint, total_displaced bigint, "
        "ingested_at timestamp_ntz"
    ),
    "raw_customers": "id string, name string",
    "raw_orders": (
        "id string, customer string, ordered_at timestamp_ntz, store_id string, subtotal bigint, "
        "tax_paid bigint, order_total bigint"
    ),
    "raw_items": "id string, order_id string, sku string",
    "raw_stores": "id string, name string, opened_at timestamp_ntz, tax_rate double",
    "raw_products": "sku string, name string, type string, price bigint, description string",
    "raw_supplies": "id string, name string, cost bigint, perishable boolean, sku string",
}

# Default partition expression per warehouse table. Can be overridden when the table is created.
PARTITIONS = {"raw_climate": "year(date)"}

COUNTRY_YEAR_KEY = ("country_code", "year")
SITE_KEY = ("country_code", "city")
SITE_DAY_KEY = (*SITE_KEY, "date")
WEATHER_MEASURES = (
    "solar_irradiance_wm2",
    "max_temp_c",
    "precipitation_mm",
    "wind_speed_ms",
)
DISPLACED_GROUPS = ("refugees", "asylum_seekers", "idps", "stateless")

# Columns that order the rows of a raw energy table from oldest to newest.
LOAD_ORDER = ("ingested_at", "id")

# Maps each indicator column used in scoring to the provider's indicator code.
INDICATOR_CODES = {
    "electricity_access_pct": "EG.ELC.ACCS.ZS",
    "poverty_rate": "SI.POV.DDAY",
    "population": "SP.POP.TOTL",
    "gdp_per_capita": "NY.GDP.PCAP.CD",
}


def select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, since partition discovery moves or adds partition columns."""
    column_names = StructType.fromDDL(schema).names
    return df if df.columns == column_names else df.select(*column_names)
