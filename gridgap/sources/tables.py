"""Readers for a data directory containing one ``<table>.parquet`` file or directory per raw table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from gridgap.operators.skew import ensure_min_parallelism
from gridgap.sources.files import Location
from gridgap.sources.schemas import SCHEMAS, select_schema_columns
from gridgap.sources.warehouse import Warehouse

ENERGY_TABLES = ("raw_indicators", "raw_climate", "raw_displacement")
RETAIL_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_items",
    "raw_stores",
    "raw_products",
    "raw_supplies",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of raw table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return select_schema_columns(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)),
        SCHEMAS[name],
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feed_payloads`` with enough parallelism for decoding.

    JSON compresses well, so even a small file can be expensive to decode.
    """
    return ensure_min_parallelism(read_table(spark, data_dir, "feed_payloads"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table's existing and future files as a stream. By default, a micro-batch reads all new files."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        path = table_path(data_dir, "{" + name + "}")
    # By default Spark would skip a file that is restored or copied in with a modification time over a week old.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return select_schema_columns(reader.parquet(path), SCHEMAS[name])


def attach_tables(warehouse: Warehouse, data_dir: str, names: Iterable[str]) -> None:
    """Create missing raw tables backed by the files in a data directory. The files are not copied or modified."""
    for name in names:
        warehouse.create(name, SCHEMAS[name], table_path(data_dir, name))


class EnergyTables(NamedTuple):
    """The three raw tables that the scores are built from."""

    indicators: DataFrame
    climate: DataFrame
    displacement: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> EnergyTables:
        """Read the energy tables from a data directory."""
        return cls(*(read_table(spark, data_dir, name) for name in ENERGY_TABLES))

    def where(self, condition: Column) -> EnergyTables:
        """Apply the same filter to all three tables."""
        return EnergyTables(*(table.where(condition) for table in self))


class RetailTables(NamedTuple):
    """The six raw tables that the retail marts are built from."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    stores: DataFrame
    products: DataFrame
    supplies: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RetailTables:
        """Read the retail tables from a data directory."""
        return cls(*(read_table(spark, data_dir, name) for name in RETAIL_TABLES))
