"""Incremental loading and small-file compaction for the weather history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.scratch import new_scratch_path
from gridgap.session import UNSORTED_WRITES, with_session_settings
from gridgap.sources.files import Location
from gridgap.sources.schemas import SCHEMAS, SITE_KEY
from gridgap.sources.warehouse import COMPRESSION, Warehouse


def replay_loads(climate: DataFrame, warehouse: Warehouse) -> None:
    """Append weather data to ``raw_climate`` as one load per ``ingested_at`` month, oldest first."""
    loads_df = with_session_settings(
        climate.withColumn("load", _load_month()), UNSORTED_WRITES
    )
    spark = loads_df.sparkSession
    schema = SCHEMAS["raw_climate"]
    # Partition the input once to avoid a full scan for each load.
    staging_dir = Location(spark, new_scratch_path(warehouse.spark))
    loads_df.write.partitionBy("load").parquet(
        staging_dir.path, compression=COMPRESSION
    )
    warehouse.create("raw_climate", schema)
    for partition in staging_dir.matches("load=*"):
        warehouse.append(
            "raw_climate",
            spark.read.schema(schema).parquet((staging_dir / partition).path),
        )


def maintain(warehouse: Warehouse, table: str) -> list[str]:
    """Compact a table's small files, and return the superseded directories left for its owner to expire.

    Superseded directories written by this run are deleted. An interruption at any point leaves the table complete.
    """
    warehouse.compact(table)
    warehouse.discard_own_superseded(table)
    return warehouse.superseded(table)


def yearly_inventory(climate: DataFrame) -> DataFrame:
    """Return row, site, load and file counts, date range, max id and last ingestion time per year, including null."""
    with_file_df = climate.withColumn("file", F.input_file_name())
    groups = with_file_df.groupBy(
        F.year("date").alias("year"),
        F.struct(*SITE_KEY).alias("site"),
        _load_month().alias("load"),
        "file",
    )
    partial_stats = groups.agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.max("id").alias("id"),
        F.max("ingested_at").alias("ingested_at"),
    )
    return partial_stats.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("site").alias("site_count"),
        F.count_distinct("load").alias("load_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.max("id").alias("max_id"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct("file").alias("file_count"),
    )


def _load_month() -> Column:
    return F.trunc(F.to_date("ingested_at"), "month")
