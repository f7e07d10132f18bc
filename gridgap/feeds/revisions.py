"""Maintain the table of current indicator values by upserting provider revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.feeds.decode import ARRIVAL_ORDER, INDICATOR, decode
from gridgap.operators.latest import last_per_key
from gridgap.sources.schemas import LOAD_ORDER
from gridgap.sources.warehouse import Warehouse

CURRENT_INDICATORS_TABLE = "current_indicators"
_MERGE_KEYS = ["country_code", "indicator_code", "year"]


def upsert_revisions(
    payloads_df: DataFrame, indicators_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest fetched value for each key and return the stored table.

    The first run seeds the table with the latest raw record per key in ``indicators_df``. Rows are never deleted.
    ``previous_value`` and ``change_type`` record how the most recent upsert affected each row.
    """
    if warehouse.exists(CURRENT_INDICATORS_TABLE):
        current_df = warehouse.read(CURRENT_INDICATORS_TABLE)
    else:
        current_df = last_per_key(
            indicators_df.select(*_MERGE_KEYS, "value", *LOAD_ORDER),
            _MERGE_KEYS,
            LOAD_ORDER,
        )
    fetched_df = (
        decode(payloads_df, INDICATOR)
        .select(*_MERGE_KEYS, "value", *ARRIVAL_ORDER)
        .dropna(subset=_MERGE_KEYS)
    )
    latest_df = last_per_key(fetched_df, _MERGE_KEYS, ARRIVAL_ORDER)
    change_type = (
        F.when(F.col("previous_value").isNull(), "inserted")
        .when(F.col("value") != F.col("previous_value"), "updated")
        .otherwise("unchanged")
    )
    joined_df = current_df.select(
        *_MERGE_KEYS, F.col("value").alias("previous_value")
    ).join(latest_df, _MERGE_KEYS, "full")
    value = F.coalesce("value", "previous_value").alias("value")
    merged_df = joined_df.select(
        *_MERGE_KEYS, value, "previous_value", change_type.alias("change_type")
    )
    return warehouse.replace(CURRENT_INDICATORS_TABLE, merged_df)
