"""Replay recorded HTTP responses to test or reproduce a fetch without calling the providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridgap.functions.times import utc_now
from gridgap.operators.joins import lookup_join


def replay(requests: DataFrame, recordings: DataFrame, attempt: int = 1) -> DataFrame:
    """Simulate :func:`gridgap.sources.web.fetch` using recorded responses.

    Each ``url`` gets recording number ``attempt``, ordered by ``recorded_at`` and ``recording_id``, or its last one if
    there are fewer. A request gets an ``error`` instead if its recording is missing or exceeded its ``timeout``.
    """
    attempt_number = F.row_number().over(
        Window.partitionBy("url").orderBy("recorded_at", "recording_id")
    )
    eligible_df = recordings.withColumn("turn", attempt_number).where(
        F.col("turn") <= attempt
    )
    response = F.struct("elapsed_ms", "status", "body", "error")
    responses_df = eligible_df.groupBy("url").agg(
        F.max_by(response, "turn").alias("call")
    )
    is_timeout = F.col("call.elapsed_ms") > F.col("timeout") * 1000
    replay_error = F.when(F.col("call").isNull(), "no recording of this address").when(
        is_timeout, "timed out"
    )
    return lookup_join(requests, responses_df, ["url"]).select(
        *requests.columns,
        utc_now().alias("fetched_at"),
        *(
            F.when(replay_error.isNull(), F.col("call")[name]).alias(name)
            for name in ("status", "body")
        ),
        F.coalesce(replay_error, "call.error").alias("error"),
    )
