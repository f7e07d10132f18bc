"""Send feed requests and store the raw response of every attempt."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridgap.functions.keys import generate_unique_ids
from gridgap.functions.mapping import map_column_values
from gridgap.sources.recordings import replay
from gridgap.sources.schemas import INDICATOR_CODES, SCHEMAS, select_schema_columns
from gridgap.sources.warehouse import Warehouse
from gridgap.sources.web import Transport, fetch, http_get

PAYLOADS_TABLE = "feed_payloads"

# Takes requests with url and timeout columns, plus the attempt number. Adds fetched_at, status, body and error.
Sender = Callable[[DataFrame, int], DataFrame]

# Request timeout per feed.
TIMEOUT_SECONDS = {"indicator": 15.0, "weather": 30.0, "displacement": 20.0}

# Display name stored with each indicator's rows.
INDICATOR_NAMES = {
    INDICATOR_CODES["electricity_access_pct"]: "People with electric power, percent",
    INDICATOR_CODES["poverty_rate"]: "People under the poverty line, percent",
    INDICATOR_CODES["population"]: "Residents",
    INDICATOR_CODES["gdp_per_capita"]: "Output per resident, dollars",
}


def make_network_sender(transport: Transport = http_get, tasks: int = 8) -> Sender:
    """Return a sender that distributes requests across ``tasks`` parallel tasks."""
    return lambda requests_df, _: fetch(requests_df, transport, tasks)


def make_replay_sender(recordings_df: DataFrame) -> Sender:
    """Return a sender that replays recorded responses."""
    return lambda requests_df, attempt: replay(requests_df, recordings_df, attempt)


def fetch_and_store_payloads(
    manifest_df: DataFrame, warehouse: Warehouse, send: Sender, attempt: int = 1
) -> DataFrame:
    """Send the manifest's requests, append the attempts to ``feed_payloads`` and return the stored rows.

    Response bodies are stored raw, so a load can be rerun or corrected without calling the providers again.
    """
    warehouse.create(PAYLOADS_TABLE, SCHEMAS[PAYLOADS_TABLE])
    attempts_df = send(
        manifest_df.withColumn("timeout", map_column_values("feed", TIMEOUT_SECONDS)),
        attempt,
    )
    metadata_columns = {
        "payload_id": generate_unique_ids(
            warehouse.greatest(PAYLOADS_TABLE, "payload_id")
        ),
        "indicator_name": map_column_values("indicator_code", INDICATOR_NAMES),
    }
    payloads_df = select_schema_columns(
        attempts_df.withColumns(metadata_columns), SCHEMAS[PAYLOADS_TABLE]
    )
    return warehouse.append(PAYLOADS_TABLE, payloads_df, rising=["payload_id"])
