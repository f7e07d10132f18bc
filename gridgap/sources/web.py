"""An HTTP source: the executors send the requests that a DataFrame lists."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Takes an address and a timeout in seconds, and returns status and body. Raises if there is no answer.
Transport = Callable[[str, float], tuple[int, str]]

_MAX_BUFFERED_RESPONSES = 256
# Characters that have a meaning in an address, the sign of an escape among them. All others are escaped for sending.
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """The default transport. An error status is an answer like any other; a ``file:`` address reads a saved one."""
    try:
        response = urlopen(
            Request(
                quote(url, _URL_SAFE_CHARS), headers={"Accept": "application/json"}
            ),
            timeout=timeout,
        )
    except HTTPError as refusal:
        response = refusal
    with response:
        return response.status or 200, response.read().decode("utf-8", errors="replace")


def fetch(
    requests: DataFrame,
    transport: Transport = http_get,
    tasks: int = 8,
    threads: int = 4,
) -> DataFrame:
    """Send each row's ``url`` with its ``timeout`` and add ``fetched_at``, ``status``, ``body`` and ``error``.

    A request without an answer gets an ``error`` and does not stop the others. At most ``tasks`` times
    ``threads`` requests are open at once. Every action sends them again, so store the result before use.
    """
    added = StructType.fromDDL(
        "fetched_at timestamp_ntz, status int, body string, error string"
    )

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                    sent = batch.iloc[start : start + _MAX_BUFFERED_RESPONSES]
                    answers = list(
                        pool.map(
                            partial(_send_request, transport),
                            sent["url"],
                            sent["timeout"],
                        )
                    )
                    yield sent.join(
                        pd.DataFrame(answers, sent.index, added.names).astype(
                            {"status": "Int32"}
                        )
                    )

    spread = requests.repartition(tasks, "url")
    return spread.mapInPandas(send_all, StructType([*requests.schema, *added]))


def _send_request(
    transport: Transport, url: str, timeout: float
) -> tuple[pd.Timestamp, int | None, str | None, str | None]:
    status = body = error = None
    try:
        status, body = transport(url, timeout)
    except Exception as failure:
        error = str(failure) or type(failure).__name__
    return pd.Timestamp.now("UTC").tz_localize(None), status, body, error
