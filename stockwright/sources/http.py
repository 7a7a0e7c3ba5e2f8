"""Fetch a DataFrame of URLs over HTTP, with concurrent requests in each task."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.staging import parallelism

# Takes a URL and a timeout in seconds. Returns the status code and body, or raises OSError.
Transport = Callable[[str, float], tuple[int, bytes]]

RETRYABLE_STATUSES = frozenset({429, 500, 502, 503, 504})

_RESPONSE_SCHEMA = pa.schema(
    [("http_status", pa.int32()), ("payload", pa.binary()), ("error", pa.string())]
)


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request. Non-HTTP(S) schemes are rejected so that input data cannot read local files."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP address")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read()


@dataclass(frozen=True)
class FetchConfig:
    """HTTP fetch settings. Partners receive at most ``tasks * threads`` concurrent requests."""

    transport: Transport = http_get
    timeout: float = 30.0
    attempts: int = 3
    first_pause: float = 1.0
    threads: int = 8
    tasks: int | None = None

    def fetch(self, requests_df: DataFrame, url_column: str) -> DataFrame:
        """Add ``http_status`` and ``payload`` to each row, or ``error`` if no response was received.

        Every action on the result resends the requests, so materialize it once.
        """

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = self.threads * 4
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for start in range(0, len(batch), chunk_size):
                        chunk = batch[start : start + chunk_size]
                        responses = list(
                            pool.map(self._answer, chunk[url_column].to_pylist())
                        )
                        columns = (
                            chunk.columns
                            + pa.RecordBatch.from_pylist(
                                responses, _RESPONSE_SCHEMA
                            ).columns
                        )
                        yield pa.record_batch(
                            columns, names=chunk.schema.names + _RESPONSE_SCHEMA.names
                        )

        repartitioned_df = requests_df.repartition(
            self.tasks or parallelism(requests_df.sparkSession)
        )
        schema = f"{requests_df.schema.toDDL()}, http_status int, payload binary, error string"
        return repartitioned_df.mapInArrow(fetch_batches, schema)

    def _answer(self, url: str) -> dict:
        response = {}
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout)
            except ValueError as error:
                return {"error": str(error)}
            except (OSError, HTTPException) as error:
                response = {"error": f"{type(error).__name__}: {error}"}
                continue
            response = {"http_status": status, "payload": body}
            if status not in RETRYABLE_STATUSES:
                break
        return response
