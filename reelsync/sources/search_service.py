"""Client for an Elasticsearch-compatible search service. Scans and writes run in parallel on the executors."""

import json
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, monotonically_increasing_id

from reelsync.functions.wire import HTTP_OK, is_transient_failure, serialize_bulk_action

JSON = "application/json"
NDJSON = "application/x-ndjson"
SCROLL_LIFETIME = "5m"
MAX_SCROLL_SLICES = 1_024

_CONNECTION_FAULTS = (OSError, HTTPException)


class SearchServiceError(RuntimeError):
    """Raised when a request fails or the service returns an incomplete or inconsistent response."""


class Transport(Protocol):
    """Sends one request and returns the response status and body. Must be picklable, as it is sent to executors."""

    def __call__(
        self, method: str, path: str, body: bytes, content_type: str
    ) -> tuple[int, str]: ...


@dataclass(frozen=True)
class HttpTransport:
    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120

    def __call__(
        self, method: str, path: str, body: bytes, content_type: str
    ) -> tuple[int, str]:
        headers = {**self.headers, "Content-Type": content_type}
        request = Request(
            f"{self.url.rstrip('/')}/{path}", body, headers, method=method
        )
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class SearchService:
    """A search service client with concurrency, batching and retry settings.

    Each running task has one size-limited request in flight. If that would overload the service, set
    `connections` to repartition the work into that many tasks, at the cost of a shuffle.
    """

    transport: Transport
    connections: int | None = None
    page_size: int = 5_000
    actions_per_request: int = 1_000
    bytes_per_request: int = 10 * 1024 * 1024
    attempts: int = 5
    first_pause_seconds: float = 1

    def scan_ids(self, spark: SparkSession, index_name: str) -> DataFrame:
        """Return every document `id` in an index, using one scroll slice per task. A missing index is treated as empty."""
        num_slices = min(
            self.connections or spark.sparkContext.defaultParallelism, MAX_SCROLL_SLICES
        )

        def scan_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for slice_id in (int(value) for batch in batches for value in batch["id"]):
                for ids in self._scroll(index_name, slice_id, num_slices):
                    yield pd.DataFrame({"id": ids})

        return spark.range(num_slices, numPartitions=num_slices).mapInPandas(
            scan_slices, "id STRING"
        )

    def send(self, actions: DataFrame) -> DataFrame:
        """Send (action, index_name, id, document_line) rows, at most one per document, as bulk requests.

        Returns one row per request: (call_id, actions, http_status, response_body). The requests are sent every time
        the result is evaluated, so materialize it once. A retried task resends its partition, which is safe because
        actions are idempotent: each one replaces or deletes a whole document by ID.
        """

        def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for request in self._requests(
                payload for batch in batches for payload in batch["text"]
            ):
                status, response_body = self._call(
                    "POST", "_bulk", b"".join(request), NDJSON
                )
                _require_success("_bulk", status, response_body)
                yield pd.DataFrame(
                    {
                        "actions": [len(request)],
                        "http_status": [status],
                        "response_body": [response_body],
                    }
                )

        if self.connections:
            actions = actions.repartition(self.connections, "index_name", "id")
        payloads_df = actions.select(
            concat(serialize_bulk_action(), lit("\n")).cast("binary").alias("text")
        )
        responses_df = payloads_df.mapInPandas(
            send_partition, "actions INT, http_status INT, response_body STRING"
        )
        return responses_df.select(monotonically_increasing_id().alias("call_id"), "*")

    def _requests(self, payloads: Iterable[bytes]) -> Iterator[list[bytes]]:
        """Batch serialized actions into requests within the count and byte limits. An oversized action is sent alone."""
        request, size = [], 0
        for payload in payloads:
            if request and (
                len(request) >= self.actions_per_request
                or size + len(payload) > self.bytes_per_request
            ):
                yield request
                request, size = [], 0
            request.append(payload)
            size += len(payload)
        if request:
            yield request

    def _scroll(
        self, index_name: str, slice_id: int, num_slices: int
    ) -> Iterator[list[str]]:
        """Yield the IDs in one slice, page by page. A scroll reads a consistent snapshot regardless of index size."""
        query = {"size": self.page_size, "_source": False, "sort": ["_doc"]}
        if num_slices > 1:
            query["slice"] = {"id": slice_id, "max": num_slices}
        page = self._search(
            f"{quote(index_name)}/_search?scroll={SCROLL_LIFETIME}&ignore_unavailable=true",
            query,
        )
        remaining_hits = page["hits"]["total"]["value"]
        try:
            while hits := page["hits"]["hits"]:
                remaining_hits -= len(hits)
                yield [hit["_id"] for hit in hits]
                page = self._search(
                    "_search/scroll",
                    {"scroll": SCROLL_LIFETIME, "scroll_id": page["_scroll_id"]},
                )
        finally:
            self._release(page.get("_scroll_id"))
        if remaining_hits:
            raise SearchServiceError(
                f"The hits of slice {slice_id} of {index_name} don't add up to its total."
            )

    def _release(self, scroll_id: str | None) -> None:
        """Clear a scroll context on a best-effort basis. If this fails, it expires on its own."""
        if scroll_id:
            with suppress(*_CONNECTION_FAULTS):
                self.transport(
                    "DELETE",
                    "_search/scroll",
                    json.dumps({"scroll_id": scroll_id}).encode(),
                    JSON,
                )

    def _search(self, path: str, query: dict) -> dict:
        status, response_body = self._call(
            "POST", path, json.dumps(query).encode(), JSON
        )
        _require_success(path, status, response_body)
        page = json.loads(response_body)
        if page.get("timed_out") or page.get("_shards", {}).get("failed"):
            raise SearchServiceError(
                f"{path} was answered by only a part of the index."
            )
        return page

    def _call(
        self, method: str, path: str, body: bytes, content_type: str
    ) -> tuple[int, str]:
        """Send a request, retrying with exponential backoff if the service is unreachable or overloaded."""
        for attempt in range(self.attempts - 1):
            with suppress(*_CONNECTION_FAULTS):
                status, response_body = self.transport(method, path, body, content_type)
                if not is_transient_failure(status):
                    return status, response_body
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self.transport(method, path, body, content_type)


def _require_success(path: str, status: int, response_body: str) -> None:
    if status != HTTP_OK:
        raise SearchServiceError(f"{path} failed with status {status}: {response_body}")
