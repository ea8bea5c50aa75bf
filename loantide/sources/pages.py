"""Sources of paginated loan API responses: recorded Parquet data or the live API."""

from __future__ import annotations

import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loantide.operators.combine import union_by_name
from loantide.plans.pages import MAX_ATTEMPTS, select_page_responses, parse_responses
from loantide.schemas import API_PAGES
from loantide.session import configure
from loantide.sources.inputs import read_parquet
from loantide.sources.table import Table

# Requests one page and returns its HTTP status and body. Raises OSError if there is no response.
Fetch = Callable[[int], tuple[int, str]]


class PageSource(Protocol):
    """A source of API responses with the ``API_PAGES`` schema."""

    def responses(self, spark: SparkSession) -> DataFrame:
        """Return one row per page fetch attempt."""


@dataclass(frozen=True)
class RecordedPages:
    """A page source backed by responses previously recorded as Parquet."""

    path: str

    def responses(self, spark: SparkSession) -> DataFrame:
        """Read all recorded fetch attempts."""
        return read_parquet(spark, self.path, API_PAGES)


@dataclass(frozen=True)
class HttpFetch:
    """Requests ``url`` with the page number added to ``parameters``."""

    url: str
    parameters: Mapping[str, object] = field(
        default_factory=lambda: {"status": "funded", "per_page": 100}
    )
    timeout_seconds: float = 10

    def __call__(self, page: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({**self.parameters, "page": page})
        request = urllib.request.Request(
            f"{self.url}?{query}", headers={"Accept": "application/json"}
        )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LivePages:
    """A page source for one run against the live API, using ``connections`` parallel tasks.

    The page count is unknown, so pages are requested in batches of ``wave`` until a batch contains an
    empty or failed page, or ``last_page`` is reached. Each batch is persisted to the table at ``recording``
    before it is used, so a restarted run reuses the stored responses instead of refetching them.
    """

    fetch: Fetch
    run_id: int
    recording: str
    last_page: int | None = None
    wave: int = 256
    connections: int = 8
    backoff_seconds: float = 1

    def responses(self, spark: SparkSession) -> DataFrame:
        """Fetch and record the pages, then return all fetch attempts of this run."""
        responses_table = Table(configure(spark), self.recording, API_PAGES)
        batch_dfs = []
        for start_page in itertools.count(1, self.wave):
            end_page = (
                start_page + self.wave
                if self.last_page is None
                else min(start_page + self.wave, self.last_page + 1)
            )
            label = f"run-{self.run_id}-page-{start_page}"
            pages_df = spark.range(start_page, end_page, numPartitions=self.connections)
            responses_table.append(
                pages_df.mapInArrow(self._fetch_pages, API_PAGES), label
            )
            batch_dfs.append(responses_table.written_as(label))
            if (
                select_page_responses(parse_responses(batch_dfs[-1]))
                .where("filled")
                .count()
                < self.wave
            ):
                return union_by_name(*batch_dfs)

    def _fetch_pages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch a task's consecutive pages. Stop at an empty or failed page, since later ones are never read."""
        for batch in batches:
            for page in batch["id"].to_pylist():
                attempts, payload = self._fetch_page(page)
                yield pa.RecordBatch.from_pylist(attempts, to_arrow_schema(API_PAGES))
                if not (payload and payload.get("loans")):
                    return

    def _fetch_page(self, page: int) -> tuple[list[dict], dict | None]:
        attempts = []
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempts:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
            try:
                status, body = self.fetch(page)
            except (OSError, HTTPException):
                status, body = None, None
            values = (
                self.run_id,
                page,
                attempt,
                datetime.now(timezone.utc),
                status,
                body,
            )
            attempts.append(dict(zip(API_PAGES.names, values)))
            payload = (
                _parse_json_object(body)
                if status is not None and status < 400
                else None
            )
            if payload is not None:
                return attempts, payload
        return attempts, None


def _parse_json_object(body: str) -> dict | None:
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None
