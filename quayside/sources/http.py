"""Web requests made from tasks, with bounded retries and limits on how hard a service is pressed."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import batched, count
from typing import NamedTuple
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.errors import ServiceError
from quayside.session import checkpoint_rows

# Takes a URL and returns the status, None on a timeout, and the body. It is pickled and called inside tasks.
Connection = Callable[[str], tuple[int | None, str | None]]

_RESPONSES_PER_BATCH = 64


class Reply(NamedTuple):
    """The last answer to a request. It is usable if it has status 200 and a JSON ``document`` that is no error."""

    status: int | None
    body: str | None
    attempts: int
    is_usable: bool = False
    document: object = None

    @classmethod
    def of(cls, status: int | None, body: str | None, attempts: int) -> "Reply":
        """Parse what a connection returned. Services also report errors in a body under status 200."""
        if status == 200:
            with suppress(ValueError):
                document = json.loads(body or "")
                if not (isinstance(document, dict) and document.get("error")):
                    return cls(status, body, attempts, True, document)
        return cls(status, body, attempts)


def add_query_parameters(url: str, parameters: Mapping[str, object]) -> str:
    """The URL with more query parameters; those that are None are left out."""
    given = {name: value for name, value in parameters.items() if value is not None}
    return (
        url + ("&" if "?" in url else "?") + urlencode(given, quote_via=quote)
        if given
        else url
    )


@dataclass(frozen=True)
class HttpConnection:
    """A real connection. Credentials go in ``headers``."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        if not url.startswith(("https://", "http://")):
            raise ValueError("Only http and https addresses can be fetched")
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class Client:
    """How to call a service. ``max_concurrent`` and ``requests_per_second`` hold for a whole job, not per task."""

    connection: Connection = HttpConnection()
    attempts: int = 4
    backoff_seconds: float = 1.0
    max_concurrent: int = 8
    requests_per_second: float | None = None

    def get(self, url: str) -> Reply:
        """Ask until the answer is usable, is a refusal that repeating will not cure, or the attempts are used up."""
        for attempt in count(1):
            reply = Reply.of(*self._paced(url), attempt)
            worth_repeating = (
                reply.status in (None, 200, 408, 429) or reply.status >= 500
            )
            if reply.is_usable or not worth_repeating or attempt >= self.attempts:
                return reply
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))

    def require(self, url: str) -> Reply:
        """As ``get``, but fail without a usable answer."""
        reply = self.get(url)
        if not reply.is_usable:
            address = url.partition("?")[0]
            raise ServiceError(
                f"No usable answer from {address} in {reply.attempts} attempts (status {reply.status})"
            )
        return reply

    def call_for_each(
        self, requests: DataFrame, call: Callable[[dict], Iterable[dict]], added: str
    ) -> DataFrame:
        """Run ``call`` on each request row, in at most ``max_concurrent`` tasks, adding the DDL columns it yields.

        Each task asks in the order of the rows' values, which a service's caches and indexes favour. The answers are
        stored at once, so that later steps and lost executors do not repeat the calls.
        """
        schema = StructType([*requests.schema, *StructType.fromDDL(added)])
        arrow_schema = to_arrow_schema(schema)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            answers = (row | answer for row in rows for answer in call(row))
            for some in batched(answers, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

        in_order = requests.repartition(self.max_concurrent).sortWithinPartitions(
            *requests.columns
        )
        return checkpoint_rows(in_order.mapInArrow(run, schema))

    def fetch(self, requests: DataFrame, required: bool = False) -> DataFrame:
        """Replace ``url`` by ``status``, ``body`` and ``attempts``. If ``required``, one failure fails all."""

        def call(request: dict) -> Iterator[dict]:
            yield (self.require if required else self.get)(request["url"])._asdict()

        return self.call_for_each(
            requests, call, "status int, body string, attempts int"
        ).drop("url")

    def _paced(self, url: str) -> tuple[int | None, str | None]:
        started = time.monotonic()
        answer = self.connection(url)
        interval = (
            self.max_concurrent / self.requests_per_second
            if self.requests_per_second
            else 0
        )
        if (pause := started + interval - time.monotonic()) > 0:
            time.sleep(pause)
        return answer
