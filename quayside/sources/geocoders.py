"""Geocoding provider backed by a web service."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from quayside.functions.json_values import json_at
from quayside.functions.text import percent_encode
from quayside.operators.geocode import ANSWERED, RecordedProvider
from quayside.operators.key_sets import filter_new_rows
from quayside.session import checkpoint_rows
from quayside.sources.http import Client
from quayside.sources.responses import is_usable
from quayside.warehouse import Table

# Each batch scans the entire backlog for its rows, so a very large backlog uses larger batches rather than more of them.
_MAX_SAVES = 64


def build_request_url(endpoint: str, address: Column) -> Column:
    """Build the findAddressCandidates URL for a single-line address, requesting longitude and latitude."""
    return concat(
        lit(f"{endpoint}?Single+Line+Input="),
        percent_encode(address),
        lit("&outSR=4326&f=pjson"),
    )


@dataclass(frozen=True)
class ServiceProvider:
    """Calls a geocoding service and caches every response in the ``replies`` table.

    An address with a cached result, even 'no candidates', is never requested again. A failed request is retried the
    next time the address appears. Responses are saved in batches of about ``requests_per_save``, so a long run against
    a slow service keeps its progress if interrupted.
    """

    endpoint: str
    replies: Table
    client: Client = Client()
    requests_per_save: int = 250_000

    def locate(self, addresses: DataFrame) -> DataFrame:
        """Fetch and cache any missing responses, then geocode the addresses from the cache."""
        pending_df = addresses.select(col("plain_address").alias("address"))
        last_batch_id = 0
        if self.replies.exists():
            last_batch_id = self.replies.as_change().number
            pending_df = filter_new_rows(pending_df, self._answers(), ["address"])
        pending_df = checkpoint_rows(pending_df)
        num_batches = min(pending_df.count() // self.requests_per_save + 1, _MAX_SAVES)
        reply_id = last_batch_id + 1 + pmod(xxhash64("address"), lit(num_batches))
        requests = pending_df.withColumns(
            {
                "reply_id": reply_id,
                "url": build_request_url(self.endpoint, col("address")),
            }
        )
        for batch_id in range(last_batch_id + 1, last_batch_id + 1 + num_batches):
            self.replies.append(
                self.client.fetch(requests.where(col("reply_id") == batch_id))
            )
        return (
            RecordedProvider(self._answers())
            .locate(addresses)
            .withColumn(ANSWERED, lit(True))
        )

    def _answers(self) -> DataFrame:
        return self.replies.read().where(
            is_usable() & json_at(col("body"), ["error"], "string").isNull()
        )
