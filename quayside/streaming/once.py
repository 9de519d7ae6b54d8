"""Streams that process each key exactly once, no matter how late a duplicate arrives.

Rows are deduplicated against the stored table. Unlike streaming state, this needs no watermark and can be seeded with
earlier results. A typical micro-batch scans only the table's key columns. Replaying a batch is idempotent because its
keys are already stored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.geocode import Provider, geocode_with_fallback
from quayside.operators.joins import all_keys_not_null
from quayside.operators.key_sets import filter_new_rows
from quayside.plans.notices import queue_notices
from quayside.session import cached
from quayside.streaming.batches import StreamConfig
from quayside.warehouse import WriteId, Table


def extract_stream(
    rows: DataFrame, extract: Table, keys: Sequence[str], run: StreamConfig
) -> StreamingQuery:
    """Append one row for each key that is not yet in the extract, using null-safe key comparison."""

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        new_df = (
            filter_new_rows(batch_df, extract.read(), keys, nulls_match=True)
            if extract.exists()
            else batch_df
        )
        extract.append(new_df.dropDuplicates(list(keys)), write_id)

    return run.start(rows, process_batch)


def geocode_stream(
    rows: DataFrame,
    address: Column,
    providers: Mapping[str, Provider],
    geocodes: Table,
    run: StreamConfig,
) -> StreamingQuery:
    """Geocode each distinct address once, trying the providers in order. Misses are stored and not retried."""

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        new_df = (
            filter_new_rows(batch_df, geocodes.read(), ["full_address"])
            if geocodes.exists()
            else batch_df
        )
        with cached(new_df.distinct()) as pending_df:
            geocodes.append(geocode_with_fallback(pending_df, providers), write_id)

    return run.start(rows.select(address.alias("full_address")).dropna(), process_batch)


def notice_stream(
    flagged: DataFrame, outbox: Table, ledger: Table, run: StreamConfig
) -> StreamingQuery:
    """Queue one notice for each steward not yet in the ledger, referring to one of their flagged tables."""
    notices_df = flagged.where(all_keys_not_null(["steward", "steward_email"])).select(
        "steward",
        lower("steward_email").alias("email"),
        "table_title",
        "collection_name",
    )
    return run.start(
        notices_df,
        lambda df, _: queue_notices(df.dropDuplicates(["steward"]), outbox, ledger),
    )
