"""Streaming metrics for incoming loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.upserts import upsert
from quayside.session import cached
from quayside.streaming.batches import StreamConfig
from quayside.warehouse import WriteId, Table


def monitor_stream(
    rows: DataFrame,
    monitor: Table,
    run: StreamConfig,
    *,
    group: str,
    key: str,
    updated: str,
    load: str
) -> StreamingQuery:
    """Track row counts, null key counts, the high-water mark and the first and last load per group and ``update_day``.

    No streaming watermark is set, because the monitor is meant to surface late-arriving rows. The state holds one small
    row per group and day, and each batch upserts only the rows it changed.
    """
    metrics = rows.groupBy(group, col(updated).cast("date").alias("update_day")).agg(
        count("*").alias("row_count"),
        count_if(isnull(key)).alias("null_key_count"),
        F.max(updated).alias("high_mark"),
        F.min(load).alias("first_load"),
        F.max(load).alias("last_load"),
    )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        with cached(batch):
            # Spark commits the new state only if the whole batch is computed, so force that even if already written.
            batch.count()
            upsert(monitor, batch, [group, "update_day"], write_id, nulls_match=True)

    return run.start(metrics, process_batch)
