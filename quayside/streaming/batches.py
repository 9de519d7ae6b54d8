"""Run streaming queries with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.warehouse import WriteId


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as '5 minutes', the query processes all available data and stops, which suits
    scheduled jobs.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, WriteId], None]
    ) -> StreamingQuery:
        """Start the query, passing ``batch_handler`` each micro-batch and a write ID that lets tables detect replays."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch, WriteId(self.checkpoint, query_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()
