"""Structured Streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of this size, so that a restart repeats a bounded amount of work.
MAX_BATCH_BYTES_SETTING = "spark.quayside.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 512 << 30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with micro-batches capped at the session's configured byte limit."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)),
    )
