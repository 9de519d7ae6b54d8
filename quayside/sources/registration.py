"""Register a preconfigured reader with Spark as a Python data source."""

import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType


class _LazyStreamReader(DataSourceStreamReader):
    """Deserializes a stream reader lazily, so only the processes that use it import its dependencies.

    Spark keeps two driver-side Python processes that only forward the reader.
    """

    def __init__(self, reader: DataSourceStreamReader):
        self._packed = cloudpickle.dumps(reader)

    @cached_property
    def _reader(self) -> DataSourceStreamReader:
        return cloudpickle.loads(self._packed)

    def initialOffset(self) -> dict:
        return self._reader.initialOffset()

    def latestOffset(self) -> dict:
        return self._reader.latestOffset()

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return self._reader.partitions(start, end)

    def read(self, partition: InputPartition) -> Iterator:
        return self._reader.read(partition)

    def commit(self, end: dict) -> None:
        self._reader.commit(end)

    def stop(self) -> None:
        self._reader.stop()


def register_data_source(
    spark: SparkSession, source_reader: DataSourceReader | DataSourceStreamReader
) -> str:
    """Register a new data source backed by ``source_reader`` and return its format name.

    The reader carries its own connection and credentials, because options must be strings and appear in plans and logs.
    """
    format_name = f"quayside_{uuid.uuid4().hex}"
    if isinstance(source_reader, DataSourceStreamReader):
        source_reader = _LazyStreamReader(source_reader)

    class PreconfiguredDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def reader(self, schema: StructType) -> DataSourceReader:
            return source_reader

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return source_reader

    spark.dataSource.register(PreconfiguredDataSource)
    return format_name
