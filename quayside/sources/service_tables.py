"""Read a paginated web service as a Spark table with filter pushdown."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.errors import ServiceError
from quayside.files import file_exists, new_file, read_text
from quayside.session import new_scratch_dir
from quayside.sources.paged import DIALECTS, PagedService
from quayside.sources.registration import register_data_source
from quayside.sources.service_filters import combine_filters, get_pushdown_conditions

_EPOCH = datetime(1970, 1, 1)


def _parse_timestamp(value: object) -> datetime:
    """Parse an ISO 8601 string or epoch milliseconds into a naive UTC datetime."""
    timestamp = (
        datetime.fromisoformat(value)
        if isinstance(value, str)
        else _EPOCH + timedelta(milliseconds=value)
    )
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _cast_value(value: object, data_type: pa.DataType) -> object:
    """Cast a JSON value or its string representation to ``data_type``. Return None if the cast fails."""
    if value is None:
        return None
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )
    with suppress(ValueError, ArithmeticError, TypeError):
        if pa.types.is_string(data_type):
            return text.encode(errors="replace")
        if pa.types.is_floating(data_type):
            return float(text)
        if pa.types.is_integer(data_type):
            number = Decimal(text)
            limit = 1 << data_type.bit_width - 1
            return (
                int(number)
                if -limit <= number < limit and number == int(number)
                else None
            )
        if pa.types.is_temporal(data_type):
            return (
                _parse_timestamp(value).date()
                if pa.types.is_date(data_type)
                else _parse_timestamp(value)
            )
        return pa.scalar(text.strip()).cast(data_type).as_py()
    return None


class _PageReader(DataSourceReader):
    """Pushes down only the conditions common to all scans planned since the last read.

    Spark 4.1 runs all scans of a loaded DataFrame with the most recently planned reader. If a query uses the DataFrame
    twice, one scan would otherwise get only the rows matching the other's filters. Each scan is planned in a separate
    process, so the scans share state through a small file at the path ``note``.
    """

    def __init__(self, service: PagedService, schema: StructType, note: str):
        self._service = service
        self._fields = to_arrow_schema(schema)
        self._note = note

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        dialect = self._service.dialect
        fields = set(self._fields.names)
        conditions = get_pushdown_conditions(
            dialect, filters, fields - {"geometry"} if dialect == "feature" else fields
        )
        if (
            pending_conditions := (
                json.loads(read_text(self._note)) if file_exists(self._note) else None
            )
        ) is not None:
            conditions &= set(pending_conditions)
        self._write_note(sorted(conditions))
        self._service = replace(
            self._service,
            where=combine_filters(dialect, self._service.where, conditions),
        )
        return filters

    def partitions(self) -> list[InputPartition]:
        service = self._service
        total = self._service.count()
        offsets = range(0, total, service.rows_per_page)
        pages_per_task = max(1, math.ceil(len(offsets) / service.client.max_concurrent))
        return [
            InputPartition((offsets[i : i + pages_per_task], total))
            for i in range(0, len(offsets) or 1, pages_per_task)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (offsets, total), service, dialect = (
            partition.value,
            self._service,
            DIALECTS[self._service.dialect],
        )
        if offsets.start == 0:
            self._write_note(None)
        for offset in offsets:
            page = service.client.require(f"{service.page_url}{offset}").document
            records = reduce(getitem, dialect.records_path, page)
            if len(records) < (expected := min(service.rows_per_page, total - offset)):
                raise ServiceError(
                    f"The page at {offset} has {len(records)} of {expected} records; are pages capped?"
                )
            if fields_key := dialect.fields_within:
                records = [
                    {
                        "geometry": record.get("geometry"),
                        **(record.get(fields_key) or {}),
                    }
                    for record in records
                ]
            columns = {
                "page_offset": pa.repeat(pa.scalar(offset, pa.int64()), len(records))
            }
            for name, data_type in zip(self._fields.names, self._fields.types):
                columns[name] = pa.array(
                    [_cast_value(record.get(name), data_type) for record in records],
                    data_type,
                )
            yield pa.record_batch(columns)

    def _write_note(self, conditions: list[str] | None) -> None:
        with new_file(self._note) as stream:
            stream.write(json.dumps(conditions).encode())


def read_service_table(
    spark: SparkSession, service: PagedService, schema: str
) -> DataFrame:
    """Lazily read the service's records using a DDL schema, adding the ``page_offset`` each record came from.

    Filters that the dialect supports are pushed down to the count request and every page request, and Spark reapplies
    all filters to the returned rows. The number of read tasks is capped at the client's ``max_concurrent``. Missing
    fields and failed casts become null. Objects, such as a feature's ``geometry``, are read as JSON strings. Every
    action queries the service again, so persist rows that are reused. This also enables filter pushdown for Python data
    sources in the session.
    """
    fields = StructType.fromDDL(schema)
    reader = _PageReader(service, fields, f"{new_scratch_dir(spark)}/conditions.json")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    df = (
        spark.read.format(register_data_source(spark, reader))
        .schema(f"page_offset bigint, {fields.toDDL()}")
        .load()
    )
    # Add an always-true filter. With no filter, Spark would reuse the previous scan instead of planning a new one.
    return df.where("page_offset >= 0")
