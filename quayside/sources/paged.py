"""Reader for APIs that use limit/offset pagination.

An initial request counts the records matching the filter. That count defines disjoint pages, which are then fetched in
parallel with the same sort order, so no record is skipped or duplicated.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import getitem

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, lit, zeroifnull
from pyspark.sql.types import StructType

from quayside.errors import ServiceError
from quayside.functions.json_values import json_length, json_objects
from quayside.functions.names import quoted
from quayside.operators.columns import conform_to_schema
from quayside.sources.http import Client, add_query_parameters


@dataclass(frozen=True)
class Dialect:
    """An API's pagination parameter names and the JSON paths to the count and records in its responses."""

    limit: str
    offset: str
    order: str
    where: str
    page_size: int
    count_parameters: Mapping[str, object]
    count_path: tuple[str | int, ...]
    records_path: tuple[str, ...]
    page_parameters: Mapping[str, object] = field(default_factory=dict)
    no_filter: str | None = None
    fields_within: str | None = None


DIALECTS = {
    "ckan": Dialect(
        limit="limit",
        offset="offset",
        order="sort",
        where="filters",
        page_size=2500,
        count_parameters={"limit": 0},
        count_path=("result", "total"),
        records_path=("result", "records"),
    ),
    "socrata": Dialect(
        limit="$limit",
        offset="$offset",
        order="$order",
        where="$where",
        page_size=3000,
        count_parameters={"$select": "count(*) AS count"},
        count_path=(0, "count"),
        records_path=(),
    ),
    "feature": Dialect(
        limit="resultRecordCount",
        offset="resultOffset",
        order="orderByFields",
        where="where",
        page_size=1000,
        count_parameters={"returnCountOnly": "true", "f": "json"},
        count_path=("count",),
        records_path=("features",),
        page_parameters={"outFields": "*", "returnGeometry": "true", "f": "geojson"},
        no_filter="1=1",
        fields_within="properties",
    ),
}


@dataclass(frozen=True)
class PagedService:
    """A paginated API resource. Its responses are labelled with ``resource``.

    ``order_by`` must be a unique sort key, and ``where`` uses the API's own filter syntax.
    """

    url: str
    dialect: str
    order_by: str
    client: Client = Client()
    page_size: int | None = None
    where: str | None = None
    resource: str = ""

    @property
    def rows_per_page(self) -> int:
        """The page size to request."""
        return self.page_size or DIALECTS[self.dialect].page_size

    @property
    def page_url(self) -> str:
        """The page URL, ready for the offset value to be appended."""
        dialect = DIALECTS[self.dialect]
        pagination = {
            dialect.order: self.order_by,
            dialect.limit: self.rows_per_page,
            dialect.offset: "",
        }
        return self._filtered_url({**dialect.page_parameters, **pagination})

    def narrowed(self, condition: str) -> "PagedService":
        """Return a copy that applies ``condition`` in addition to the existing filter."""
        return replace(
            self, where=f"({self.where}) AND ({condition})" if self.where else condition
        )

    def count(self) -> int:
        """Return the number of records matching the filter."""
        dialect = DIALECTS[self.dialect]
        payload = self.client.require(
            self._filtered_url(dialect.count_parameters)
        ).document
        return int(reduce(getitem, dialect.count_path, payload))

    def responses(self, spark: SparkSession) -> DataFrame:
        """Fetch one response row per page, with ``page_offset`` and ``page_limit``. Fails if records are missing."""
        dialect = DIALECTS[self.dialect]
        page_size = self.rows_per_page
        expected = self.count()
        requests_df = spark.range(0, expected, page_size).select(
            col("id").alias("response_id"),
            lit(self.resource).alias("resource"),
            col("id").alias("page_offset"),
            lit(page_size).alias("page_limit"),
            concat(lit(self.page_url), "id").alias("url"),
        )
        responses_df = self.client.fetch(requests_df, required=True).drop("attempts")
        ((received,),) = responses_df.agg(
            zeroifnull(F.sum(json_length(col("body"), dialect.records_path)))
        ).collect()
        if received < expected:
            raise ServiceError(
                f"The service sent {received} of {expected} records; it may cap pages below {page_size}"
            )
        return responses_df

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all records into the given DDL schema, each with the ``page_offset`` of its source page."""
        dialect = DIALECTS[self.dialect]
        string_schema = (
            "struct<"
            + ", ".join(
                f"{quoted(name)}: string" for name in StructType.fromDDL(schema).names
            )
            + ">"
        )
        parent_key = dialect.fields_within
        records = json_objects(
            col("body"),
            dialect.records_path,
            f"struct<{parent_key}: {string_schema}>" if parent_key else string_schema,
        )
        records_df = self.responses(spark).select(
            "page_offset", inline(records[parent_key] if parent_key else records)
        )
        return conform_to_schema(records_df, f"page_offset bigint, {schema}")

    def _filtered_url(self, parameters: Mapping[str, object]) -> str:
        dialect = DIALECTS[self.dialect]
        return add_query_parameters(
            self.url, {dialect.where: self.where or dialect.no_filter, **parameters}
        )
