"""Parse records from the paginated responses and query results of open-data portals."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    posexplode_outer,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)

from quayside.functions.json_values import json_at, json_length, json_objects
from quayside.functions.text import percent_encode
from quayside.operators.joins import checkpoint_and_join
from quayside.sources.cursors import PAGE_COLUMNS, fetch_pages
from quayside.sources.http import Client, add_query_parameters
from quayside.sources.paged import DIALECTS
from quayside.sources.responses import PAGES_PER_TASK

PAGE_REQUEST_KEY = ["resource", "page_offset"]
LOOP_PLACEHOLDER = "%LOOP_LOOP%"
# JSON path to the result rows for each query language. 'ckan' is SQL run by a CKAN datastore.
RESULT_PATHS = {
    "sparql": ("results", "bindings"),
    "sql": (),
    "ckan": DIALECTS["ckan"].records_path,
}

_CKAN_RECORDS_PATH = RESULT_PATHS["ckan"]


def parse_ckan_records(pages: DataFrame) -> DataFrame:
    """Return ``resource`` and ``fields`` for every record, up to and including each resource's first partial page."""
    body = col("body")
    partial_page_offset = when(
        json_length(body, _CKAN_RECORDS_PATH) < col("page_limit"), col("page_offset")
    )
    last_offsets = pages.groupBy("resource").agg(
        F.min(partial_page_offset).alias("last_offset")
    )
    joined = checkpoint_and_join(
        pages, last_offsets, ["resource"], rows_per_task=PAGES_PER_TASK
    )
    pages_in_range = joined.where("last_offset IS NULL OR page_offset <= last_offset")
    return pages_in_range.select(
        "resource", explode(json_objects(body, _CKAN_RECORDS_PATH)).alias("fields")
    )


def parse_socrata_records(pages: DataFrame) -> DataFrame:
    """Return ``resource`` and ``fields`` for every record."""
    return pages.select(
        "resource", explode(json_objects(col("body"), ())).alias("fields")
    )


def parse_query_results(pages: DataFrame, language: str) -> DataFrame:
    """Return ``loop_value`` and ``fields`` for every result row. SPARQL variable ``v`` becomes field ``v_value``."""
    body = col("body")
    if language == "sparql":
        bindings = json_objects(
            body, RESULT_PATHS[language], "map<string, struct<value: variant>>"
        )
        records = transform(bindings, _extract_binding_values)
    else:
        records = json_objects(body, RESULT_PATHS[language])
    return pages.select(
        col("resource").alias("loop_value"), explode(records).alias("fields")
    )


def _extract_binding_values(binding: Column) -> Column:
    values = transform_values(binding, lambda _, term: term["value"])
    return transform_keys(values, lambda variable, _: concat(variable, lit("_value")))


def count_result_rows(pages: DataFrame, language: str) -> DataFrame:
    """Return the query result's ``row_count`` for each ``resource``, or null if it has no usable response."""
    body = col("body")
    page_row_count = when(body.isNotNull(), json_length(body, RESULT_PATHS[language]))
    return pages.groupBy("resource").agg(F.sum(page_row_count).alias("row_count"))


def audit_ckan_pages(pages: DataFrame) -> DataFrame:
    """Count attempts, pages and records per resource, and flag whether the download is ``complete``."""
    body = col("body")
    total = (
        json_at(body, ("result", "total"), "string").try_cast("bigint").alias("total")
    )
    ids = json_objects(body, _CKAN_RECORDS_PATH, "struct<_id: string>")["_id"]
    page_metadata = when(body.isNotNull(), struct("page_offset", total))
    rows = pages.withColumn("head", page_metadata).select(
        "resource", "attempts", "head", posexplode_outer(ids)
    )
    # Count page-level metrics only on each page's first record, so pages and records aggregate in a single pass.
    is_first_record = "nvl(pos, 0) = 0"
    audit = rows.groupBy("resource").agg(
        expr(f"sum(if({is_first_record}, attempts, 0)) AS attempts"),
        expr(f"count_if({is_first_record} AND head IS NOT NULL) AS pages"),
        expr("count_if(head IS NULL) AS lost_pages"),
        count("pos").alias("record_count"),
        count_distinct("col").alias("distinct_ids"),
        min_by("head.total", "head.page_offset").alias("declared_total"),
    )
    is_complete = "lost_pages = 0 AND record_count <=> declared_total AND distinct_ids <=> declared_total"
    return audit.withColumn("complete", expr(is_complete))


class QueryPortal(Protocol):
    """A portal that runs SQL or SPARQL queries."""

    def saved_query(self, query_id: str) -> str:
        """Return the text of a query saved on the portal."""

    def run(self, queries: DataFrame) -> DataFrame:
        """Run each (``resource``, ``query``) row and return the responses with ``resource`` and ``page_offset``."""


@dataclass(frozen=True)
class LivePortal:
    """Sends queries to ``query_url`` in the URL ``parameter`` ('sql' for CKAN) and fetches saved queries by ID."""

    query_url: str
    saved_queries_url: str | None = None
    client: Client = Client()
    parameter: str = "query"

    def saved_query(self, query_id: str) -> str:
        """Fetch the saved query and return its ``body``."""
        return self.client.require(
            f"{self.saved_queries_url}/{quote(query_id, safe='')}"
        ).document["body"]

    def run(self, queries: DataFrame) -> DataFrame:
        """Run the queries in parallel, paginating through each result."""
        url = concat(
            lit(add_query_parameters(self.query_url, {self.parameter: ""})),
            percent_encode(col("query")),
        )
        requests = queries.select("resource", url.alias("url"))
        return self.client.call_for_each(requests, self._follow, PAGE_COLUMNS).drop(
            "url"
        )

    def _follow(self, query: dict) -> Iterator[dict]:
        return fetch_pages(self.client, query["url"])


@dataclass(frozen=True)
class RecordedPortal:
    """Replays recorded responses, keyed by the loop value stored in ``resource``."""

    responses: DataFrame

    def saved_query(self, query_id: str) -> str:
        """Return the ID as a placeholder for the query text, since recordings are looked up by loop value."""
        return query_id

    def run(self, queries: DataFrame) -> DataFrame:
        """Return all recorded attempts for the queries' loop values."""
        # Wrap the loop value in a struct to make the join null-safe.
        join_key = struct("resource").alias("_value")
        responses = self.responses.select("*", join_key)
        query_keys = queries.select(join_key)
        return checkpoint_and_join(
            responses, query_keys, ["_value"], "semi", rows_per_task=PAGES_PER_TASK
        ).drop("_value")
