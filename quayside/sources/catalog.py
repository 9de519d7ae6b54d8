"""Read a data catalog's cursor-paginated listings of collections, sources, tables and columns.

A listing is keyed by ``kind`` and ``parent``. Its first page has a null ``page_token``, and each page contains the
token for the next.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, posexplode, zeroifnull

from quayside.functions.json_values import json_objects
from quayside.operators.joins import ROWS_PER_TASK, estimate_hot_keys, salted_join
from quayside.session import checkpoint_with_metric
from quayside.sources.cursors import (
    PAGE_COLUMNS,
    find_broken_cursors,
    fetch_pages,
    follow_cursors,
)
from quayside.sources.http import Client
from quayside.sources.responses import get_latest_pages

log = logging.getLogger(__name__)

LISTING_KEY = ["kind", "parent"]

_PAGE_KEY = [*LISTING_KEY, "node"]
_RECORD_SCHEMA = (
    "struct<id: string, title: string, encodedIri: string,"
    " collections: array<struct<collectionId: string>>, table: struct<tableId: string>>"
)


def _parse_records() -> Column:
    return json_objects(col("body"), ["records"], _RECORD_SCHEMA)


def explode_records_by_collection(responses: DataFrame, *kinds: str) -> list[DataFrame]:
    """Return a DataFrame per kind with one row per record and collection, including pages unreachable by cursor."""
    pages = get_latest_pages(
        responses.where(col("kind").isin(*kinds)), [*LISTING_KEY, "page_token"]
    )
    record_dfs = [
        pages.where(col("kind") == kind).select("parent", inline(_parse_records()))
        for kind in kinds
    ]
    exprs = (
        "encodedIri AS iri",
        "table.tableId AS table_id",
        "explode(collections.collectionId) AS collection_id",
    )
    return [df.selectExpr("parent", "id", "title", *exprs) for df in record_dfs]


def _follow_cursors(responses: DataFrame, *kinds: str) -> tuple[DataFrame, DataFrame]:
    return follow_cursors(responses.where(col("kind").isin(*kinds)), LISTING_KEY)


def broken_listings(responses: DataFrame) -> DataFrame:
    """The listings that lack their first page or end at a dead or looping token, with ``pages`` and ``problem``."""
    return find_broken_cursors(
        responses, *follow_cursors(responses, LISTING_KEY), LISTING_KEY
    )


def list_collections(responses: DataFrame) -> DataFrame:
    """Return every organisation's collections, each with its ``page_no`` and ``record_no``."""
    pages, reachable = _follow_cursors(responses, "collections")
    records = pages.join(reachable, _PAGE_KEY).select(
        "parent", "position", posexplode(_parse_records())
    )
    return records.selectExpr(
        "parent",
        "position AS page_no",
        "pos + 1 AS record_no",
        "col.id AS collection_id",
        "col.title",
    )


def _get_child_listings(pages: DataFrame) -> DataFrame:
    """Return the distinct child listings referenced by source and table pages, with their ``source_id``."""
    record_ids = pages.select(
        *LISTING_KEY, explode(_parse_records()["id"]).alias("id")
    ).where("id IS NOT NULL")
    children = record_ids.selectExpr(
        "if(kind = 'sources', 'tables', 'columns') AS kind",
        "if(kind = 'sources', id, concat(parent, '/', id)) AS parent",
        "if(kind = 'sources', id, parent) AS source_id",
    )
    return children.groupBy(*LISTING_KEY).agg(F.min("source_id").alias("source_id"))


def crawl_records(responses: DataFrame) -> DataFrame:
    """Return the tables and columns of all listed sources, one row per record and collection (null if it has none)."""
    pages, reachable = _follow_cursors(responses, "sources", "tables", "columns")
    reachable, max_pages = checkpoint_with_metric(
        reachable, zeroifnull(F.max("position"))
    )
    hot_keys = (
        estimate_hot_keys(reachable, LISTING_KEY) if max_pages > ROWS_PER_TASK else {}
    )

    def get_reachable_pages(
        kind: str, parent_pages: DataFrame | None = None
    ) -> DataFrame:
        page_keys = reachable.where(col("kind") == kind)
        if parent_pages is not None:
            page_keys = salted_join(
                page_keys,
                _get_child_listings(parent_pages),
                LISTING_KEY,
                "inner",
                hot=hot_keys,
            )
        return pages.where(col("kind") == kind).join(page_keys, _PAGE_KEY)

    tables = get_reachable_pages("tables", get_reachable_pages("sources"))
    records = tables.union(get_reachable_pages("columns", tables)).select(
        "kind", "source_id", inline(_parse_records())
    )
    return records.selectExpr(
        "kind",
        "source_id",
        "if(kind = 'tables', id, table.tableId) AS table_id",
        "title",
        "encodedIri AS iri",
        "explode_outer(collections.collectionId) AS collection_id",
    )


@dataclass(frozen=True)
class CatalogService:
    """Client for the catalog API. ``urls`` maps each listing kind to a URL with a {} placeholder for the parent."""

    urls: Mapping[str, str]
    client: Client = Client()

    def listings(self, listings: DataFrame) -> DataFrame:
        """Fetch responses for each ``kind`` and ``parent``. Listings run in parallel; each is paginated sequentially.

        A page that cannot be fetched ends only its own listing. Use ``broken_listings`` to find those listings.
        """
        responses = self.client.call_for_each(
            listings.select(*LISTING_KEY), self._follow, PAGE_COLUMNS
        )
        if broken_count := responses.where("body IS NULL").count():
            log.warning(
                "%d catalog listings ended at a missing page or a looping token",
                broken_count,
            )
        return responses

    def crawl(self, organisations: DataFrame) -> DataFrame:
        """Fetch responses for every listing kind in ``urls``, starting from each organisation in ``parent``."""
        root_kinds = lit(
            [kind for kind in ("collections", "sources") if kind in self.urls]
        )
        root_pages = self.listings(
            organisations.select(explode(root_kinds).alias("kind"), "parent").distinct()
        )
        table_pages = self.listings(
            _get_child_listings(root_pages.where("kind = 'sources'"))
        )
        return root_pages.union(table_pages).union(
            self.listings(_get_child_listings(table_pages))
        )

    def _follow(self, listing: dict) -> Iterator[dict]:
        return fetch_pages(
            self.client, self.urls[listing["kind"]].format(quote(listing["parent"]))
        )
