"""Cursor-based pagination for API results and listings.

Services name the continuation token differently. It is the first top-level field whose name starts with 'next'
(case-insensitive) and whose value is a number or a string other than '', 'true' and 'false'. The first page has a null
``page_token``.
"""

import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import urljoin, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    map_entries,
)

from quayside.errors import ServiceError
from quayside.functions.json_values import json_at
from quayside.operators.chains import START_NODE, compute_chain_positions
from quayside.operators.columns import with_computed_columns
from quayside.session import checkpoint_rows
from quayside.sources.http import Client, add_query_parameters
from quayside.sources.responses import get_latest_pages

PAGE_COLUMNS = (
    "response_id bigint, page_offset int, page_token string, status int, body string"
)

_NON_TOKEN_PATTERN = r"\A(?:[\[{]|(?:true|false|)$)"
_LINK_PATTERN = r"https?://|\.{0,2}/[^?]*\?|\./|\?"
_LOOP_DETECTED = 508


def extract_continuation(body: Column) -> Column:
    """Return the ``key`` and ``value`` of a page's continuation token, or null on the last page."""
    fields = map_entries(json_at(body, (), "map<string, string>"))
    return get(
        F.filter(
            fields,
            lambda f: lower(f["key"]).startswith("next")
            & ~f["value"].rlike(_NON_TOKEN_PATTERN),
        ),
        0,
    )


def _find_continuation_token(document: object) -> str | None:
    fields = document.items() if isinstance(document, dict) else ()
    values = (
        value
        for name, value in fields
        if name.lower().startswith("next") and value is not None
    )
    candidates = (
        value if isinstance(value, str) else json.dumps(value) for value in values
    )
    return next(
        (token for token in candidates if not re.match(_NON_TOKEN_PATTERN, token)), None
    )


def fetch_pages(client: Client, first_url: str) -> Iterator[dict]:
    """Within a task: a live result's pages in ``PAGE_COLUMNS``. A dead or looping token gives a last one without body.

    A continuation that is a link is followed, and any other is sent as the parameter ``next``.
    """
    url, token, seen_tokens = first_url, None, set()
    while True:
        page = {
            "response_id": len(seen_tokens),
            "page_offset": len(seen_tokens),
            "page_token": token,
        }
        if token in seen_tokens:
            yield page | {"status": _LOOP_DETECTED, "body": None}
            return
        seen_tokens.add(token)
        response = client.get(url)
        yield page | {
            "status": response.status,
            "body": response.body if response.is_usable else None,
        }
        if (token := _find_continuation_token(response.document)) is None:
            return
        url = (
            urljoin(url, token)
            if re.match(_LINK_PATTERN, token)
            else add_query_parameters(first_url, {"next": token})
        )
        if urlsplit(url)[:2] != urlsplit(first_url)[:2]:
            raise ServiceError(
                "A result continues on another host, which must not get the credentials"
            )


def follow_cursors(
    responses: DataFrame, listing_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the usable pages keyed by ``node``, and the ``position`` of each reachable node without page bodies.

    Each page also has its ``next`` node and the ``next_field`` that held the token. The ``listing_keys`` columns must
    not be null.
    """

    def to_node_id(token: Column) -> Column:
        return concat(lit("token "), token)

    usable_pages = get_latest_pages(responses, [*listing_keys, "page_token"]).where(
        "response_id IS NOT NULL"
    )
    pages = checkpoint_rows(
        with_computed_columns(
            usable_pages, onward=extract_continuation(col("body"))
        ).select(
            *listing_keys,
            coalesce(to_node_id(col("page_token")), lit(START_NODE)).alias("node"),
            to_node_id(col("onward.value")).alias("next"),
            col("onward.key").alias("next_field"),
            "body",
        )
    )
    return pages, compute_chain_positions(pages, listing_keys)


def find_broken_cursors(
    requests: DataFrame,
    pages: DataFrame,
    positions: DataFrame,
    listing_keys: Sequence[str],
) -> DataFrame:
    """Return the requested listings whose pagination ended early, with their ``pages`` count and ``problem``."""
    visited_nodes = positions.join(
        pages.select(*listing_keys, "node", "next", lit(1).alias("found")),
        [*listing_keys, "node"],
        "left",
    )
    chain_stats = visited_nodes.groupBy(*listing_keys).agg(
        count("found").alias("pages"),
        count("next").alias("tokens"),
        count("*").alias("nodes"),
    )
    problem_expr = """CASE WHEN nvl(pages, 0) = 0 THEN 'no first page' WHEN nodes > pages THEN 'dead token'
        WHEN tokens = pages THEN 'looping token' END AS problem"""
    listing_stats = (
        requests.select(*listing_keys)
        .distinct()
        .join(chain_stats, list(listing_keys), "left")
    )
    return listing_stats.selectExpr(
        *listing_keys, "nvl(pages, 0) AS pages", problem_expr
    ).where("problem IS NOT NULL")
