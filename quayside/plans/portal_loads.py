"""Load data from open-data portals. Requests with no usable response are recorded in the quarantine table."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, map_filter, replace, struct

from quayside.functions.json_values import as_text, json_objects
from quayside.operators.checks import choose_empty_result_action, require_no_violations
from quayside.operators.columns import select_where
from quayside.operators.drift import resolve_common_types, widened
from quayside.operators.records import (
    COMPUTED_FIELD_PREFIX,
    open_dataset_rule,
    records_to_table,
)
from quayside.plans.database_loads import stage
from quayside.session import cached, checkpoint_rows, create_small_dataframe
from quayside.sources.cursors import find_broken_cursors, follow_cursors
from quayside.sources.databases import NamedFrames
from quayside.sources.paged import PagedService
from quayside.sources.portals import (
    LOOP_PLACEHOLDER,
    PAGE_REQUEST_KEY,
    QueryPortal,
    audit_ckan_pages,
    parse_ckan_records,
    parse_query_results,
    count_result_rows,
    parse_socrata_records,
)
from quayside.sources.responses import get_latest_pages, lost_pages
from quayside.sources.service_tables import read_service_table
from quayside.warehouse import Feed, Table

log = logging.getLogger(__name__)


@contextmanager
def reported_pages(
    responses: DataFrame, request: Sequence[str], quarantine: Table
) -> Iterator[DataFrame]:
    """Quarantine failed pages, then yield the latest usable response per request, cached until the context exits."""
    with cached(get_latest_pages(responses, request)) as pages_df:
        quarantine.overwrite(lost_pages(pages_df, request))
        yield pages_df


def load_ckan(
    responses: DataFrame,
    feed: Feed,
    table: str,
    *,
    declared: Mapping[str, str] | None = None,
    others_as_columns: bool = False,
    query: str | None = None,
    require_complete: bool = False,
) -> Table:
    """Stage the records of CKAN resources, or the result of a Spark SQL ``query`` that reads them as ``records``.

    If ``declared`` is given, undeclared fields go into the 'other_fields' map unless ``others_as_columns`` is set.
    With ``require_complete``, missing pages or duplicate records fail the load and leave staging unchanged.
    """
    with reported_pages(
        responses, PAGE_REQUEST_KEY, feed.quarantine(table)
    ) as pages_df:
        if require_complete:
            require_no_violations(
                audit_ckan_pages(pages_df).where("NOT complete"),
                "Downloads are incomplete",
            )
        df = records_to_table(
            parse_ckan_records(pages_df), None, declared, others_as_columns
        )
        return stage(
            NamedFrames({"records": df}).query(query, "records") if query else df,
            feed,
            table,
        )


def load_socrata(
    responses: DataFrame,
    feed: Feed,
    table: str,
    *,
    dataset: str | None = None,
    equal_to: Mapping[str, str] | None = None,
    declared: Mapping[str, str] | None = None,
    others_as_columns: bool = False,
) -> Table:
    """Stage records that match the ``equal_to`` filters from one Socrata dataset, or from all by default.

    Parses numeric strings and timestamps, splits points into longitude and latitude, and drops computed fields.
    If ``declared`` is given, undeclared fields go into the 'other_fields' map unless ``others_as_columns`` is set.
    """
    if dataset is not None:
        responses = responses.where(col("resource") == dataset)
    with reported_pages(
        responses, PAGE_REQUEST_KEY, feed.quarantine(table)
    ) as pages_df:
        records_df = parse_socrata_records(pages_df)
        for name, value in (equal_to or {}).items():
            records_df = records_df.where(as_text(col("fields")[name]) == value)
        df = records_to_table(
            records_df, open_dataset_rule(), declared, others_as_columns
        )
        if declared and not others_as_columns:
            map_column = df.columns[-1]
            df = df.withColumn(
                map_column,
                map_filter(
                    map_column, lambda name, _: ~name.contains(COMPUTED_FIELD_PREFIX)
                ),
            )
        return stage(df, feed, table)


def load_service(
    service: PagedService,
    feed: Feed,
    table: str,
    schema: str,
    *,
    where: Column | None = None,
) -> Table:
    """Stage records matching ``where`` from a paginated service, pushing down the predicates its dialect supports."""
    return stage(
        select_where(
            read_service_table(feed.warehouse.spark, service, schema), where=where
        ),
        feed,
        table,
    )


def load_portal_query(
    portal: QueryPortal,
    feed: Feed,
    table: str,
    language: str,
    *,
    query: str | None = None,
    saved_query: str | None = None,
    loop_values: DataFrame | None = None,
    accept_empty: bool = True,
) -> Table:
    """Stage the result of a 'sql', 'sparql' or 'ckan' query, given as text or as a saved query ID.

    With ``loop_values``, a single-column DataFrame, the query runs once per value (substituted for %LOOP_LOOP%) in one
    job, and the results are appended to staging by column name. Otherwise, the single result overwrites staging.

    An empty result leaves staging unchanged and fails the run unless ``accept_empty`` is set. A page with no response
    also fails the run, except in a loop with ``accept_empty``, where it is only quarantined.
    """
    if (query is None) == (saved_query is None):
        raise ValueError("Give either a query or the id of a saved one")
    has_loop_values = loop_values is not None
    values_df = (
        loop_values.toDF("value")
        if has_loop_values
        else create_small_dataframe(feed.warehouse.spark, [("",)], "value string")
    )
    queries = (
        values_df.dropna()
        .select(col("value").cast("string").alias("resource"))
        .distinct()
    )
    template = lit(query or portal.saved_query(saved_query))
    responses = portal.run(
        queries.withColumn(
            "query", replace(template, lit(LOOP_PLACEHOLDER), "resource")
        )
    )

    staging = feed.staging(table)
    with reported_pages(
        responses, PAGE_REQUEST_KEY, feed.quarantine(table)
    ) as pages_df:
        if not (has_loop_values and accept_empty):
            row_counts_df = queries.join(
                count_result_rows(pages_df, language), "resource", "left"
            )
            violations_df = row_counts_df.where(
                choose_empty_result_action(col("row_count"), accept_empty) == "fail"
            )
            require_no_violations(violations_df, "The query returned no rows")
            require_no_violations(
                feed.quarantine(table).read(), "The result breaks off"
            )
        records_df = parse_query_results(pages_df, language)
        if records_df.isEmpty():
            log.warning("The query returned no rows; %s stays as it is", staging)
        elif has_loop_values:
            _append_with_schema_evolution(
                staging, records_to_table(records_df, stored=staging.schema())
            )
        else:
            staging.overwrite(records_to_table(records_df.drop("loop_value")))
    return staging


def load_continued_results(
    portal: QueryPortal,
    queries: DataFrame,
    feed: Feed,
    table: str,
    *,
    records_path: Sequence[str] = ("records",),
    declared: Mapping[str, str] | None = None,
) -> Table:
    """Stage cursor-paginated results by following each page's continuation token.

    ``queries`` has the columns ``resource`` (the nullable loop value) and ``query``. Records are unioned by field name
    with their ``loop_value``, ``page_no`` and ``reached_by`` (the cursor field that led to the page). A dangling or
    cyclic token stops pagination only for its own query, which is recorded in the quarantine table.
    """
    # Wrap the loop value in a struct so that null works as a join key like any other value.
    result_struct = struct("resource")
    result_key = ["result"]
    page_key = ["result", "node"]
    pages_df, reachable_df = follow_cursors(
        portal.run(queries).withColumn("result", result_struct), result_key
    )
    reachable_df = checkpoint_rows(reachable_df)
    broken_cursors_df = find_broken_cursors(
        queries.withColumn("result", result_struct), pages_df, reachable_df, result_key
    )
    feed.quarantine(table).overwrite(
        broken_cursors_df.selectExpr(
            "result.resource AS loop_value", "pages", "problem"
        )
    )

    visited_pages_df = pages_df.join(reachable_df, page_key)
    cursor_fields_df = visited_pages_df.selectExpr(
        "result", "position + 1 AS position", "next_field AS reached_by"
    )
    records_df = visited_pages_df.join(
        cursor_fields_df, ["result", "position"], "left"
    ).select(
        col("result.resource").alias("loop_value"),
        col("position").alias("page_no"),
        "reached_by",
        explode(json_objects(col("body"), records_path)).alias("fields"),
    )
    return stage(
        records_to_table(records_df, None, declared, others_as_columns=False),
        feed,
        table,
    )


def _append_with_schema_evolution(staging: Table, df: DataFrame) -> None:
    """Append by column name, rewriting the table only if a column must be widened to a common type."""
    if staging.exists():
        common_types = resolve_common_types(existing_df := staging.read(), df)
        df = widened(df, common_types)
        if (widened_df := widened(existing_df, common_types)) is not existing_df:
            staging.overwrite(widened_df)
        staging.add_columns(df)
    staging.append(df)
