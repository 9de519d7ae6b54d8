"""Geocode lookup tables: ``{table}_g`` for the primary provider and ``{table}_fallback_g`` for its unmatched addresses.

Unmatched results are stored to avoid repeat requests. IDs with no response are not, so the next run retries them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from quayside.functions.numbers import is_finite
from quayside.operators.columns import select_where
from quayside.operators.geocode import (
    NO_PROVIDER,
    Provider,
    select_id_address_pairs,
    join_failures_to_source,
    geocode,
    geocode_answered_keys,
)
from quayside.operators.joins import salted_join
from quayside.operators.key_sets import KeySet, filter_new_rows
from quayside.operators.near_matches import suggest_addresses
from quayside.operators.spatial import locate_points
from quayside.plans.upserts import upsert
from quayside.session import cached, checkpoint_rows
from quayside.sinks.csv_files import CsvExport, write_csv
from quayside.sinks.geojson import to_point_features, write_geojson
from quayside.sources.databases import Database
from quayside.warehouse import REPORTING, Feed, Table


def get_geocode_table(feed: Feed, table: str) -> Table:
    """Return the primary provider's lookup table."""
    return feed.master(table).beside("g")


def get_fallback_table(feed: Feed, table: str) -> Table:
    """Return the fallback provider's lookup table."""
    return feed.master(table).beside("fallback_g")


def _get_pending_addresses(
    addresses_df: DataFrame, geocode_table: Table, id_column: str
) -> DataFrame:
    return (
        filter_new_rows(addresses_df, geocode_table.read(), [id_column])
        if geocode_table.exists()
        else addresses_df
    ).distinct()


def geocode_addresses(
    source: Database,
    feed: Feed,
    table: str,
    id_column: str,
    address: Column,
    provider: Provider,
    *,
    refresh: bool = False,
) -> Table:
    """Append geocodes for IDs missing from the lookup table. With ``refresh``, geocode all IDs and overwrite it.

    Nothing is written when there is nothing to geocode.
    """
    geocode_table = get_geocode_table(feed, table)
    addresses_df = select_id_address_pairs(source.table(table), id_column, address)
    with cached(
        addresses_df.distinct()
        if refresh
        else _get_pending_addresses(addresses_df, geocode_table, id_column)
    ) as pending_df:
        if not pending_df.isEmpty():
            geocode_table.write(
                geocode_answered_keys(pending_df, provider, id_column),
                "overwrite" if refresh else "append",
            )
    return geocode_table


def geocode_changes(
    source: Database,
    feed: Feed,
    table: str,
    id_column: str,
    address: Column,
    provider: Provider,
) -> Table:
    """Like ``geocode_addresses``, but also upsert geocodes for IDs whose address has changed.

    An ID counts as changed if any of its (ID, address) pairs is not stored yet. Nothing is written if none has changed.
    """
    geocode_table = get_geocode_table(feed, table)
    if not geocode_table.exists():
        return geocode_addresses(source, feed, table, id_column, address, provider)
    with cached(
        select_id_address_pairs(source.table(table), id_column, address).distinct()
    ) as addresses_df:
        changed_df = checkpoint_rows(
            filter_new_rows(addresses_df, geocode_table.read(), addresses_df.columns)
        )
        if not changed_df.isEmpty():
            pending_df = KeySet(changed_df, [id_column]).matching(addresses_df)
            upsert(
                geocode_table,
                checkpoint_rows(geocode_answered_keys(pending_df, provider, id_column)),
                [id_column],
            )
    return geocode_table


def geocode_misses(
    feed: Feed,
    table: str,
    id_column: str,
    provider: Provider,
    regions: DataFrame,
    *,
    where: str | None = None,
) -> Table:
    """Retry unmatched addresses with a fallback provider, once per ID, and add each point's region columns."""
    primary_table = get_geocode_table(feed, table)
    fallback_table = get_fallback_table(feed, table)
    if not primary_table.exists():
        return fallback_table
    unmatched_df = primary_table.read().where("latitude IS NULL").where(where or "true")
    with cached(
        _get_pending_addresses(
            unmatched_df.select(id_column, "full_address"), fallback_table, id_column
        )
    ) as pending_df:
        if not pending_df.isEmpty():
            fallback_table.append(
                locate_points(
                    geocode_answered_keys(pending_df, provider, id_column), regions
                )
            )
    return fallback_table


def deliver_map(
    source: Database,
    feed: Feed,
    table: str,
    id_column: str,
    address: Column,
    provider: Provider,
    folder: str,
    *,
    name: str | None = None,
    columns: Sequence[str] = (),
    where: str | None = None,
) -> tuple[list[str], CsvExport]:
    """Update the lookup table, then export rows matching ``where`` as GeoJSON points, or as CSV if unlocated.

    Both exports include the ID, ``columns`` and ``full_address``. Rows without an ID or finite coordinates go to
    '{name}_unlocated'. Each export overwrites its previous output. Returns the GeoJSON files and the CSV export.
    """
    name = name or table.lower()
    geocode_table = geocode_changes(source, feed, table, id_column, address, provider)
    source_df = source.table(table).withColumn("full_address", address)
    selected_df = select_where(source_df, [id_column, *columns, "full_address"], where)
    join_keys = [id_column, "full_address"]
    coordinate_aliases = {"longitude": "_longitude", "latitude": "_latitude"}
    if geocode_table.exists():
        geocoded_df = salted_join(
            selected_df,
            geocode_table.read().withColumnsRenamed(coordinate_aliases),
            join_keys,
        )
    else:
        geocoded_df = selected_df.withColumns(
            dict.fromkeys(coordinate_aliases.values(), lit(None).cast("double"))
        )
    with cached(geocoded_df):
        is_located = (
            is_finite(col("_longitude")) & is_finite(col("_latitude"))
        ).eqNullSafe(True)
        geojson_files = write_geojson(
            to_point_features(geocoded_df, *coordinate_aliases.values()), folder, name
        )
        return geojson_files, write_csv(
            geocoded_df.where(~is_located).drop(*coordinate_aliases.values()),
            folder,
            f"{name}_unlocated",
            "",
        )


def report_failures(
    source: Database,
    feed: Feed,
    table: str,
    id_column: str,
    folder: str,
    *,
    geocode_columns: Sequence[str] = ("full_address",),
    source_columns: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Join primary geocoding failures to their source rows, export them as CSV for correction and return them."""
    geocodes_df = get_geocode_table(feed, table).read()
    source_df = source.table(table)
    report_df = checkpoint_rows(
        join_failures_to_source(
            geocodes_df, source_df, id_column, geocode_columns, source_columns, where
        )
    )
    write_csv(report_df, folder, f"{table.lower()}_geocode_failures")
    return report_df


def report_suggestions(
    feed: Feed, table: str, address_points: DataFrame, *, max_edits: int = 2
) -> Table:
    """Write the closest registered address for each primary geocoding failure to '{table}_suggestions'."""
    unmatched_df = get_geocode_table(feed, table).read().where("latitude IS NULL")
    report = feed.table(REPORTING, f"{table}_suggestions")
    report.overwrite(suggest_addresses(unmatched_df, address_points, max_edits))
    return report


def report_regions(
    source: Database,
    feed: Feed,
    table: str,
    regions: DataFrame,
    *,
    coordinates: Sequence[str] = ("longitude", "latitude"),
) -> Table:
    """Spatially join every source row to the region containing its point and write the result to '{table}_regions'."""
    report = feed.table(REPORTING, f"{table}_regions")
    report.overwrite(locate_points(source.table(table), regions, *coordinates))
    return report


def report_coverage(
    rows: DataFrame,
    feed: Feed,
    table: str,
    id_column: str,
    first: Provider,
    fallback: Provider,
    regions: DataFrame,
) -> Table:
    """Report ``row_count`` and ``id_count`` by provider and region. ``rows`` needs ID and ``full_address`` columns.

    Rows with a null ID are counted too, so the lookup tables (those of '{table}_addresses') are keyed by address. Each
    distinct address is geocoded and assigned a region once, then joined back to its rows.
    """
    primary_table = get_geocode_table(feed, f"{table}_addresses")
    fallback_table = get_fallback_table(feed, f"{table}_addresses")
    with cached(rows.select("full_address").distinct()) as addresses_df:
        primary_table.overwrite(geocode(addresses_df, first))
    fallback_table.overwrite(
        geocode(
            primary_table.read().where("latitude IS NULL").select("full_address"),
            fallback,
        )
    )

    matched_df = (
        primary_table.read()
        .where("latitude IS NOT NULL")
        .withColumn("provider", lit("first"))
    )
    fallback_df = fallback_table.read().withColumn(
        "provider", when(isnull("latitude"), NO_PROVIDER).otherwise("fallback")
    )
    address_regions_df = locate_points(matched_df.union(fallback_df), regions).drop(
        "longitude", "latitude"
    )
    counts_df = (
        salted_join(
            rows, address_regions_df, ["full_address"], "inner", nulls_match=True
        )
        .groupBy(*address_regions_df.drop("full_address").columns)
        .agg(count("*").alias("row_count"), count_distinct(id_column).alias("id_count"))
    )
    report = feed.table(REPORTING, f"{table}_coverage")
    report.overwrite(counts_df)
    return report
