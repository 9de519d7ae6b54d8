"""Address geocoding. Addresses are deduplicated so that a provider is queried once per distinct address."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    try_variant_get,
    when,
)

from quayside.functions.json_values import as_number, is_well_formed
from quayside.functions.text import plain_address
from quayside.operators.columns import union_by_name, with_computed_columns
from quayside.operators.joins import all_keys_not_null, salted_join, anti_join_keys
from quayside.operators.key_sets import KeySet
from quayside.operators.spatial import ShapeIndex
from quayside.session import checkpoint_rows

log = logging.getLogger(__name__)

NO_PROVIDER = "none"
ANSWERED = "answered"


class Provider(Protocol):
    """Interface for resolving addresses to coordinates."""

    def locate(self, addresses_df: DataFrame) -> DataFrame:
        """Given distinct ``plain_address`` values, return at most one row for each, with both coordinates or neither.

        Providers whose requests can fail flag the rows they return as ``ANSWERED``. An address with no row is then
        treated as unanswered rather than unmatched.
        """


def get_valid_address_points(address_points_df: DataFrame) -> DataFrame:
    """Return the address points that have an address and both coordinates, adding ``plain_address``."""
    valid_df = address_points_df.where(
        "address IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL"
    )
    return valid_df.withColumn("plain_address", plain_address(col("address")))


@dataclass(frozen=True)
class RegisterProvider:
    """Provider backed by an address point table. Duplicate addresses resolve to the lowest ``point_id``."""

    address_points: DataFrame

    def locate(self, addresses_df: DataFrame) -> DataFrame:
        """Return coordinates for all valid addresses. Spark pushes the caller's filter below the aggregation."""
        coordinates = [
            min_by(axis, "point_id").alias(axis) for axis in ("longitude", "latitude")
        ]
        return (
            get_valid_address_points(self.address_points)
            .groupBy("plain_address")
            .agg(*coordinates)
        )


@dataclass(frozen=True)
class RecordedProvider:
    """Provider backed by recorded responses. Uses each address's highest ``reply_id``, even if it has no match."""

    replies: DataFrame

    def locate(self, addresses_df: DataFrame) -> DataFrame:
        """Return every address with a recorded response. Spark applies the caller's address filter before parsing."""
        coordinates = [
            max_by(axis, "reply_id").alias(axis) for axis in ("longitude", "latitude")
        ]
        responses_df = self.replies.withColumn(
            "plain_address", plain_address(col("address"))
        )
        return (
            with_top_candidate(responses_df).groupBy("plain_address").agg(*coordinates)
        )


def with_top_candidate(responses_df: DataFrame) -> DataFrame:
    """Parse each response, adding the first candidate's ``longitude`` and ``latitude``, ``outcome`` and ``error_code``.

    ``outcome`` is 'found', 'no_location', 'no_candidates' or, for a failed or malformed response, 'error'.
    """
    body = col("body")
    parsed = when(
        is_well_formed(body), from_json(body, "candidates variant, error variant")
    )
    responses_df = with_computed_columns(responses_df, _reply=parsed)
    top_candidate = try_variant_get("_reply.candidates", "$[0]", "variant")
    x, y = (
        as_number(
            try_variant_get("_reply.candidates", f"$[0].location.{axis}", "variant")
        )
        for axis in "xy"
    )
    responses_df = responses_df.withColumns({"_x": x, "_y": y})
    outcome = (
        when(~col("status").eqNullSafe(200) | isnull("_reply"), "error")
        .when(top_candidate.isNull(), "no_candidates")
        .when(isnull("_x") | isnull("_y"), "no_location")
        .otherwise("found")
    )
    is_found = col("outcome") == "found"
    columns = {
        "longitude": when(is_found, col("_x")),
        "latitude": when(is_found, col("_y")),
        "error_code": try_variant_get("_reply.error", "$.code", "int"),
    }
    return (
        responses_df.withColumn("outcome", outcome)
        .withColumns(columns)
        .drop("_reply", "_x", "_y")
    )


def select_id_address_pairs(df: DataFrame, id_col: str, address: Column) -> DataFrame:
    """Select the ID and ``full_address``, dropping rows with a null ID."""
    return df.where(isnotnull(id_col)).select(id_col, address.alias("full_address"))


def _lookup_addresses(df: DataFrame, provider: Provider) -> DataFrame:
    normalized_df = df.withColumn("plain_address", plain_address(col("full_address")))
    address_keys = KeySet(normalized_df, ["plain_address"])
    return address_keys.look_up(
        normalized_df, provider.locate(address_keys.distinct)
    ).drop("plain_address")


def geocode(df: DataFrame, provider: Provider) -> DataFrame:
    """Add ``longitude`` and ``latitude`` for ``full_address``. Both are null for unmatched or unanswered addresses."""
    return _lookup_addresses(df, provider).drop(ANSWERED)


def geocode_answered_keys(df: DataFrame, provider: Provider, key: str) -> DataFrame:
    """Geocode rows for storage, excluding keys with any unanswered address so that they can be retried."""
    geocoded_df = _lookup_addresses(df, provider)
    if ANSWERED not in geocoded_df.columns:
        return geocoded_df
    geocoded_df = checkpoint_rows(geocoded_df)
    unanswered_df = geocoded_df.where(isnotnull("full_address") & isnull(ANSWERED))
    if unanswered_count := unanswered_df.count():
        log.warning(
            "The provider gave no answer for %d addresses, which stay in the backlog",
            unanswered_count,
        )
    return KeySet(unanswered_df, [key]).others(geocoded_df).drop(ANSWERED)


def geocode_with_fallback(
    df: DataFrame, providers: Mapping[str, Provider]
) -> DataFrame:
    """Try each provider in order on the addresses still unmatched, recording the one that matched in ``provider``."""
    matched_dfs = []
    for name, provider in providers.items():
        geocoded_df = checkpoint_rows(
            geocode_answered_keys(df, provider, "full_address")
        )
        matched_dfs.append(
            geocoded_df.where("latitude IS NOT NULL").withColumn("provider", lit(name))
        )
        df = geocoded_df.where("latitude IS NULL").drop("longitude", "latitude")
    return union_by_name([*matched_dfs, df.withColumn("provider", lit(NO_PROVIDER))])


def join_failures_to_source(
    geocodes_df: DataFrame,
    source_df: DataFrame,
    id_col: str,
    geocode_cols: Sequence[str],
    source_cols: Sequence[str],
    where: str | None = None,
) -> DataFrame:
    """Left join failed geocodes to the source rows by ID. Source columns are null if the ID is no longer present.

    ``where`` may reference any column from either side; qualify ambiguous names as ``g.name`` or ``t.name``.
    """
    failures_df = geocodes_df.where("latitude IS NULL")
    dfs_by_alias = {"g": failures_df, "t": source_df}
    struct_dfs = {
        alias: df.select(id_col, struct("*").alias(alias))
        for alias, df in dfs_by_alias.items()
    }
    # Salt the source side because its IDs may be heavily skewed.
    matched_df = salted_join(struct_dfs["t"], struct_dfs["g"], [id_col], "inner")
    unmatched_df = anti_join_keys(struct_dfs["g"], source_df, [id_col])
    joined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    if where:
        unqualified_cols = {
            name: col(alias)[name]
            for alias in ("t", "g")
            for name in dfs_by_alias[alias].columns
        }
        joined_df = joined_df.withColumns(
            {
                name: value
                for name, value in unqualified_cols.items()
                if name not in joined_df.columns
            }
        ).where(where)
    output_cols = [("g", name) for name in geocode_cols] + [
        ("t", name) for name in source_cols
    ]
    return joined_df.select(
        id_col, *[col(alias)[name].alias(name) for alias, name in output_cols]
    )


def find_address_changes(
    history_df: DataFrame, id_col: str, address: Column, load_col: str, updated_col: str
) -> DataFrame:
    """Find IDs whose current address matches none of the addresses in their first load, when they were geocoded.

    The current row is chosen by highest load, then latest update time, then lowest address in sort order. Returns the
    ID, ``first_load``, ``current_load`` and the current ``full_address``. Uses two aggregations to avoid a join or
    window function.
    """
    df = history_df.where(isnotnull(id_col)).withColumn("full_address", address)
    age = lit("1970-01-01").cast(history_df.schema[updated_col].dataType) - col(
        updated_col
    )
    sort_key = struct(
        (-col(load_col)).alias("load"),
        isnull(updated_col).alias("undated"),
        age.alias("age"),
        "full_address",
    )
    addresses_df = df.groupBy(id_col, plain_address(col("full_address"))).agg(
        F.min(sort_key).alias("rank"), F.min(load_col).alias("known_since")
    )
    latest_df = addresses_df.groupBy(id_col).agg(
        F.min("known_since").alias("first_load"),
        F.min(struct("rank", "known_since")).alias("now"),
    )
    return latest_df.where("now.known_since > first_load").select(
        id_col,
        "first_load",
        (-col("now.rank.load")).alias("current_load"),
        "now.rank.full_address",
    )


def check_pins(
    geocoded_df: DataFrame, index: ShapeIndex, pin_x: str, pin_y: str
) -> DataFrame:
    """Check whether each row's map pin falls in the same shape as its geocoded address.

    Adds ``address_shape``, ``pin_shape`` and a ``verdict``: 'unchecked' if the pin or address shape is missing,
    'agrees' if the shapes match, 'swapped' if they match with the pin's coordinates swapped, or 'elsewhere' otherwise.
    """
    points = {
        "address_shape": ("longitude", "latitude"),
        "pin_shape": (pin_x, pin_y),
        "swapped_shape": (pin_y, pin_x),
    }
    for name, (x, y) in points.items():
        geocoded_df = index.locate(geocoded_df, x, y).select(
            *geocoded_df.columns, col("shape_id").alias(name)
        )
    verdict = (
        when(~all_keys_not_null([pin_x, pin_y, "address_shape"]), "unchecked")
        .when(col("pin_shape") == col("address_shape"), "agrees")
        .when(col("swapped_shape") == col("address_shape"), "swapped")
        .otherwise("elsewhere")
    )
    return geocoded_df.withColumn("verdict", verdict).drop("swapped_shape")
