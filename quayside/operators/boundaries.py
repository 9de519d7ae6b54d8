"""Enrich county boundaries with state names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, map_concat, map_filter

from quayside.functions.json_values import as_text
from quayside.operators.joins import dimension_join

# State-level rows have all-zero county, place and city codes.
STATE_LEVEL_FILTER = (
    "county_code = '000' AND place_code = '00000' AND city_code = '00000'"
)


def select_state_rows(area_codes: DataFrame) -> DataFrame:
    """Return ``state_code`` and ``state_name`` from the state-level rows of ``area_codes``."""
    return area_codes.where(STATE_LEVEL_FILTER).select(
        "state_code", col("area_name").alias("state_name")
    )


def with_state_names(features: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Add the STATE_NAME property to each feature, producing one row per state row that matches its STATE."""
    keyed = features.withColumn("state_code", as_text(col("fields")["STATE"]))
    joined = dimension_join(keyed, select_state_rows(area_codes), ["state_code"])
    other_fields = map_filter(
        coalesce("fields", create_map()), lambda name, _: name != "STATE_NAME"
    )
    state_name_field = create_map(lit("STATE_NAME"), col("state_name").cast("variant"))
    return joined.withColumn(
        "fields", map_concat(other_fields, state_name_field)
    ).select(*features.columns)


def counties(features: DataFrame, area_codes: DataFrame | None = None) -> DataFrame:
    """Build shapes for ``locate_points``: ``shape_id``, ``geometry``, ``county`` and, given area codes, ``state``."""
    fields = col("fields")
    shapes = features.select(
        "shape_id",
        "geometry",
        as_text(fields["NAME"]).alias("county"),
        as_text(fields["STATE"]).alias("state_code"),
    )
    if area_codes is not None:
        states = (
            select_state_rows(area_codes)
            .groupBy("state_code")
            .agg(F.min("state_name").alias("state"))
        )
        shapes = dimension_join(shapes, states, ["state_code"])
    return shapes.drop("state_code")
