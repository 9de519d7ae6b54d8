"""Parse GeoJSON into rows of ``fields`` (the feature properties) and ``geometry``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    isnull,
    posexplode,
    when,
)

from quayside.files import escape_glob_paths
from quayside.functions.geometry import GEOMETRY_SCHEMA
from quayside.functions.json_values import (
    RECORD_TYPE,
    is_well_formed,
    json_at,
    json_objects,
)
from quayside.functions.text import UTF_8, decode_text
from quayside.operators.columns import with_computed_columns
from quayside.session import spread

# Quarantine reasons for files that are not valid FeatureCollections.
MALFORMED = "not well-formed JSON"
NO_FEATURES = "no features"

_FEATURE_SCHEMA = f"struct<properties: {RECORD_TYPE}, geometry: {GEOMETRY_SCHEMA}>"


def extract_feature_json(text: Column) -> Column:
    """Return a collection's ``features`` as an array of JSON strings, or null if it has no such array."""
    return json_at(text, ["features"], "array<string>")


def decode_geojson_files(files: DataFrame) -> DataFrame:
    """Decode each file into ``file_id``, ``name`` and ``text``, setting ``problem`` if it is not a FeatureCollection."""
    text = col("text")
    problem = when(~is_well_formed(text), MALFORMED).when(
        isnull(extract_feature_json(text)), NO_FEATURES
    )
    decoded_df = spread(files).withColumn("text", decode_text(col("content"), UTF_8))
    return decoded_df.select("file_id", "name", "text", problem.alias("problem"))


def explode_feature_collections(
    documents: DataFrame, text: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode well-formed FeatureCollections into one row per feature, with a 1-based ``feature_no``."""
    exploded_df = documents.select(
        *keep_columns, posexplode(json_objects(text, ["features"], _FEATURE_SCHEMA))
    )
    return exploded_df.selectExpr(
        *keep_columns,
        "pos + 1 AS feature_no",
        "col.properties AS fields",
        "col.geometry",
    )


def parse_features(
    documents: DataFrame, text: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Parse one Feature per row. ``fields`` and ``geometry`` are null if the text is not a Feature."""
    parsed_df = with_computed_columns(
        documents, _feature=from_json(text, _FEATURE_SCHEMA)
    )
    return parsed_df.selectExpr(
        *keep_columns, "_feature.properties AS fields", "_feature.geometry"
    )


def parse_valid_features(
    documents: DataFrame, text: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Parse one Feature per row, dropping rows with malformed JSON."""
    return parse_features(documents.where(is_well_formed(text)), text, keep_columns)


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read boundary features, loading each file fully into memory. ``shape_id`` combines file name and position."""
    files = spark.read.text(path, wholetext=True).select(
        "value", col("_metadata.file_name").alias("file")
    )
    features = explode_feature_collections(files, col("value"), ["file"])
    return features.select(
        format_string("%s #%09d", "file", "feature_no").alias("shape_id"),
        "fields",
        "geometry",
    )


def read_feature_lines(
    spark: SparkSession, paths: Sequence[str], properties_ddl: str
) -> DataFrame:
    """Read ``id``, ``geometry`` and ``properties`` (typed by ``properties_ddl``) from collections with one feature per line.

    This library and GDAL write that layout. Such files are splittable, so they can be any size.
    """
    schema = f"type string, id string, geometry {GEOMETRY_SCHEMA}, properties struct<{properties_ddl}>"
    # Only each line's first value is parsed, so trailing commas are harmless. The filter drops header and footer lines.
    return (
        spark.read.json(escape_glob_paths(paths), schema, lineSep="\n")
        .where("type = 'Feature'")
        .drop("type")
    )
