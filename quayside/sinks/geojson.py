"""GeoJSON exports: one FeatureCollection per partition, with one feature on each line."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    struct,
    to_json,
)

from quayside.functions.geometry import GEOMETRY_SCHEMA
from quayside.functions.names import column_named
from quayside.functions.numbers import is_finite
from quayside.operators.columns import rename_columns
from quayside.sinks.deliveries import delivery

_COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
_COLLECTION_SUFFIX = "]}"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_point_features(
    df: DataFrame, x: str, y: str, snake_case: bool = False
) -> DataFrame:
    """Convert rows to a Point ``geometry`` and ``fields`` (the other columns), keeping only finite coordinates."""
    property_df = df.drop(x, y)
    names = (
        rename_columns(property_df, "snake") if snake_case else property_df
    ).columns
    properties = struct(
        *[column_named(old).alias(new) for old, new in zip(property_df.columns, names)]
    )
    coordinates = [column_named(name).try_cast("double") for name in (x, y)]
    geometry = struct(lit("Point"), to_json(array(*coordinates)), lit(None)).cast(
        GEOMETRY_SCHEMA
    )
    valid_df = df.where(is_finite(coordinates[0]) & is_finite(coordinates[1]))
    return valid_df.select(properties.alias("fields"), geometry.alias("geometry"))


def _serialize_feature(feature_id: str | None) -> Column:
    content_sql = """nvl('"coordinates":' || geometry.coordinates, '"geometries":' || geometry.geometries)"""
    geometry = concat(
        lit('{"type":"'), "geometry.type", lit('",'), expr(content_sql), lit("}")
    )
    id_parts = (
        [lit('"id":'), btrim(to_json(array(feature_id)), lit("[]")), lit(",")]
        if feature_id
        else []
    )
    return concat(
        lit('{"type":"Feature",'),
        *id_parts,
        lit('"properties":'),
        coalesce(to_json("fields", _JSON_OPTIONS), lit("null")),
        lit(',"geometry":'),
        coalesce(geometry, lit("null")),
        lit("}"),
    )


def _wrap_feature_collection(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Wrap a partition's comma-terminated lines in a FeatureCollection, buffering the last line to strip its comma."""

    def to_batch(lines: pa.Array | list[str]) -> pa.RecordBatch:
        return pa.record_batch([lines], pa.schema({"line": pa.string()}))

    yield to_batch([_COLLECTION_PREFIX])
    last_line = pa.array([], pa.string())
    for batch in filter(len, batches):
        yield to_batch(last_line)
        yield to_batch(batch["line"][:-1])
        last_line = batch["line"][-1:]
    yield to_batch(pc.utf8_rtrim(last_line, ","))
    yield to_batch([_COLLECTION_SUFFIX])


def write_geojson(
    features: DataFrame, folder: str, name: str, feature_id: str | None = None
) -> list[str]:
    """Write rows of ``fields`` and ``geometry`` to '{name}.geojson', '{name}-2.geojson' and so on, without a shuffle.

    Replaces the export's previous delivery and returns the published paths.
    """
    lines = features.select(
        concat(_serialize_feature(feature_id), lit(",")).alias("line")
    )
    writer = lines.mapInArrow(_wrap_feature_collection, "line string").write.option(
        "maxRecordsPerFile", 0
    )
    with delivery(features.sparkSession, folder, name, "geojson") as output:
        writer.mode("append").text(output.drafts)
        return output.publish_parts(
            f"{_COLLECTION_PREFIX}{_COLLECTION_SUFFIX}\n".encode()
        )
