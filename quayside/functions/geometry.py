"""Convert GeoJSON geometries to nested arrays and well-known text (WKT).

A geometry is a struct of ``type`` and ``coordinates``. Coordinates are stored as a JSON string because their nesting
depth varies by type. A GeometryCollection stores ``geometries`` as a JSON string instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    flatten,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract_all,
    repeat,
    replace,
    size,
    transform,
    upper,
    when,
)

GEOMETRY_SCHEMA = "struct<type: string, coordinates: string, geometries: string>"

# Number of array levels enclosing a position in each GeoJSON geometry type.
NESTING_DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
_MAX_NESTING_DEPTH = max(NESTING_DEPTHS.values())
_COLLECTION = "GeometryCollection"


def _nesting_depth(geometry: Column) -> Column:
    entries = ", ".join(f"'{name}', {depth}" for name, depth in NESTING_DEPTHS.items())
    return expr(f"map({entries})")[geometry["type"]]


def parts(geometry: Column) -> Column:
    """Parse coordinates and normalize them to MultiPolygon nesting: parts, rings, positions, ordinates."""
    pad_depth = _MAX_NESTING_DEPTH - _nesting_depth(geometry)
    wrapped = concat(
        repeat(lit("["), pad_depth),
        geometry["coordinates"],
        repeat(lit("]"), pad_depth),
    )
    return from_json(wrapped, "array<array<array<array<double>>>>")


def extract_polygons(geometry: Column) -> Column:
    """Return the polygons of a Polygon or MultiPolygon as arrays of rings, or an empty array for other types."""
    polygons = F.filter(parts(geometry), lambda rings: size(rings) > 0)
    return coalesce(
        when(geometry["type"].isin("Polygon", "MultiPolygon"), polygons), array()
    )


def _members(collection: Column) -> Column:
    """Extract a collection's simple geometries at any depth by matching JSON objects with no nested objects."""
    objects = regexp_extract_all(
        collection["geometries"], lit(r'\{[^{}]*"coordinates"[^{}]*\}'), 0
    )
    return coalesce(
        transform(objects, lambda member: from_json(member, GEOMETRY_SCHEMA)), array()
    )


def _simple_geometry_positions(geometry: Column) -> Column:
    positions = F.filter(
        flatten(flatten(parts(geometry))), lambda position: size(position) >= 2
    )
    return coalesce(positions, array())


def extract_positions(geometry: Column) -> Column:
    """Return all positions in input order, or an empty array for a null or empty geometry."""
    member_positions = flatten(
        transform(_members(geometry), _simple_geometry_positions)
    )
    return when(geometry["type"] == _COLLECTION, member_positions).otherwise(
        _simple_geometry_positions(geometry)
    )


def to_wkt(geometry: Column, decimals: int = 6) -> Column:
    """Serialize a geometry to 2D WKT with a fixed number of decimal places, such as 'POINT (1.50 2.00)'.

    Empty rings and parts are dropped, and nested collections are flattened.
    """
    members = array_join(
        transform(
            _members(geometry), lambda member: _simple_geometry_to_wkt(member, decimals)
        ),
        ", ",
    )
    collection_wkt = replace(
        format_string("GEOMETRYCOLLECTION (%s)", members), lit(" ()"), lit(" EMPTY")
    )
    return when(geometry["type"] == _COLLECTION, collection_wkt).otherwise(
        _simple_geometry_to_wkt(geometry, decimals)
    )


def _simple_geometry_to_wkt(geometry: Column, decimals: int) -> Column:
    is_multipoint = geometry["type"] == "MultiPoint"

    def format_position(position: Column) -> Column:
        x, y = (
            get(position, axis).try_cast(f"decimal(38, {decimals})").cast("string")
            for axis in (0, 1)
        )
        pair = concat(x, lit(" "), y)
        return when(is_multipoint, concat(lit("("), pair, lit(")"))).otherwise(pair)

    def format_array(items: Column, depth: int) -> Column:
        def format_element(element: Column) -> Column:
            return when(size(element) > 0, format_array(element, depth - 1))

        formatted_items = transform(
            items, format_position if depth == 1 else format_element
        )
        return concat(lit("("), array_join(formatted_items, ", "), lit(")"))

    # Format at MultiPolygon depth, then replace the outer parentheses with the number the actual type requires.
    inner = btrim(format_array(parts(geometry), _MAX_NESTING_DEPTH), lit("()"))
    depth = _nesting_depth(geometry) + geometry["type"].endswith("Point").cast("int")
    body = concat(repeat(lit("("), depth), inner, repeat(lit(")"), depth))
    coordinates_wkt = when(geometry["coordinates"].rlike("[0-9]"), body).when(
        depth.isNotNull(), lit("EMPTY")
    )
    return concat(upper(geometry["type"]), lit(" "), coordinates_wkt)
