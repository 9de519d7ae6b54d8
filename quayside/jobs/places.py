"""Jobs that process county boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, size

from quayside.functions.geometry import extract_polygons, extract_positions
from quayside.jobs import raw
from quayside.operators.boundaries import counties
from quayside.operators.spatial import locate_points
from quayside.plans.exports import export_boundaries
from quayside.session import new_scratch_dir
from quayside.sources.geojson import read_feature_lines, parse_valid_features

STATE_ROWS_SQL = """SELECT state_code, area_name FROM area_codes
    WHERE county_code = '000' AND place_code = '00000' AND city_code = '00000'"""
_SHAPES_SQL = """
SELECT shape_id, f ->> '$.properties.STATE' AS state_code, f ->> '$.properties.COUNTY' AS county_code,
       f ->> '$.properties.NAME' AS county, f ->> '$.geometry.type' AS geometry_type,
       CASE geometry_type WHEN 'Polygon' THEN [(f -> '$.geometry.coordinates')::DOUBLE[][][]]
            WHEN 'MultiPolygon' THEN (f -> '$.geometry.coordinates')::DOUBLE[][][][] ELSE [] END AS polygons
FROM (SELECT shape_id, try_cast(feature AS JSON) AS f FROM county_shapes) WHERE f IS NOT NULL"""


def county_of_point_sql(points: str) -> str:
    """Build DuckDB SQL that finds the county containing each distinct (x, y) in a relation.

    Uses ray casting against every edge of the polygons whose bounding box contains the point.
    Unmatched points are omitted.
    """
    return f"""
WITH shapes AS ({_SHAPES_SQL}),
parts AS (SELECT shape_id, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings FROM shapes),
edges AS (SELECT shape_id, part, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
          FROM (SELECT shape_id, part, unnest(ring) AS a, unnest(list_append(ring[2:], ring[1])) AS b
                FROM (SELECT shape_id, part, unnest(rings) AS ring FROM parts))),
boxes AS (SELECT shape_id, part, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
          FROM edges GROUP BY 1, 2),
near AS (SELECT x, y, shape_id, part FROM (SELECT DISTINCT x, y FROM {points})
         JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north),
held AS (SELECT x, y, shape_id FROM near JOIN edges USING (shape_id, part) GROUP BY x, y, shape_id, part
         HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                        AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
             OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1)
SELECT x, y, shape_id, county, state
FROM (SELECT x, y, min(shape_id) AS shape_id FROM held GROUP BY 1, 2) JOIN shapes USING (shape_id)
LEFT JOIN (SELECT state_code, min(area_name) AS state FROM ({STATE_ROWS_SQL}) GROUP BY 1) USING (state_code)"""


def read_county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid GeoJSON features from the county boundary file."""
    return parse_valid_features(
        raw.read(spark, data_dir, "county_shapes"), col("feature"), ["shape_id"]
    )


def counties_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries with their county and state names."""
    return counties(
        read_county_features(spark, data_dir), raw.read(spark, data_dir, "area_codes")
    )


def point_in_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each service request with the county and state containing its coordinates."""
    points = raw.read(spark, data_dir, "service_requests").select(
        "request_id", "load_no", "longitude", "latitude"
    )
    return locate_points(points, counties_with_states(spark, data_dir))


REQUEST_COUNTIES_SQL = f"""
SELECT request_id, load_no, longitude, latitude, shape_id, county, c.state
FROM service_requests
LEFT JOIN ({county_of_point_sql("(SELECT longitude AS x, latitude AS y FROM service_requests)")}) c
       ON longitude = x AND latitude = y"""


def county_boundary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the boundaries with state names as GeoJSON, then read the files back and summarize each feature."""
    area_codes = raw.read(spark, data_dir, "area_codes")
    paths = export_boundaries(
        read_county_features(spark, data_dir), area_codes, new_scratch_dir(spark)
    )
    geometry = col("geometry")
    return read_feature_lines(
        spark, paths, "STATE string, COUNTY string, NAME string, STATE_NAME string"
    ).select(
        col("id").cast("bigint").alias("shape_id"),
        col("properties.STATE").alias("state_code"),
        col("properties.COUNTY").alias("county_code"),
        col("properties.NAME").alias("county_name"),
        col("properties.STATE_NAME").alias("state_name"),
        geometry["type"].alias("geometry_type"),
        size(extract_polygons(geometry)).alias("polygon_count"),
        size(flatten(extract_polygons(geometry))).alias("ring_count"),
        size(extract_positions(geometry)).alias("vertex_count"),
    )


NAMED_BOUNDARIES_SQL = f"""
SELECT shape_id, state_code, county_code, county AS county_name, area_name AS state_name, geometry_type,
       len(polygons)::INT AS polygon_count, len(flatten(polygons))::INT AS ring_count,
       len(flatten(flatten(polygons)))::INT AS vertex_count
FROM ({_SHAPES_SQL}) LEFT JOIN ({STATE_ROWS_SQL}) USING (state_code)"""

JOBS = (point_in_county, county_boundary_build)
