"""Jobs that process recorded response pages from two full extracts (pulls 1 and 2) of the permit feature layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get

from quayside.functions.geometry import extract_positions
from quayside.functions.json_values import as_text
from quayside.jobs import raw
from quayside.jobs.places import read_county_features, county_of_point_sql
from quayside.operators.boundaries import counties
from quayside.operators.columns import with_computed_columns
from quayside.operators.drift import detect_schema_drift
from quayside.operators.joins import dimension_join
from quayside.operators.records import profile_epoch_fields
from quayside.operators.spatial import locate_points
from quayside.plans.layer_loads import get_layer_watermarks, load_layers, sync_layers
from quayside.plans.promotion import promote_overwrite
from quayside.sources.feature_layers import (
    LAYER_REQUEST_KEY,
    LayerColumns,
    find_deleted_features,
)
from quayside.sources.geojson import explode_feature_collections
from quayside.sources.responses import get_latest_pages
from quayside.streaming.loads import feature_stream
from quayside.warehouse import REPORTING

PERMIT_COLUMNS = LayerColumns(
    integers=["lanes"],
    floats=["width_ft"],
    dates=["issue_date", "last_edited_date", "CloseDate", "expires"],
    texts=["permit_type", "status", "update_note"],
    others_as_columns=False,
)

_PAGES_SQL = raw.latest_valid_response_sql(
    "feature_pages", "layer, pull_no, page_offset"
)


def _epoch_to_timestamp_sql(name: str) -> str:
    return f"timezone('UTC', epoch_ms((p ->> '{name}')::BIGINT))"


def _features_sql(pages_sql: str = _PAGES_SQL) -> str:
    return f"""
SELECT *, f -> 'properties' AS p, (p ->> 'OBJECTID')::BIGINT AS objectid, p ->> 'status' AS status,
       p ->> 'permit_type' AS permit_type, {_epoch_to_timestamp_sql("last_edited_date")} AS last_edited_date
FROM (SELECT layer, pull_no, response_id, unnest(features) AS f, generate_subscripts(features, 1) AS feature_no
      FROM (SELECT *, json_extract(body, '$.features[*]') AS features FROM ({pages_sql})))"""


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = get_latest_pages(
        raw.read(spark, data_dir, "feature_pages"), LAYER_REQUEST_KEY
    )
    return explode_feature_collections(pages, col("body"), ["layer", "pull_no"])


def feature_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all features from every layer and pull."""
    responses = raw.read(spark, data_dir, "feature_pages")
    permits = load_layers(
        responses, raw.create_feed(spark, "maps"), "permits", columns=PERMIT_COLUMNS
    ).read()
    date_columns = [
        "issue_date",
        "last_edited_date",
        "CloseDate AS close_date",
        "expires",
    ]
    key_columns = ["layer", "pull_no", "OBJECTID AS objectid"]
    return permits.selectExpr(
        *key_columns,
        "status",
        "update_note",
        *date_columns,
        "lanes",
        "width_ft",
        "geometry_wkt",
    )


def _wkt_list_sql(coordinates: str, depth: int, point_format: str = "%.6f %.6f") -> str:
    item = f"c{depth}"
    item_sql = (
        f"printf('{point_format}', {item}[1], {item}[2])"
        if depth == 1
        else _wkt_list_sql(item, depth - 1)
    )
    return (
        f"'(' || array_to_string([{item_sql} FOR {item} IN {coordinates}], ', ') || ')'"
    )


STAGED_FEATURES_SQL = f"""
SELECT layer, pull_no, objectid, status, p ->> 'update_note' AS update_note, {_epoch_to_timestamp_sql("issue_date")} AS issue_date,
       last_edited_date, {_epoch_to_timestamp_sql("CloseDate")} AS close_date, {_epoch_to_timestamp_sql("expires")} AS expires,
       try_cast(trunc(try_cast(p ->> 'lanes' AS DOUBLE)) AS INT) AS lanes,
       try_cast(p ->> 'width_ft' AS DOUBLE) AS width_ft,
       upper(kind) || ' ' || CASE WHEN json_array_length(c) = 0 THEN 'EMPTY'
           WHEN kind = 'Point' THEN {_wkt_list_sql("[c::DOUBLE[]]", 1)}
           WHEN kind = 'MultiPoint' THEN {_wkt_list_sql("c::DOUBLE[][]", 1, "(%.6f %.6f)")}
           WHEN kind = 'LineString' THEN {_wkt_list_sql("c::DOUBLE[][]", 1)}
           WHEN kind = 'MultiPolygon' THEN {_wkt_list_sql("c::DOUBLE[][][][]", 3)}
           ELSE {_wkt_list_sql("c::DOUBLE[][][]", 2)} END AS geometry_wkt
FROM (SELECT *, f ->> '$.geometry.type' AS kind, f -> '$.geometry.coordinates' AS c FROM ({_features_sql()}))"""


def feature_layer_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and promote pull 1, then stage active features from pull 2 edited after their layer's watermark."""
    responses = raw.read(spark, data_dir, "feature_pages")
    feed = raw.create_feed(spark, "maps")
    load_layers(responses.where("pull_no = 1"), feed, "permits", columns=PERMIT_COLUMNS)
    promote_overwrite(feed, ["permits"])
    staging = load_layers(
        responses.where("pull_no = 2"),
        feed,
        "permits",
        columns=PERMIT_COLUMNS,
        update_column="last_edited_date",
        where="status = 'active'",
    )
    staged = staging.read().selectExpr(
        "layer", "OBJECTID AS objectid", "permit_type", "last_edited_date"
    )
    return dimension_join(
        staged,
        get_layer_watermarks(feed.master("permits").read(), "last_edited_date"),
        ["layer"],
    )


_WITH_WATERMARK_SQL = f"""
WITH features AS ({_features_sql()}),
marks AS (SELECT layer, timezone('UTC', date_trunc('day', timezone('UTC', max(last_edited_date)))::TIMESTAMP) AS mark
          FROM features WHERE pull_no = 1 GROUP BY 1),
staged AS (SELECT * FROM features LEFT JOIN marks USING (layer)
           WHERE pull_no = 2 AND (mark IS NULL OR last_edited_date > mark))"""
EDITED_FEATURES_SQL = f"""{_WITH_WATERMARK_SQL}
SELECT layer, objectid, permit_type, last_edited_date, mark FROM staged WHERE status = 'active'"""


def feature_layer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync pull 1 and then pull 2 into the permits master table and return its rows."""
    responses = raw.read(spark, data_dir, "feature_pages")
    feed = raw.create_feed(spark, "maps")
    for pull_no in (1, 2):
        pull_responses = responses.where(col("pull_no") == pull_no)
        sync_layers(
            pull_responses, feed, "permits", "last_edited_date", columns=PERMIT_COLUMNS
        )
    permits = feed.master("permits").read()
    return permits.selectExpr(
        "layer",
        "OBJECTID AS objectid",
        "pull_no",
        "status",
        "permit_type",
        "last_edited_date",
    )


SYNCED_FEATURES_SQL = f"""{_WITH_WATERMARK_SQL}
SELECT layer, objectid, pull_no, status, permit_type, last_edited_date FROM features m
WHERE pull_no = 1 AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.layer = m.layer AND s.objectid = m.objectid)
UNION ALL SELECT layer, objectid, pull_no, status, permit_type, last_edited_date FROM staged"""


def feature_layer_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List features deleted at the source. A sync does not remove these from the master table."""
    return find_deleted_features(
        get_latest_pages(raw.read(spark, data_dir, "feature_pages"), LAYER_REQUEST_KEY)
    )


DELETED_FEATURES_SQL = f"""
WITH last_pulls AS (
    SELECT layer, pull_no, bool_and(arrived) AS is_certain
    FROM (SELECT layer, pull_no, bool_or(coalesce(status = 200 AND json_valid(body), false)) AS arrived
          FROM feature_pages GROUP BY layer, pull_no, page_offset)
    GROUP BY 1, 2 QUALIFY pull_no = max(pull_no) OVER (PARTITION BY layer))
SELECT layer, objectid AS feature_id, max(f.pull_no) AS last_seen, is_certain
FROM ({_features_sql()}) f JOIN last_pulls USING (layer) WHERE objectid IS NOT NULL
GROUP BY layer, objectid, is_certain, last_pulls.pull_no HAVING last_seen < last_pulls.pull_no"""


def feature_layer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's schema drift across pulls and pages: added properties, type changes and merged types."""
    pages = get_latest_pages(
        raw.read(spark, data_dir, "feature_pages").where("pull_no IN (1, 2)"),
        LAYER_REQUEST_KEY,
    )
    features = explode_feature_collections(pages, col("body"), LAYER_REQUEST_KEY)
    return detect_schema_drift(features, ["layer"], col("pull_no") == 2, "page_offset")


def _type_sql(where: str) -> str:
    types_sql = f"list(DISTINCT kind) FILTER ({where})"
    return f"""CASE WHEN {types_sql} IS NULL THEN 'absent' WHEN list_has_all(['null'], {types_sql}) THEN 'null'
        WHEN list_has_all(['null', 'boolean'], {types_sql}) THEN 'boolean'
        WHEN list_has_all(['null', 'integer'], {types_sql}) THEN 'integer'
        WHEN list_has_all(['null', 'integer', 'float'], {types_sql}) THEN 'float' ELSE 'text' END"""


PROPERTY_DRIFT_SQL = f"""
WITH features AS (SELECT *, unnest(json_extract(body, '$.features[*].properties')) AS p FROM ({_PAGES_SQL})),
kinds AS (
    SELECT layer, pull_no, page_offset, column_name, p -> column_name AS v,
           CASE WHEN coalesce(json_type(v), 'NULL') = 'NULL' THEN 'null' WHEN json_type(v) = 'BOOLEAN' THEN 'boolean'
                WHEN json_type(v) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'text'
                WHEN v::DOUBLE = floor(v::DOUBLE) AND abs(v::DOUBLE) < 2 ** 63 THEN 'integer' ELSE 'float' END AS kind
    FROM (SELECT layer, pull_no, page_offset, p, unnest(json_keys(p)) AS column_name FROM features)),
pages AS (SELECT layer, pull_no, column_name, {_type_sql("true")} AS kind FROM kinds GROUP BY 1, 2, 3, page_offset)
SELECT layer, column_name, {_type_sql("pull_no = 1")} AS master_type, {_type_sql("pull_no = 2")} AS staged_type,
       {_type_sql("true")} AS merged_type,
       CASE WHEN master_type = 'absent' THEN 'added' WHEN merged_type <> master_type THEN 'widened' ELSE 'none' END
           AS change,
       greatest(count(DISTINCT kind) FILTER (pull_no = 1 AND kind <> 'null'),
                count(DISTINCT kind) FILTER (pull_no = 2 AND kind <> 'null')) > 1 AS pages_disagree
FROM pages GROUP BY 1, 2"""


def stream_feature_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert features from the response stream, keeping the most recently received version of each."""
    responses = raw.read_stream(spark, data_dir, "feature_pages")
    feed = raw.create_feed(spark, "maps")
    feature_stream(
        responses, feed, "permits", raw.create_stream_run(spark), PERMIT_COLUMNS
    ).awaitTermination()
    permits = feed.master("permits").read()
    return permits.selectExpr(
        "layer",
        "OBJECTID AS objectid",
        "pull_no",
        "response_id",
        "status",
        "last_edited_date",
    )


LAST_RECEIVED_FEATURES_SQL = f"""
SELECT layer, objectid, pull_no, response_id, status, last_edited_date
FROM ({_features_sql(raw.latest_valid_response_sql("feature_pages", "response_id"))}) WHERE objectid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layer, objectid ORDER BY pull_no DESC, response_id DESC, feature_no DESC) = 1"""


def epoch_column_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect properties that hold epoch milliseconds and report their range per layer and pull."""
    return profile_epoch_fields(
        _read_features(spark, data_dir), ["layer", "pull_no"], listed=["expires"]
    )


EPOCH_PROPERTIES_SQL = f"""
WITH named AS (SELECT layer, pull_no, p, unnest(json_keys(p)) AS column_name FROM ({_features_sql()})),
fields AS (SELECT layer, pull_no, column_name, json_extract(p, '/' || column_name)::VARCHAR AS value FROM named)
SELECT layer, pull_no, column_name,
       bool_and(regexp_matches(value, '^(null|-?[0-9])'))
           AND (column_name ILIKE '%date%' OR column_name = 'expires' AND bool_or(value <> 'null')) AS converted,
       CASE WHEN converted THEN timezone('UTC', epoch_ms(min(try_cast(value AS BIGINT)))) END AS earliest,
       CASE WHEN converted THEN timezone('UTC', epoch_ms(max(try_cast(value AS BIGINT)))) END AS latest
FROM fields GROUP BY 1, 2, 3"""


def permits_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits by pull, county and type, locating each permit by the first vertex of its geometry."""
    features = with_computed_columns(
        _read_features(spark, data_dir),
        first=get(extract_positions(col("geometry")), 0),
    )
    properties = [
        as_text(col("fields")[name]).alias(name) for name in ("permit_type", "status")
    ]
    points = features.select(
        "pull_no", *properties, get("first", 0).alias("x"), get("first", 1).alias("y")
    )
    points_with_county = locate_points(
        points, counties(read_county_features(spark, data_dir)), "x", "y"
    )
    counts = points_with_county.groupBy(
        "pull_no", "shape_id", "permit_type", "county"
    ).agg(
        count("*").alias("feature_count"),
        count_if(col("status") == "active").alias("active_count"),
    )
    report = raw.create_feed(spark, "maps").table(REPORTING, "permits_by_county")
    report.overwrite(counts)
    return report.read()


PERMIT_COUNTS_SQL = rf"""
WITH points AS (
    SELECT pull_no, permit_type, status, numbers[1]::DOUBLE AS x, numbers[2]::DOUBLE AS y
    FROM (SELECT *, regexp_extract_all(f ->> '$.geometry.coordinates', '-?\d[-+.\deE]*') AS numbers
          FROM ({_features_sql()})))
SELECT pull_no, shape_id, permit_type, county, count(*) AS feature_count,
       count(*) FILTER (status = 'active') AS active_count
FROM points LEFT JOIN ({county_of_point_sql("points")}) USING (x, y) GROUP BY ALL"""

JOBS = (
    feature_layer_load,
    feature_layer_incremental_load,
    feature_layer_sync,
    feature_layer_deletions,
    feature_layer_drift,
    stream_feature_sync,
    epoch_column_detect,
    permits_by_county,
)
