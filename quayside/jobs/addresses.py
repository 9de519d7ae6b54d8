"""Jobs that geocode service request addresses using the address register and a fallback provider."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.files import list_files
from quayside.functions.text import full_address
from quayside.jobs import raw
from quayside.jobs.places import (
    counties_with_states,
    read_county_features,
    county_of_point_sql,
)
from quayside.operators.boundaries import counties
from quayside.operators.geocode import (
    RecordedProvider,
    RegisterProvider,
    check_pins,
    geocode,
    find_address_changes,
    with_top_candidate,
)
from quayside.operators.near_matches import suggest_addresses
from quayside.operators.spatial import ShapeIndex
from quayside.plans.geocoding import (
    deliver_map,
    geocode_addresses,
    geocode_misses,
    report_coverage,
)
from quayside.session import checkpoint_rows, new_scratch_dir
from quayside.sinks.csv_files import CsvExport
from quayside.sources.geocoders import build_request_url
from quayside.sources.geojson import read_feature_lines
from quayside.streaming.once import geocode_stream
from quayside.warehouse import Feed, Table

ENDPOINT = "https://geocoder.example/findAddressCandidates"
GEOCODES = "request_id bigint, full_address string, longitude double, latitude double"

_NORMALIZE_ADDRESS_SQL = "regexp_replace(trim(lower({}), ' '), ' +', ' ', 'g')"
REPLY_OUTCOMES_SQL = """
WITH parsed AS (
    SELECT reply_id, status, try_cast(body AS JSON) AS j, j -> '$.candidates[0].location' AS point
    FROM geocoder_replies)
SELECT reply_id,
       CASE WHEN status IS DISTINCT FROM 200 OR j IS NULL THEN 'error'
            WHEN coalesce(json_array_length(j, '$.candidates'), 0) = 0 THEN 'no_candidates'
            WHEN list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'],
                              [coalesce(json_type(point, '$.x'), ''), coalesce(json_type(point, '$.y'), '')])
            THEN 'found' ELSE 'no_location' END AS outcome,
       CASE WHEN outcome = 'found' THEN (point ->> 'x')::DOUBLE END AS longitude,
       CASE WHEN outcome = 'found' THEN (point ->> 'y')::DOUBLE END AS latitude,
       (j ->> '$.error.code')::INT AS error_code
FROM parsed"""
# Shared CTEs: the requests with their addresses, and each provider's coordinates per normalized address.
WITH_ADDRESSES_SQL = f"""
WITH requests AS (
    SELECT *, trim(concat(num, ' ', street, ' ', city, ', ', state, ' ', zip), ' ') AS full_address,
           {_NORMALIZE_ADDRESS_SQL.format("full_address")} AS plain
    FROM service_requests),
register AS (
    SELECT {_NORMALIZE_ADDRESS_SQL.format("address")} AS plain, longitude AS x, latitude AS y FROM address_points
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY point_id) = 1),
replies AS (
    SELECT {_NORMALIZE_ADDRESS_SQL.format("address")} AS plain, longitude AS x, latitude AS y
    FROM geocoder_replies JOIN ({REPLY_OUTCOMES_SQL}) USING (reply_id)
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY reply_id DESC) = 1),
located AS (
    SELECT request_id, full_address, coalesce(register.x, replies.x) AS x, coalesce(register.y, replies.y) AS y,
           CASE WHEN register.x IS NOT NULL THEN 'first' WHEN replies.x IS NOT NULL THEN 'fallback'
                ELSE 'none' END AS provider
    FROM requests LEFT JOIN register USING (plain) LEFT JOIN replies USING (plain))"""


def request_address() -> Column:
    """Build a single-line address column for a service request."""
    return full_address("num", "street", "city", "state", "zip")


def primary_provider(spark: SparkSession, data_dir: str) -> RegisterProvider:
    """Return the provider backed by the agency's address register."""
    return RegisterProvider(raw.read(spark, data_dir, "address_points"))


def fallback_provider(spark: SparkSession, data_dir: str) -> RecordedProvider:
    """Return the provider backed by recorded responses from an external geocoder."""
    return RecordedProvider(raw.read(spark, data_dir, "geocoder_replies"))


def geocode_all_requests(spark: SparkSession, data_dir: str, feed: Feed) -> Table:
    """Rebuild the feed's service request geocode table from the address register."""
    source = raw.database(spark, data_dir, "service_requests")
    provider = primary_provider(spark, data_dir)
    return geocode_addresses(
        source,
        feed,
        "service_requests",
        "request_id",
        request_address(),
        provider,
        refresh=True,
    )


def _addresses(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return raw.read(spark, data_dir, "service_requests").select(
        *columns, request_address().alias("full_address")
    )


def geocode_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode all requests from scratch and return the geocode table, including unmatched addresses."""
    return raw.read_table_or_empty(
        geocode_all_requests(spark, data_dir, raw.create_feed(spark)), GEOCODES
    )


REGISTER_GEOCODES_SQL = f"""{WITH_ADDRESSES_SQL}
SELECT DISTINCT request_id, full_address, x AS longitude, y AS latitude
FROM requests LEFT JOIN register USING (plain) WHERE request_id IS NOT NULL"""


def geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode unmatched addresses with the fallback provider and add the state and county of each match."""
    feed = raw.create_feed(spark)
    geocode_all_requests(spark, data_dir, feed)
    provider = fallback_provider(spark, data_dir)
    regions = counties_with_states(spark, data_dir)
    fallback_table = geocode_misses(
        feed, "service_requests", "request_id", provider, regions
    )
    return raw.read_table_or_empty(
        fallback_table, f"{GEOCODES}, state string, county string"
    )


FALLBACK_GEOCODES_SQL = f"""{WITH_ADDRESSES_SQL}
SELECT DISTINCT request_id, full_address, x AS longitude, y AS latitude, state, county
FROM located LEFT JOIN ({county_of_point_sql("replies")}) USING (x, y)
WHERE request_id IS NOT NULL AND provider <> 'first'"""


def geocode_coverage_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode all requests with the primary and fallback providers and count results by provider and county."""
    requests = _addresses(spark, data_dir, "request_id")
    providers = primary_provider(spark, data_dir), fallback_provider(spark, data_dir)
    regions = counties(read_county_features(spark, data_dir))
    report = report_coverage(
        requests,
        raw.create_feed(spark),
        "service_requests",
        "request_id",
        *providers,
        regions,
    )
    return report.read().withColumnRenamed("id_count", "request_count")


COVERAGE_SQL = f"""{WITH_ADDRESSES_SQL}
SELECT provider, shape_id, county, count(*) AS row_count, count(DISTINCT request_id) AS request_count
FROM located LEFT JOIN ({county_of_point_sql("located")}) USING (x, y) GROUP BY ALL"""


def geocode_stale_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-geocode requests whose address changed after their first load. Incremental runs never retry these."""
    requests = raw.read(spark, data_dir, "service_requests")
    address_changes = find_address_changes(
        requests, "request_id", request_address(), "load_no", "updated_at"
    )
    return geocode(checkpoint_rows(address_changes), primary_provider(spark, data_dir))


MOVED_REQUESTS_SQL = f"""{WITH_ADDRESSES_SQL},
ranked AS (
    SELECT *, min(load_no) OVER (PARTITION BY request_id) AS first_load,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY load_no DESC, updated_at DESC NULLS LAST, full_address) AS n
    FROM requests WHERE request_id IS NOT NULL)
SELECT request_id, first_load, load_no AS current_load, full_address, x AS longitude, y AS latitude
FROM ranked r LEFT JOIN register USING (plain)
WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM ranked f
                            WHERE f.request_id = r.request_id AND f.load_no = f.first_load AND f.plain = r.plain)"""


def geocode_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest registered address, within an edit distance of 2, for each unmatched address."""
    return suggest_addresses(
        _addresses(spark, data_dir), raw.read(spark, data_dir, "address_points")
    )


def geocode_pin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's map pin is in the same county as its address or has swapped coordinates."""
    pin_columns = [col("longitude").alias("pin_x"), col("latitude").alias("pin_y")]
    requests = raw.read(spark, data_dir, "service_requests")
    locations = requests.select(
        "request_id", "load_no", *pin_columns, request_address().alias("full_address")
    )
    county_index = ShapeIndex(
        read_county_features(spark, data_dir).select("shape_id", "geometry")
    )
    pin_checks = check_pins(
        geocode(locations, primary_provider(spark, data_dir)),
        county_index,
        "pin_x",
        "pin_y",
    )
    return pin_checks.select(
        "request_id", "load_no", "address_shape", "pin_shape", "verdict"
    )


_POINTS_TO_LOCATE_SQL = """(SELECT x, y FROM register UNION SELECT longitude, latitude FROM requests
                           UNION SELECT latitude, longitude FROM requests)"""
LOCATION_VALIDATION_SQL = f"""{WITH_ADDRESSES_SQL},
placed AS MATERIALIZED ({county_of_point_sql(_POINTS_TO_LOCATE_SQL)})
SELECT request_id, load_no, a.shape_id AS address_shape, p.shape_id AS pin_shape,
       CASE WHEN longitude IS NULL OR latitude IS NULL OR a.shape_id IS NULL THEN 'unchecked'
            WHEN p.shape_id = a.shape_id THEN 'agrees' WHEN s.shape_id = a.shape_id THEN 'swapped'
            ELSE 'elsewhere' END AS verdict
FROM requests LEFT JOIN register r USING (plain) LEFT JOIN placed a ON a.x = r.x AND a.y = r.y
LEFT JOIN placed p ON p.x = longitude AND p.y = latitude LEFT JOIN placed s ON s.x = latitude AND s.y = longitude"""


def geocode_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fallback provider's request URL for each distinct address."""
    return (
        _addresses(spark, data_dir)
        .distinct()
        .withColumn("url", build_request_url(ENDPOINT, col("full_address")))
    )


REQUEST_URLS_SQL = f"""{WITH_ADDRESSES_SQL}
SELECT DISTINCT full_address,
       '{ENDPOINT}?Single+Line+Input=' || url_encode(full_address) || '&outSR=4326&f=pjson' AS url
FROM requests"""


def geocoder_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top candidate or failure reason for each recorded response. See ``REPLY_OUTCOMES_SQL``."""
    responses = with_top_candidate(raw.read(spark, data_dir, "geocoder_replies"))
    return responses.select(
        "reply_id", "outcome", "longitude", "latitude", "error_code"
    )


def stream_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct address in the service request stream once."""
    requests = raw.read_stream(spark, data_dir, "service_requests")
    geocodes = raw.create_feed(spark).master("addresses")
    providers = {
        "first": primary_provider(spark, data_dir),
        "fallback": fallback_provider(spark, data_dir),
    }
    geocode_stream(
        requests, request_address(), providers, geocodes, raw.create_stream_run(spark)
    ).awaitTermination()
    return geocodes.read().select("full_address", "provider", "longitude", "latitude")


ADDRESS_GEOCODES_SQL = f"""{WITH_ADDRESSES_SQL}
SELECT DISTINCT full_address, provider, x AS longitude, y AS latitude FROM located"""


def geocoded_map_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all requests as a map, re-export without closed requests, and read back the output folder."""
    source = raw.database(spark, data_dir, "service_requests")
    feed = raw.create_feed(spark)
    folder = new_scratch_dir(spark)
    provider = RegisterProvider(raw.read(spark, data_dir, "address_points"))
    export_args = (
        source,
        feed,
        "service_requests",
        "request_id",
        request_address(),
        provider,
        folder,
    )
    for predicate in (None, "status IS DISTINCT FROM 'closed'"):
        deliver_map(*export_args, name="requests", columns=["load_no"], where=predicate)

    schema_ddl = "request_id bigint, load_no int, full_address string"
    file_name = "_metadata.file_name"
    points = read_feature_lines(
        spark, list_files(folder, "geojson"), schema_ddl
    ).selectExpr(
        "'requests' AS export_name",
        file_name,
        "properties.*",
        "from_json(geometry.coordinates, 'array<double>')[0] AS longitude",
        "from_json(geometry.coordinates, 'array<double>')[1] AS latitude",
    )
    unlocated = CsvExport(
        list_files(folder, "csv"), StructType.fromDDL(schema_ddl), null_text=""
    ).read(spark)
    return points.union(
        unlocated.selectExpr("'requests_unlocated'", file_name, "*", "NULL", "NULL")
    )


OPEN_REQUESTS_MAP_SQL = f"""{WITH_ADDRESSES_SQL}
SELECT if(placed, 'requests', 'requests_unlocated') AS export_name, request_id, load_no, full_address,
       if(placed, x, NULL) AS longitude, if(placed, y, NULL) AS latitude
FROM (SELECT *, request_id IS NOT NULL AND isfinite(x) AND isfinite(y) AS placed
      FROM requests LEFT JOIN register USING (plain))
WHERE status IS DISTINCT FROM 'closed'"""

JOBS = (
    geocode_full_refresh,
    geocode_fallback,
    geocode_coverage_by_county,
    geocode_stale_addresses,
    geocode_near_matches,
    geocode_pin_check,
    geocode_request_urls,
    geocoder_top_candidates,
    geocoded_map_delivery,
    stream_geocode,
)
