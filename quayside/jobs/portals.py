"""Jobs that process recorded API responses from open-data portals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.jobs import raw
from quayside.operators.checks import choose_empty_result_action
from quayside.operators.columns import union_by_name
from quayside.operators.records import open_dataset_rule, profile_fields
from quayside.plans.portal_loads import load_ckan, load_portal_query, load_socrata
from quayside.sources.portals import (
    PAGE_REQUEST_KEY,
    RecordedPortal,
    audit_ckan_pages,
    count_result_rows,
    parse_socrata_records,
)
from quayside.sources.responses import get_latest_pages

SALES_FIELDS = {
    "_id": "whole",
    "PARCEL": "text",
    "TOWN": "text",
    "PRICE": "double",
    "SALEDATE": "date",
}
LICENSE_FIELDS = {
    "license_no": "digits",
    "business_name": "text",
    "employees": "text",
    "fee": "text",
    "issue_date": "timestamp",
    "latitude_longitude": "point",
}
DATASET_USAGE_QUERY = "SELECT * FROM dataset_usage WHERE collection = '%LOOP_LOOP%'"
DATASET_USAGE_COLUMNS = "dataset string, owner_name string, owner_dept string, views bigint, certified boolean, rating double"


def _read_responses(spark: SparkSession, data_dir: str, api: str) -> DataFrame:
    return (
        raw.read(spark, data_dir, "portal_pages").where(col("api") == api).drop("api")
    )


def _read_latest_pages(spark: SparkSession, data_dir: str, api: str) -> DataFrame:
    return get_latest_pages(_read_responses(spark, data_dir, api), PAGE_REQUEST_KEY)


def _pages_sql(api: str) -> str:
    return raw.latest_valid_response_sql(
        f"portal_pages WHERE api = '{api}'", "resource, page_offset"
    )


def ckan_resource_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage property sales from all CKAN resources, one row per record."""
    responses = _read_responses(spark, data_dir, "ckan")
    sales = load_ckan(
        responses, raw.create_feed(spark, "portal"), "sales", declared=SALES_FIELDS
    ).read()
    return sales.selectExpr(
        "resource",
        "_id AS record_id",
        "PARCEL AS parcel",
        "TOWN AS town",
        "PRICE AS price",
        "SALEDATE AS sale_date",
    )


PROPERTY_SALES_SQL = rf"""
WITH pages AS (SELECT *, json_extract(body, '$.result.records[*]') AS records FROM ({_pages_sql("ckan")})),
records AS (
    SELECT resource, unnest(records) AS r FROM pages p
    WHERE NOT EXISTS (SELECT 1 FROM pages s WHERE s.resource = p.resource
                         AND s.page_offset < p.page_offset AND len(s.records) < s.page_limit))
SELECT resource, (r ->> '_id')::BIGINT AS record_id, r ->> 'PARCEL' AS parcel, r ->> 'TOWN' AS town,
       (r ->> 'PRICE')::DOUBLE AS price,
       try_cast(regexp_extract(r ->> 'SALEDATE', '^\d\d\d\d-\d\d-\d\d') AS DATE) AS sale_date
FROM records"""


def ckan_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the number of property sales per year since 2014."""
    query = """SELECT year(SALEDATE) AS sale_year, count(_id) AS sale_count
               FROM records WHERE SALEDATE >= DATE '2014-01-01' GROUP BY sale_year"""
    responses = _read_responses(spark, data_dir, "ckan")
    feed = raw.create_feed(spark, "portal")
    return load_ckan(
        responses, feed, "sales_by_year", declared=SALES_FIELDS, query=query
    ).read()


SALES_BY_YEAR_SQL = f"""
SELECT year(sale_date)::INT AS sale_year, count(record_id) AS sale_count
FROM ({PROPERTY_SALES_SQL}) WHERE sale_date >= DATE '2014-01-01' GROUP BY 1"""


def page_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CKAN resource download for missing pages and duplicate records."""
    return audit_ckan_pages(_read_latest_pages(spark, data_dir, "ckan"))


DOWNLOAD_COMPLETENESS_SQL = f"""
WITH pages AS ({_pages_sql("ckan")}),
tried AS (SELECT resource, count(*) AS attempts, count(DISTINCT page_offset) AS offsets
          FROM portal_pages WHERE api = 'ckan' GROUP BY 1),
got AS (SELECT resource, count(*) AS n, first((body ->> '$.result.total')::BIGINT ORDER BY page_offset) AS total
        FROM pages GROUP BY 1),
ids AS (SELECT resource, count(*) AS n, count(DISTINCT r ->> '_id') AS distinct_n
        FROM (SELECT resource, unnest(json_extract(body, '$.result.records[*]')) AS r FROM pages) GROUP BY 1)
SELECT resource, attempts, coalesce(got.n, 0) AS pages, offsets - coalesce(got.n, 0) AS lost_pages,
       coalesce(ids.n, 0) AS record_count, coalesce(distinct_n, 0) AS distinct_ids, total AS declared_total,
       coalesce(lost_pages = 0 AND record_count = total AND distinct_ids = total, false) AS complete
FROM tried LEFT JOIN got USING (resource) LEFT JOIN ids USING (resource)"""


def socrata_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage active business licenses from all Socrata datasets."""
    responses = _read_responses(spark, data_dir, "socrata")
    feed = raw.create_feed(spark, "portal")
    licenses = load_socrata(
        responses,
        feed,
        "licenses",
        equal_to={"status": "active"},
        declared=LICENSE_FIELDS,
    )
    return licenses.read().select(
        "resource",
        "license_no",
        "business_name",
        "employees",
        "fee",
        "issue_date",
        "longitude",
        "latitude",
    )


_SOCRATA_RECORDS_SQL = f"SELECT resource, unnest(json_extract(body, '$[*]')) AS r FROM ({_pages_sql('socrata')})"
ACTIVE_LICENSES_SQL = rf"""
SELECT resource,
       CASE WHEN regexp_full_match(r ->> 'license_no', '\d{{1,18}}')
            THEN (r ->> 'license_no')::BIGINT END AS license_no,
       r ->> 'business_name' AS business_name, r ->> 'employees' AS employees, r ->> 'fee' AS fee,
       CASE WHEN regexp_full_match(r ->> 'issue_date', '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN try_cast(r ->> 'issue_date' AS TIMESTAMP) END AS issue_date,
       (r ->> '$.latitude_longitude.coordinates[0]')::DOUBLE AS longitude,
       (r ->> '$.latitude_longitude.coordinates[1]')::DOUBLE AS latitude
FROM ({_SOCRATA_RECORDS_SQL}) WHERE (r ->> 'status') = 'active'"""


def socrata_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type of each field in each Socrata dataset, or that a load would drop it."""
    profile = profile_fields(
        parse_socrata_records(_read_latest_pages(spark, data_dir, "socrata")),
        ["resource"],
    )
    return profile.select(
        "resource", "column_name", "value_count", open_dataset_rule().alias("action")
    )


FIELD_ACTIONS_SQL = f"""
WITH named AS (SELECT resource, r, unnest(json_keys(r)) AS column_name FROM ({_SOCRATA_RECORDS_SQL})),
fields AS (SELECT resource, column_name, json_extract(r, '/' || column_name)::VARCHAR AS value FROM named)
SELECT resource, column_name, count(*) FILTER (value <> 'null') AS value_count,
       CASE WHEN contains(column_name, ':@computed') THEN 'drop'
            WHEN bool_and(regexp_full_match(value, 'null|"[0-9]+"')) THEN 'number'
            WHEN contains(column_name, 'date') THEN 'timestamp'
            WHEN contains(column_name, 'latitude') AND contains(column_name, 'longitude') THEN 'point'
            ELSE 'text' END AS action
FROM fields GROUP BY 1, 2"""


def _run_loop_load(
    spark: SparkSession, data_dir: str, language: str, query: str, columns: str
) -> DataFrame:
    responses = _read_responses(spark, data_dir, language)
    portal = RecordedPortal(responses)
    feed = raw.create_feed(spark, "portal")
    loop_values = responses.select("resource")
    staging = load_portal_query(
        portal, feed, "datasets", language, query=query, loop_values=loop_values
    )
    return raw.read_table_or_empty(staging, f"loop_value string, {columns}")


def sparql_loop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one SPARQL query per collection and stage the datasets returned."""
    query = "SELECT * WHERE { ?dataset :collection '%LOOP_LOOP%' ; :title ?title ; a ?resource_type }"
    variables = ("dataset", "title", "resource_type", "row_count", "modified")
    return _run_loop_load(
        spark,
        data_dir,
        "sparql",
        query,
        ", ".join(f"{name}_value string" for name in variables),
    )


GRAPH_RESULTS_SQL = f"""
SELECT resource AS loop_value, b ->> '$.dataset.value' AS dataset_value, b ->> '$.title.value' AS title_value,
       b ->> '$.resource_type.value' AS resource_type_value, b ->> '$.row_count.value' AS row_count_value,
       b ->> '$.modified.value' AS modified_value
FROM (SELECT resource, unnest(json_extract(body, '$.results.bindings[*]')) AS b FROM ({_pages_sql("sparql")}))"""


def portal_sql_loop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one SQL query per collection and stage the dataset usage metrics returned."""
    return _run_loop_load(
        spark, data_dir, "sql", DATASET_USAGE_QUERY, DATASET_USAGE_COLUMNS
    )


DATASET_USAGE_SQL = f"""
SELECT resource AS loop_value, r ->> 'dataset' AS dataset, r ->> '$.owner.name' AS owner_name,
       r ->> '$.owner.dept' AS owner_dept, (r ->> 'views')::BIGINT AS views,
       (r ->> 'certified')::BOOLEAN AS certified, (r ->> 'rating')::DOUBLE AS rating
FROM (SELECT resource, unnest(json_extract(body, '$[*]')) AS r FROM ({_pages_sql("sql")}))"""


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load action (write, skip or fail) for each query result, with and without allowing empty results."""
    count_dfs = [
        count_result_rows(_read_latest_pages(spark, data_dir, api), api).select(
            lit(api).alias("api"), "*"
        )
        for api in ("sparql", "sql")
    ]
    row_count = col("row_count")
    actions = {
        "lenient_action": choose_empty_result_action(row_count, True),
        "strict_action": choose_empty_result_action(row_count, False),
    }
    return union_by_name(count_dfs).withColumns(actions)


EMPTY_RESULT_ACTIONS_SQL = f"""
WITH sizes AS (
    SELECT api, resource, sum(coalesce(json_array_length(body, if(api = 'sql', '$', '$.results.bindings')), 0)) AS n
    FROM ({raw.latest_valid_response_sql("portal_pages", "api, resource, page_offset")}) GROUP BY 1, 2)
SELECT api, resource, n::BIGINT AS row_count,
       CASE WHEN n > 0 THEN 'write' WHEN n = 0 THEN 'skip' ELSE 'fail' END AS lenient_action,
       CASE WHEN n > 0 THEN 'write' ELSE 'fail' END AS strict_action
FROM (SELECT DISTINCT api, resource FROM portal_pages WHERE api IN ('sparql', 'sql'))
LEFT JOIN sizes USING (api, resource)"""

JOBS = (
    ckan_resource_load,
    ckan_sales_by_year,
    page_gap_audit,
    socrata_dataset_load,
    socrata_type_inference,
    sparql_loop_load,
    portal_sql_loop_load,
    require_rows,
)
