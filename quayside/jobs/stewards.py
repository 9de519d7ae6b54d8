"""Jobs that process the data catalog and the columns flagged for data steward review."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import raw
from quayside.operators import catalog_links as links
from quayside.operators.catalog_links import TABLE_KEY
from quayside.operators.checks import find_many_to_one_violations
from quayside.operators.digests import build_digest_pages, build_steward_digests
from quayside.operators.ordering import sample_row_per_group
from quayside.plans.notices import queue_digests
from quayside.session import checkpoint_rows
from quayside.sources.catalog import (
    crawl_records,
    list_collections,
    explode_records_by_collection,
)
from quayside.streaming.once import notice_stream
from quayside.warehouse import Table

RESOURCE_URL = "https://catalog.example/resource/"
DIGEST_SUBJECT = "Catalog entries that need your attention"
DIGEST_TEMPLATE = "<p>These catalog entries have flagged columns:</p><ul>{}</ul>"
TABLES_PER_PAGE = 25

_WITH_CATALOG_SQL = f"""
WITH RECURSIVE pages AS MATERIALIZED (
    SELECT kind, parent, page_token, body ->> 'nextPageToken' AS next, json_extract(body, '$.records[*]') AS records
    FROM ({raw.latest_valid_response_sql("catalog_pages", "kind, parent, page_token")}))"""
_WITH_REACHED_PAGES_SQL = f"""{_WITH_CATALOG_SQL},
reached AS (
    SELECT *, []::VARCHAR[] AS seen FROM pages WHERE page_token IS NULL
    UNION ALL
    SELECT p.*, list_append(seen, p.page_token) FROM reached r
    JOIN pages p ON p.kind = r.kind AND p.parent = r.parent AND p.page_token = r.next
    WHERE NOT list_contains(seen, p.page_token)),
listed AS (SELECT kind, parent, len(seen) + 1 AS page_no, generate_subscripts(records, 1) AS record_no,
                  unnest(records) AS r FROM reached)"""
_WITH_LINKS_SQL = f"""{_WITH_CATALOG_SQL},
records AS (
    SELECT kind, parent, r ->> 'id' AS id, r ->> 'title' AS title, r ->> 'encodedIri' AS iri,
           r ->> '$.table.tableId' AS table_id, unnest(r ->> '$.collections[*].collectionId') AS collection
    FROM (SELECT kind, parent, unnest(records) AS r FROM pages)),
linked AS (
    SELECT table_title, collection_name, min(iri) AS iri, min(steward) AS steward
    FROM flagged_columns JOIN records ON kind = 'tables' AND id = table_title AND collection = collection_name
    GROUP BY 1, 2),
matched AS (
    SELECT table_title, collection_name, column_title, min(iri) AS iri,
           count(*) OVER (PARTITION BY table_title, collection_name) AS group_size
    FROM flagged_columns
    JOIN records ON kind = 'columns' AND table_id = table_title AND collection = collection_name
                AND title = column_title
    GROUP BY 1, 2, 3)"""


def _read_flagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read(spark, data_dir, "flagged_columns")


def _read_catalog_records(
    spark: SparkSession, data_dir: str, *kinds: str
) -> list[DataFrame]:
    return explode_records_by_collection(
        raw.read(spark, data_dir, "catalog_pages"), *kinds
    )


def _tables_with_columns(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    flagged, (tables, columns) = _read_flagged_columns(
        spark, data_dir
    ), _read_catalog_records(spark, data_dir, "tables", "columns")
    return links.link_tables_to_catalog(flagged, tables).join(
        links.get_small_table_columns(flagged, columns), TABLE_KEY, how
    )


def _outbox_and_ledger(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    feed = raw.create_feed(spark, "catalog")
    ledger = feed.master("ledger")
    ledger.overwrite(raw.read(spark, data_dir, "steward_ledger"))
    return feed.master("outbox"), ledger


def catalog_collections_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all collections by following each organisation's pagination cursors to the last page."""
    return list_collections(raw.read(spark, data_dir, "catalog_pages"))


COLLECTIONS_SQL = f"""{_WITH_REACHED_PAGES_SQL}
SELECT parent, page_no::INT AS page_no, record_no::INT AS record_no, r ->> 'id' AS collection_id, r ->> 'title' AS title
FROM listed WHERE kind = 'collections'"""


def catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl from sources to tables to columns, and list each table and column once per collection."""
    return crawl_records(raw.read(spark, data_dir, "catalog_pages"))


CRAWLED_RECORDS_SQL = f"""{_WITH_REACHED_PAGES_SQL},
tables AS (SELECT kind, parent AS source_id, r ->> 'id' AS table_id, r FROM listed
           WHERE kind = 'tables' AND parent IN (SELECT r ->> 'id' FROM listed WHERE kind = 'sources')),
found AS (
    SELECT * FROM tables
    UNION ALL
    SELECT kind, source_id, r ->> '$.table.tableId', r
    FROM listed JOIN (SELECT DISTINCT source_id, table_id FROM tables) ON parent = source_id || '/' || table_id
    WHERE kind = 'columns')
SELECT kind, source_id, table_id, r ->> 'title' AS title, r ->> 'encodedIri' AS iri,
       unnest(if(len(collections) > 0, collections, [NULL])) ->> 'collectionId' AS collection_id
FROM (SELECT *, json_extract(r, '$.collections[*]') AS collections FROM found)"""


def catalog_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link, source ID and steward of each flagged table found in the catalog."""
    (tables,) = _read_catalog_records(spark, data_dir, "tables")
    linked_tables = links.with_source_id(
        links.link_tables_to_catalog(_read_flagged_columns(spark, data_dir), tables),
        tables,
    )
    return linked_tables.select(
        *TABLE_KEY, "iri", "source_id", "steward", "steward_email"
    )


TABLE_LINKS_SQL = f"""{_WITH_LINKS_SQL}
SELECT table_title, collection_name, iri,
       (SELECT min(parent) FROM records
        WHERE kind = 'tables' AND title = l.table_title AND collection = l.collection_name) AS source_id,
       steward,
       (SELECT min(lower(steward_email)) FROM flagged_columns f WHERE f.table_title = l.table_title
           AND f.collection_name = l.collection_name AND f.steward = l.steward) AS steward_email
FROM linked l"""


def catalog_column_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column links and steward for tables with fewer than five flagged columns in the catalog."""
    small_tables = _tables_with_columns(spark, data_dir, "inner")
    return small_tables.selectExpr(
        *TABLE_KEY, "inline(columns)", "bigint(size(columns)) AS group_size", "steward"
    )


COLUMN_LINKS_SQL = f"""{_WITH_LINKS_SQL}
SELECT matched.*, steward FROM matched JOIN linked USING (table_title, collection_name) WHERE group_size < 5"""


def catalog_flag_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flagged tables with the catalog, reporting whether each table appears on one side or both."""
    return links.reconcile(
        _read_flagged_columns(spark, data_dir),
        *_read_catalog_records(spark, data_dir, "tables"),
    )


RECONCILED_TABLES_SQL = f"""{_WITH_LINKS_SQL}
SELECT table_title, collection_name,
       CASE WHEN c.n IS NULL THEN 'left_only' WHEN f.n IS NULL THEN 'right_only' ELSE 'both' END AS side,
       coalesce(f.n, 0) AS flagged_rows, coalesce(c.n, 0) AS catalog_rows
FROM (SELECT table_title, collection_name, count(*) AS n FROM flagged_columns GROUP BY 1, 2) f
FULL JOIN (SELECT id AS table_title, collection AS collection_name, count(*) AS n
           FROM records WHERE kind = 'tables' GROUP BY 1, 2) c USING (table_title, collection_name)
WHERE table_title IS NOT NULL AND collection_name IS NOT NULL"""


def steward_digest_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each steward's HTML digest of table links, including column links when the list is short."""
    return build_steward_digests(
        _tables_with_columns(spark, data_dir, "left"), RESOURCE_URL
    )


DIGESTS_WITHOUT_MARKUP_SQL = f"""{_WITH_LINKS_SQL},
entries AS (
    SELECT *, count(*) OVER owned < 30 AND count(titles) OVER owned BETWEEN 1 AND 19 AS nested
    FROM linked LEFT JOIN (SELECT table_title, collection_name, string_agg(column_title, chr(10) ORDER BY column_title)
                           FROM matched WHERE group_size < 5 GROUP BY 1, 2) small(table_title, collection_name, titles)
                USING (table_title, collection_name)
    WHERE steward IS NOT NULL WINDOW owned AS (PARTITION BY steward))
SELECT steward, count(*) AS table_count, count(titles) AS small_count, nested,
       string_agg(concat_ws(chr(10), table_title, if(nested, titles, NULL)), chr(10)
                  ORDER BY nested AND titles IS NULL, table_title, collection_name) AS link_titles
FROM entries GROUP BY steward, nested"""


def steward_digest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each steward's table links so that messages stay small enough to send."""
    tables = links.link_tables_to_catalog(
        _read_flagged_columns(spark, data_dir),
        *_read_catalog_records(spark, data_dir, "tables"),
    )
    return build_digest_pages(checkpoint_rows(tables), RESOURCE_URL, TABLES_PER_PAGE)


def steward_digest_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a digest for each steward who is not in the ledger yet, and return the outbox."""
    outbox, ledger = _outbox_and_ledger(spark, data_dir)
    flagged = _read_flagged_columns(spark, data_dir)
    responses = raw.read(spark, data_dir, "catalog_pages")
    queue_digests(
        flagged,
        responses,
        outbox,
        ledger,
        base_url=RESOURCE_URL,
        subject=DIGEST_SUBJECT,
        template=DIGEST_TEMPLATE,
    )
    return outbox.read().drop("subject")


OUTBOX_WITHOUT_MESSAGES_SQL = f"""
SELECT steward, min(steward_email) AS email, count(*) AS table_count
FROM ({TABLE_LINKS_SQL}) ANTI JOIN steward_ledger USING (steward) GROUP BY 1 HAVING email IS NOT NULL"""


def stream_steward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flagged columns and queue one notification per steward who is not in the ledger."""
    outbox, ledger = _outbox_and_ledger(spark, data_dir)
    flagged = raw.read_stream(spark, data_dir, "flagged_columns")
    notice_stream(
        flagged, outbox, ledger, raw.create_stream_run(spark)
    ).awaitTermination()
    return outbox.read()


def steward_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each steward's distinct email addresses in lower case."""
    return links.get_recipients(_read_flagged_columns(spark, data_dir))


RECIPIENTS_SQL = """
SELECT DISTINCT steward, lower(steward_email) AS email FROM flagged_columns
WHERE steward IS NOT NULL AND steward_email IS NOT NULL"""


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with multiple stewards, which would cause fan-out when joining flagged columns to stewards."""
    flagged = _read_flagged_columns(spark, data_dir)
    return find_many_to_one_violations(
        flagged, flagged.select(*TABLE_KEY, "steward").distinct(), TABLE_KEY
    )


SHARED_TABLES_SQL = """
SELECT table_title, collection_name, count(DISTINCT [steward]) AS right_rows, count(*) AS left_rows,
       left_rows * right_rows - left_rows AS surplus_rows
FROM flagged_columns WHERE table_title IS NOT NULL AND collection_name IS NOT NULL
GROUP BY 1, 2 HAVING right_rows > 1"""


def flagged_table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random row per table from the flagged columns."""
    flagged = _read_flagged_columns(spark, data_dir).where("table_title IS NOT NULL")
    return sample_row_per_group(flagged, TABLE_KEY, ["steward", "steward_email"])


JOBS = (
    catalog_collections_list,
    catalog_crawl,
    catalog_table_links,
    catalog_column_links,
    catalog_flag_reconcile,
    steward_digest_html,
    steward_digest_pages,
    steward_digest_outbox,
    stream_steward_ledger,
    steward_recipients,
    join_cardinality_check,
    flagged_table_sample,
)
