"""Tests for the built-in jobs, run against the raw tables."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.jobs import (
    addresses,
    audits,
    deliveries,
    exports,
    layers,
    masters,
    places,
    portals,
    stewards,
)
from quayside.sources.file_streams import MAX_BATCH_BYTES_SETTING
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plans,
    read_raw_rows,
    collect_rows,
    run_sql,
)
from tests.test_catalog import extract_link_texts

REFERENCE_SQL_BY_JOB = {
    addresses.geocode_coverage_by_county: addresses.COVERAGE_SQL,
    addresses.geocode_fallback: addresses.FALLBACK_GEOCODES_SQL,
    addresses.geocode_full_refresh: addresses.REGISTER_GEOCODES_SQL,
    addresses.geocode_pin_check: addresses.LOCATION_VALIDATION_SQL,
    addresses.geocode_request_urls: addresses.REQUEST_URLS_SQL,
    addresses.geocode_stale_addresses: addresses.MOVED_REQUESTS_SQL,
    addresses.geocoder_top_candidates: addresses.REPLY_OUTCOMES_SQL,
    addresses.stream_geocode: addresses.ADDRESS_GEOCODES_SQL,
    audits.not_null_check: audits.NULLS_BY_LOAD_SQL,
    audits.promotion_audit: audits.PROMOTION_COUNTS_SQL,
    audits.require_new_keys: audits.NEW_CARDS_BY_LOAD_SQL,
    audits.schema_contract_generate: audits.CONTRACT_ENTRIES_SQL,
    audits.staging_master_diff: audits.CARD_AUDIT_RESULTS_SQL,
    audits.wide_text_detect: audits.TEXT_WIDTHS_SQL,
    deliveries.latest_matching_files: deliveries.LATEST_FILES_SQL,
    deliveries.resent_deliveries: deliveries.RESENT_FILES_SQL,
    exports.csv_query_export: exports.CLOSED_CASES_SQL,
    exports.csv_table_export: exports.NUMBERED_NOTES_SQL,
    exports.geojson_point_export: exports.GEOLOCATED_REQUESTS_SQL,
    exports.workbook_export: exports.WORKBOOK_ROWS_SQL,
    layers.epoch_column_detect: layers.EPOCH_PROPERTIES_SQL,
    layers.feature_layer_deletions: layers.DELETED_FEATURES_SQL,
    layers.feature_layer_drift: layers.PROPERTY_DRIFT_SQL,
    layers.feature_layer_incremental_load: layers.EDITED_FEATURES_SQL,
    layers.feature_layer_load: layers.STAGED_FEATURES_SQL,
    layers.feature_layer_sync: layers.SYNCED_FEATURES_SQL,
    layers.permits_by_county: layers.PERMIT_COUNTS_SQL,
    layers.stream_feature_sync: layers.LAST_RECEIVED_FEATURES_SQL,
    masters.database_full_load: masters.STAGED_COLUMNS_SQL,
    masters.payroll_dashboard_refresh: masters.MONTHLY_PAYROLL_SQL,
    masters.promotion_run_log: masters.PROMOTION_RUNS_SQL,
    masters.staging_datetime_fix: masters.REQUEST_TIMES_SQL,
    masters.stream_append_load: masters.REQUEST_DESTINATIONS_SQL,
    masters.stream_load_monitor: masters.DAILY_LOAD_METRICS_SQL,
    masters.stream_replace_load: masters.CURRENT_CARDS_SQL,
    masters.watermark_missed_rows: masters.MISSED_REQUESTS_SQL,
    places.county_boundary_build: places.NAMED_BOUNDARIES_SQL,
    places.point_in_county: places.REQUEST_COUNTIES_SQL,
    portals.ckan_resource_load: portals.PROPERTY_SALES_SQL,
    portals.ckan_sales_by_year: portals.SALES_BY_YEAR_SQL,
    portals.page_gap_audit: portals.DOWNLOAD_COMPLETENESS_SQL,
    portals.portal_sql_loop_load: portals.DATASET_USAGE_SQL,
    portals.require_rows: portals.EMPTY_RESULT_ACTIONS_SQL,
    portals.socrata_dataset_load: portals.ACTIVE_LICENSES_SQL,
    portals.socrata_type_inference: portals.FIELD_ACTIONS_SQL,
    portals.sparql_loop_load: portals.GRAPH_RESULTS_SQL,
    stewards.catalog_collections_list: stewards.COLLECTIONS_SQL,
    stewards.catalog_column_links: stewards.COLUMN_LINKS_SQL,
    stewards.catalog_crawl: stewards.CRAWLED_RECORDS_SQL,
    stewards.catalog_flag_reconcile: stewards.RECONCILED_TABLES_SQL,
    stewards.catalog_table_links: stewards.TABLE_LINKS_SQL,
    stewards.join_cardinality_check: stewards.SHARED_TABLES_SQL,
    stewards.steward_recipients: stewards.RECIPIENTS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    with executed_plans(spark) as plans:
        assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])
    assert plans and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_second_map_delivery_overwrites_first(spark, data_dir):
    delivered_df = addresses.geocoded_map_delivery(spark, data_dir)
    assert_matches_sql(
        delivered_df.drop("file_name"), data_dir, addresses.OPEN_REQUESTS_MAP_SQL
    )
    for export_name, file_name in (
        delivered_df.select("export_name", "file_name").distinct().collect()
    ):
        assert re.fullmatch(
            export_name
            + r"(-\d+)?\."
            + ("geojson" if export_name == "requests" else "csv"),
            file_name,
        )


STREAMED_TABLES = {
    addresses.stream_geocode: "service_requests",
    layers.stream_feature_sync: "feature_pages",
    masters.stream_load_monitor: "service_requests",
    masters.stream_replace_load: "timecards",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_multi_batch_stream_matches_reference_sql(spark, data_dir, tmp_path, job):
    for table_path in Path(data_dir).iterdir():
        if table_path.stem == STREAMED_TABLES[job]:
            arrow_table = pq.read_table(table_path)
            for offset in (1, 0):
                pq.write_to_dataset(arrow_table[offset::2], tmp_path / table_path.name)
        else:
            (tmp_path / table_path.name).symlink_to(table_path)
    spark.conf.set(MAX_BATCH_BYTES_SETTING, 1)
    try:
        assert_matches_sql(
            job(spark, str(tmp_path)), data_dir, REFERENCE_SQL_BY_JOB[job]
        )
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_SETTING)


def test_digest_links_match_listed_titles(spark, data_dir):
    digests_df = stewards.steward_digest_html(spark, data_dir)
    assert_matches_sql(
        digests_df.drop("html"), data_dir, stewards.DIGESTS_WITHOUT_MARKUP_SQL
    )
    assert all(
        extract_link_texts(digest.html) == digest.link_titles.split("\n")
        for digest in digests_df.collect()
    )


def test_digest_pages_list_every_owned_table_once(spark, data_dir):
    pages = (
        stewards.steward_digest_pages(spark, data_dir)
        .orderBy("steward", "page_no")
        .collect()
    )
    owned_sql = f"SELECT steward, table_title FROM ({stewards.TABLE_LINKS_SQL}) WHERE steward IS NOT NULL ORDER BY 1, 2"
    assert [
        (page.steward, title)
        for page in pages
        for title in extract_link_texts(page.html)
    ] == run_sql(data_dir, owned_sql)[1]
    assert all(
        page.table_count == stewards.TABLES_PER_PAGE
        for page in pages
        if page.page_no < page.page_count
    )


def test_outbox_messages_link_each_table_once(spark, data_dir):
    outbox_df = stewards.steward_digest_outbox(spark, data_dir)
    assert_matches_sql(
        outbox_df.drop("message"), data_dir, stewards.OUTBOX_WITHOUT_MESSAGES_SQL
    )
    assert all(
        row.message.count('/columns"') == row.table_count for row in outbox_df.collect()
    )


def assert_one_row_per_key(df, data_dir, candidates_sql, num_key_columns):
    _, candidates = run_sql(data_dir, candidates_sql)
    actual = collect_rows(df)
    assert set(actual) <= set(candidates)
    assert Counter(row[:num_key_columns] for row in actual) == Counter(
        {row[:num_key_columns] for row in candidates}
    )


def test_sample_has_one_source_row_per_table(spark, data_dir):
    candidates_sql = """SELECT table_title, collection_name, count(*) OVER (PARTITION BY table_title, collection_name),
                           steward, steward_email FROM flagged_columns WHERE table_title IS NOT NULL"""
    assert_one_row_per_key(
        stewards.flagged_table_sample(spark, data_dir), data_dir, candidates_sql, 2
    )


def test_streamed_extract_has_one_source_row_per_key(spark, data_dir):
    candidates_sql = f"SELECT {', '.join(masters.PAY_LINE_COLUMNS)} FROM timecards"
    assert_one_row_per_key(
        masters.stream_extract_append(spark, data_dir), data_dir, candidates_sql, 3
    )


def test_streamed_outbox_has_one_source_row_per_new_steward(spark, data_dir):
    candidates_sql = """SELECT steward, lower(steward_email), table_title, collection_name
                    FROM flagged_columns ANTI JOIN steward_ledger USING (steward)
                    WHERE steward IS NOT NULL AND steward_email IS NOT NULL"""
    assert_one_row_per_key(
        stewards.stream_steward_ledger(spark, data_dir), data_dir, candidates_sql, 1
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    candidate_keys = {
        "service_requests": ["request_id", "parcel_id", "street"],
        "timecards": ["card_id", "employee_id"],
    }
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{column}', load_no, count(*), count(*) - count({column}), count(DISTINCT {column})
            FROM {table} GROUP BY ROLLUP (load_no)"""
        for table, columns in candidate_keys.items()
        for column in columns
    )
    exact = {row[:5]: row[5] for row in run_sql(data_dir, counts_sql)[1]}
    estimated = {
        row[:5]: row[5]
        for row in collect_rows(audits.approx_key_profile(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_width_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    requests = read_raw_rows(data_dir, "service_requests")
    widths_df = audits.approx_text_widths(spark, data_dir)
    text_columns = {
        column
        for request in requests
        for column, value in request.items()
        if isinstance(value, str)
    }
    assert_rows(widths_df.select("column_name"), zip(text_columns))
    for column, value_count, over_255, *estimates in widths_df.collect():
        lengths = sorted(
            len(request[column]) for request in requests if request[column] is not None
        )
        assert (value_count, over_255) == (
            len(lengths),
            sum(length > 255 for length in lengths),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in lengths
            assert bisect_left(lengths, estimate) / value_count <= quantile + 0.005
            assert bisect_right(lengths, estimate) / value_count >= quantile - 0.005


def test_date_style_lost_counts_match_conversion_failures(spark, data_dir):
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, {style} AS style, count({column}) AS value_count,
                   value_count - (SELECT count({column}) FROM ({masters.REQUEST_TIMES_SQL})) AS lost_count
            FROM service_requests"""
        for column, style in {
            "opened_text": 20,
            "closed_text": 20,
            "due_text": 101,
        }.items()
    )
    assert_matches_sql(
        audits.date_style_detect(spark, data_dir), data_dir, expected_sql
    )
