"""Jobs that stage service requests and timecards and build master tables and extracts from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, trunc, year

from quayside.functions.dates import styled_time
from quayside.jobs import raw
from quayside.operators.columns import conform_to_schema
from quayside.operators.contracts import Contract
from quayside.operators.convert import add_calendar_date
from quayside.operators.incremental import (
    IncrementalFilter,
    find_late_arriving_rows,
    replay_loads,
)
from quayside.operators.profiles import describe_columns
from quayside.operators.versions import get_latest_versions
from quayside.plans.database_loads import (
    count_keys_by_range,
    load_in_ranges,
    load_tables,
)
from quayside.plans.extracts import publish_extract
from quayside.plans.promotion import MergeKey
from quayside.plans.refresh import RefreshSettings
from quayside.plans.run_log import promote_loads
from quayside.plans.validation import fix_dates
from quayside.session import run_concurrently
from quayside.sources.databases import NamedFrames
from quayside.streaming.loads import append_stream, upsert_stream
from quayside.streaming.monitor import monitor_stream
from quayside.streaming.once import extract_stream
from quayside.warehouse import EXTRACTS

PAY_LINE_KEY = ["date_worked", "employee_id", "pay_type"]
PAY_LINE_COLUMNS = [*PAY_LINE_KEY, "card_id", "load_no", "hours_worked", "amount"]

# Column types defined by the data contracts of the two source systems.
REQUEST_TYPES = {
    **dict.fromkeys(["request_id", "parcel_id"], "bigint"),
    **dict.fromkeys(["load_no", "priority"], "int"),
    **dict.fromkeys(
        [
            "dept",
            "category",
            "status",
            "notes",
            "opened_text",
            "closed_text",
            "due_text",
        ],
        "varchar",
    ),
    **dict.fromkeys(["num", "street", "city", "state", "zip"], "varchar"),
    **dict.fromkeys(["longitude", "latitude"], "float"),
    "updated_at": "datetime",
    "is_urgent": "bit",
}
TIMECARD_TYPES = {
    **dict.fromkeys(["card_id", "employee_id"], "bigint"),
    **dict.fromkeys(["line_no", "load_no", "cost_center", "posted_jul"], "int"),
    **dict.fromkeys(["date_worked", "period_end"], "date"),
    **dict.fromkeys(["hours_worked", "amount"], "decimal"),
    "pay_type": "varchar",
    "approved_at": "datetime",
    "memo": "varbinary",
}


def requests_by_year(master: DataFrame) -> DataFrame:
    """Return the row count, distinct request count and latest update per department and year opened."""
    return master.groupBy("dept", year("opened_text").alias("opened_year")).agg(
        count("*").alias("row_count"),
        count_distinct("request_id").alias("request_count"),
        F.max("updated_at").alias("last_update"),
    )


# Scheduled refresh of service requests. The filter is inclusive so that rows equal to the watermark are not missed.
REQUEST_REFRESH = RefreshSettings(
    table="service_requests",
    increment=IncrementalFilter("updated_at", comparison=">="),
    key=MergeKey(["request_id"]),
    contract=Contract(
        {**REQUEST_TYPES, "opened_text": "datetime"}, required=("updated_at",)
    ),
    date_columns=["opened_text"],
    report=requests_by_year,
)


def database_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of three operational tables into staging and profile each staged column."""
    tables = ["service_requests", "timecards", "address_points"]
    source = raw.database(spark, data_dir, *tables)
    long_text = ["street", "notes", "address", "no_such_column"]
    staged = {
        str(table): table
        for table in load_tables(
            source, raw.create_feed(spark), tables, long_text=long_text
        )
    }
    return raw.union_table_reports(
        list(staged),
        lambda name: describe_columns(staged[name].read()).drop("max_length"),
    )


def column_counts_sql(table: str) -> str:
    """Build DuckDB SQL that profiles each column: type, position, row count, null count and max string length."""
    return f"""
SELECT '{table}' AS table_name, column_name, data_type, ordinal_position::INT AS position,
       counts.row_count, counts.null_count, if(data_type = 'VARCHAR', counts.longest, NULL)::INT AS max_length
FROM (UNPIVOT (SELECT {{row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
                        longest: max(length(COLUMNS(*)::VARCHAR))}} FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE counts)
JOIN (SELECT * FROM information_schema.columns WHERE table_name = '{table}') USING (column_name)"""


STAGED_COLUMNS_SQL = f"""
SELECT 'staging.works_ops_' || table_name AS table_name, column_name,
       row_number() OVER (PARTITION BY table_name ORDER BY is_wide, position)::INT AS position,
       is_wide, row_count, null_count
FROM (SELECT *, column_name IN ('street', 'notes', 'address') AS is_wide
      FROM ({" UNION ALL ".join(map(column_counts_sql, ["service_requests", "timecards", "address_points"]))}))"""


def staging_datetime_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage service requests and parse their three date string columns as timestamps."""
    feed = raw.create_feed(spark)
    (staging,) = load_tables(
        raw.database(spark, data_dir, "service_requests"), feed, ["service_requests"]
    )
    fix_dates(
        feed,
        "service_requests",
        {"opened_text": 121, "closed_text": 121, "due_text": 101},
    )
    return staging.read().select(
        "request_id", "load_no", "opened_text", "closed_text", "due_text"
    )


_DUE_IN_ISO_ORDER_SQL = r"regexp_replace(replace(due_text, '-', '?'), '^ *(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2')"
REQUEST_TIMES_SQL = f"""
SELECT request_id, load_no, {raw.styled_time_sql("opened_text")} AS opened_text,
       {raw.styled_time_sql("closed_text")} AS closed_text, {raw.styled_time_sql(_DUE_IN_ISO_ORDER_SQL)} AS due_text
FROM service_requests"""


def watermark_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the service request master table by replaying all incremental loads and upserts."""
    requests = raw.read(spark, data_dir, "service_requests")
    master = raw.create_feed(spark).master("service_requests")
    master.overwrite(replay_loads(requests, ["request_id"], "load_no", "updated_at"))
    return master.read().select(
        "request_id", "load_no", "updated_at", "dept", "status", "run_no"
    )


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests to backfill: incremental loads skip timestamps that are null or at or before the watermark."""
    requests = raw.read(spark, data_dir, "service_requests").select(
        "request_id", "load_no", "updated_at"
    )
    return find_late_arriving_rows(requests, "load_no", "updated_at")


MISSED_REQUESTS_SQL = """
SELECT *, CASE WHEN updated_at IS NULL THEN 'undated' WHEN updated_at = mark THEN 'tie' ELSE 'late' END AS reason,
       (mark::DATE - updated_at::DATE)::INT AS days_late
FROM (SELECT request_id, load_no, updated_at,
             max(updated_at) OVER (ORDER BY load_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM service_requests)
WHERE mark IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark)"""


def payroll_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all payroll corrections, convert Julian posting dates, and publish monthly totals as an extract."""
    feed = raw.create_feed(spark, "payroll")
    master = feed.master("timecards")
    latest_timecards = get_latest_versions(
        raw.read(spark, data_dir, "timecards"), ["card_id"], col("load_no")
    )
    master.overwrite(add_calendar_date(latest_timecards, "posted_jul"))
    by_month = master.read().groupBy(
        trunc("date", "month").alias("posted_month"), "cost_center", "pay_type"
    )
    totals = by_month.agg(
        count("*").alias("line_count"),
        count_distinct("employee_id").alias("employee_count"),
        F.sum("hours_worked").cast("decimal(18,2)").alias("total_hours"),
        F.sum("amount").alias("total_amount"),
    )
    extract = publish_extract(
        NamedFrames({"totals": totals}), "totals", feed.warehouse, "payroll_by_month"
    )
    return conform_to_schema(extract.read(), totals.schema.toDDL())


MONTHLY_PAYROLL_SQL = f"""
SELECT date_trunc('month', {raw.julian_date_sql("posted_jul")})::DATE AS posted_month, cost_center, pay_type,
       count(*) AS line_count, count(DISTINCT employee_id) AS employee_count,
       sum(hours_worked)::DECIMAL(18, 2) AS total_hours, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT * FROM timecards QUALIFY card_id IS NULL OR load_no = max(load_no) OVER (PARTITION BY card_id))
GROUP BY ALL"""


def stream_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the timecard stream on ``card_id`` and return the master table."""
    timecards = raw.read_stream(spark, data_dir, "timecards")
    feed = raw.create_feed(spark, "payroll")
    contract = Contract(TIMECARD_TYPES, required=("card_id",))
    upsert_stream(
        timecards,
        feed,
        "timecards",
        contract,
        ["card_id"],
        "load_no",
        raw.create_stream_run(spark),
    ).awaitTermination()
    return feed.master("timecards").read().drop("memo")


CURRENT_CARDS_SQL = """
SELECT * EXCLUDE (memo) FROM timecards WHERE card_id IS NOT NULL
QUALIFY load_no = max(load_no) OVER (PARTITION BY card_id)"""


def stream_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid streamed requests to the master table, quarantine invalid ones, and return the union of both."""
    requests = raw.read_stream(spark, data_dir, "service_requests")
    parsed = requests.withColumn("opened_at", styled_time(col("opened_text")))
    feed = raw.create_feed(spark)
    contract = Contract(
        {**REQUEST_TYPES, "opened_at": "datetime"},
        required=("request_id", "updated_at", "opened_at"),
    )
    append_stream(
        parsed, feed, "service_requests", contract, raw.create_stream_run(spark)
    ).awaitTermination()
    columns = ["request_id", "load_no", "updated_at", "dept", "opened_at"]
    master = feed.master("service_requests").read()
    quarantine = feed.quarantine("service_requests").read()
    quarantined_rows = quarantine.select(
        *columns, lit("quarantine").alias("destination"), "failed_columns"
    )
    return quarantined_rows.union(master.select(*columns, lit("master"), lit(None)))


REQUEST_DESTINATIONS_SQL = f"""
SELECT * EXCLUDE (failed), if(failed = '', 'master', 'quarantine') AS destination, nullif(failed, '') AS failed_columns
FROM (SELECT request_id, load_no, updated_at, dept, {raw.styled_time_sql("opened_text")} AS opened_at,
             concat_ws(',', if(request_id IS NULL, 'request_id', NULL), if(updated_at IS NULL, 'updated_at', NULL),
                       if(opened_at IS NULL, 'opened_at', NULL)) AS failed
      FROM service_requests)"""


def stream_extract_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream timecard lines into an extract, deduplicated by date, employee and pay type."""
    pay_lines = raw.read_stream(spark, data_dir, "timecards").select(*PAY_LINE_COLUMNS)
    extract = raw.create_feed(spark, "payroll").table(EXTRACTS, "pay_lines")
    extract_stream(
        pay_lines, extract, PAY_LINE_KEY, raw.create_stream_run(spark)
    ).awaitTermination()
    return extract.read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running load metrics per department and day from the request stream."""
    requests = raw.read_stream(spark, data_dir, "service_requests")
    monitor = raw.create_feed(spark).master("load_monitor")
    columns = {
        "group": "dept",
        "key": "request_id",
        "updated": "updated_at",
        "load": "load_no",
    }
    monitor_stream(
        requests, monitor, raw.create_stream_run(spark), **columns
    ).awaitTermination()
    return monitor.read()


DAILY_LOAD_METRICS_SQL = """
SELECT dept, updated_at::DATE AS update_day, count(*) AS row_count, count(*) - count(request_id) AS null_key_count,
       max(updated_at) AS high_mark, min(load_no) AS first_load, max(load_no) AS last_load
FROM service_requests GROUP BY ALL"""


def database_even_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage requests by parcel and address points by address in balanced key ranges, and report each key's range."""
    keys = {"service_requests": "parcel_id", "address_points": "address"}
    source = raw.database(spark, data_dir, *keys)
    feed = raw.create_feed(spark)
    run_concurrently(
        spark,
        lambda table: load_in_ranges(source, feed, table, keys[table], ranges=16),
        list(keys),
    )
    return raw.union_table_reports(
        list(keys), lambda table: count_keys_by_range(feed.staging(table), keys[table])
    )


ROWS_BY_KEY_SQL = """
SELECT 'service_requests' AS table_name, parcel_id::VARCHAR AS key_text, count(*) AS row_count
FROM service_requests GROUP BY parcel_id
UNION ALL SELECT 'address_points', address, count(*) FROM address_points GROUP BY address"""


def promotion_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert timecard loads in order, rejecting any with a null line number or work date, and return the run log."""
    timecards = raw.read(spark, data_dir, "timecards")
    feed = raw.create_feed(spark, "payroll")
    return promote_loads(
        timecards, feed, "timecards", MergeKey(["card_id"]), ["line_no", "date_worked"]
    ).read()


PROMOTION_RUNS_SQL = """
WITH loads AS (
    SELECT load_no, count(*) AS staged_rows, count(*) - count(line_no) AS null_line_no,
           count(*) - count(date_worked) AS null_date_worked,
           if(null_line_no + null_date_worked > 0, 'refused', 'promoted') AS outcome
    FROM timecards GROUP BY load_no),
versions AS (
    SELECT count(*) AS lines, lead(load_no) OVER (PARTITION BY card_id ORDER BY load_no) AS replaced_by
    FROM timecards JOIN loads USING (load_no) WHERE outcome = 'promoted' AND card_id IS NOT NULL
    GROUP BY card_id, load_no),
runs AS (
    SELECT *, (SELECT coalesce(sum(lines), 0) FROM versions WHERE replaced_by = load_no)::BIGINT AS deleted,
           if(outcome = 'promoted', staged_rows, 0) AS inserted
    FROM loads)
SELECT *, greatest(deleted - inserted, 0) AS net_loss,
       sum(inserted - deleted) OVER (ORDER BY load_no)::BIGINT AS master_rows
FROM runs"""

JOBS = (
    database_full_load,
    database_even_scan,
    promotion_run_log,
    staging_datetime_fix,
    watermark_replay,
    watermark_missed_rows,
    payroll_dashboard_refresh,
    stream_replace_load,
    stream_append_load,
    stream_extract_append,
    stream_load_monitor,
)
