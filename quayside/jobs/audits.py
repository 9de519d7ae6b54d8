"""Jobs that validate and profile loads before promotion or export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, posexplode

from quayside.jobs import raw
from quayside.jobs.masters import column_counts_sql
from quayside.operators.checks import count_new_keys_by_load, null_counts
from quayside.operators.columns import union_by_name
from quayside.operators.profiles import (
    infer_date_styles,
    profile_keys,
    compute_text_width_percentiles,
    profile_text_widths,
)
from quayside.operators.versions import compare_by_key, compute_replacement_counts
from quayside.plans.validation import write_contract
from quayside.session import new_scratch_dir
from quayside.sources.databases import ParquetFolder

LAST_PROMOTED_LOAD = 10


def split_promoted_and_pending(
    rows: DataFrame, last_promoted: int = LAST_PROMOTED_LOAD
) -> tuple[DataFrame, DataFrame]:
    """Split rows by load number into those already promoted to the master table and those still pending."""
    return rows.where(col("load_no") <= last_promoted), rows.where(
        col("load_no") > last_promoted
    )


_AUDITED_KEYS = [
    ("timecards", "card_id"),
    ("service_requests", "request_id"),
    ("service_requests", "parcel_id"),
]


def promotion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that promoting the pending loads would delete and insert, for each audited table and key."""

    def audit_table(table: str, key: str) -> DataFrame:
        counts = compute_replacement_counts(
            *split_promoted_and_pending(raw.read(spark, data_dir, table)), [key]
        )
        return counts.select(
            lit(table).alias("table_name"), lit(key).alias("key_column"), "*"
        )

    return union_by_name([audit_table(table, key) for table, key in _AUDITED_KEYS])


PROMOTION_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) FILTER (load_no <= 10) AS rows_before,
       count(*) FILTER (load_no <= 10 AND {key} IN (SELECT {key} FROM {table} WHERE load_no > 10)) AS deleted,
       count(*) FILTER (load_no > 10) AS inserted, rows_before - deleted + inserted AS rows_after,
       greatest(deleted - inserted, 0) AS net_loss
FROM {table}""" for table, key in _AUDITED_KEYS)


def staging_master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff pending loads against the master table, classifying each timecard as new, changed, same or untouched."""
    value_columns = [
        "line_no",
        "employee_id",
        "date_worked",
        "pay_type",
        "hours_worked",
        "amount",
    ]
    return compare_by_key(
        *split_promoted_and_pending(raw.read(spark, data_dir, "timecards")),
        ["card_id"],
        value_columns,
    )


CARD_AUDIT_RESULTS_SQL = """
SELECT card_id, count(*) FILTER (load_no <= 10) AS master_rows, count(*) FILTER (load_no > 10) AS staged_rows,
       CASE WHEN master_rows = 0 THEN 'new' WHEN staged_rows = 0 THEN 'untouched'
            WHEN list_sort(list(line) FILTER (load_no <= 10)) = list_sort(list(line) FILTER (load_no > 10)) THEN 'same'
            ELSE 'changed' END AS verdict
FROM (SELECT *, json_array(line_no, employee_id, date_worked, pay_type, hours_worked, amount)::VARCHAR AS line
      FROM timecards)
WHERE card_id IS NOT NULL GROUP BY 1"""

_REQUIRED_TIMECARD_COLUMNS = [
    "card_id",
    "line_no",
    "employee_id",
    "date_worked",
    "pay_type",
]


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required timecard column per load."""
    return null_counts(
        raw.read(spark, data_dir, "timecards"),
        _REQUIRED_TIMECARD_COLUMNS,
        by=["load_no"],
    )


NULLS_BY_LOAD_SQL = " UNION ALL ".join(f"""
SELECT load_no, '{column_name}' AS column_name, count(*) AS row_count, row_count - count({column_name}) AS null_count,
       null_count = 0 AS passed
FROM timecards GROUP BY load_no""" for column_name in _REQUIRED_TIMECARD_COLUMNS)


def require_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payroll load contains a card ID not seen in any earlier load."""
    return count_new_keys_by_load(
        raw.read(spark, data_dir, "timecards"), ["card_id"], "load_no"
    )


NEW_CARDS_BY_LOAD_SQL = """
SELECT load_no, count(*) AS staged_keys, count(*) FILTER (is_new) AS new_keys, new_keys > 0 AS passed
FROM (SELECT load_no, NOT EXISTS (SELECT 1 FROM timecards m
                                  WHERE m.load_no < s.load_no AND m.card_id IS NOT DISTINCT FROM s.card_id) AS is_new
      FROM (SELECT DISTINCT load_no, card_id FROM timecards) s)
GROUP BY 1"""


def schema_contract_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write schema contracts for service requests and timecards, then read back their entries."""
    tables = ["service_requests", "timecards"]
    folder = new_scratch_dir(spark)
    source = ParquetFolder(spark, data_dir)

    def write_and_read_contract(table: str) -> DataFrame:
        path = write_contract(
            source,
            table,
            folder,
            required=["request_id", "card_id", "load_no", "no_such_column"],
        )
        entries = from_json(
            "value",
            "array<struct<COLUMN_NAME: string, DATA_TYPE: string, NAs: boolean>>",
        )
        contract = (
            spark.read.text(path, wholetext=True)
            .select(posexplode(entries))
            .selectExpr("pos + 1", "col.*")
        )
        return contract.toDF("position", "column_name", "data_type", "nas")

    return raw.union_table_reports(tables, write_and_read_contract)


CONTRACT_ENTRIES_SQL = """
SELECT table_name, ordinal_position::INT AS position, column_name,
       MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'float', 'DECIMAL': 'decimal', 'BOOLEAN': 'bit',
            'VARCHAR': 'varchar', 'BLOB': 'varbinary', 'DATE': 'date', 'TIMESTAMP': 'datetime'
           }[regexp_extract(data_type, '[A-Z]+')] AS data_type,
       if(column_name IN ('request_id', 'card_id', 'load_no'), false, NULL) AS nas
FROM information_schema.columns WHERE table_name IN ('service_requests', 'timecards')"""

_TEXT_TABLES = ["service_requests", "flagged_columns", "geocoder_replies"]


def wide_text_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the string columns in ``_TEXT_TABLES`` that need an unbounded text type."""
    return raw.union_table_reports(
        _TEXT_TABLES,
        lambda table: profile_text_widths(raw.read(spark, data_dir, table)),
    )


TEXT_WIDTHS_SQL = f"""
SELECT table_name, column_name, max_length, coalesce(max_length > 255, false) AS is_wide
FROM ({" UNION ALL ".join(map(column_counts_sql, _TEXT_TABLES))}) WHERE data_type = 'VARCHAR'"""


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate key cardinality, per load and overall, to help choose a key and a promotion mode."""
    candidates = {
        "service_requests": ["request_id", "parcel_id", "street"],
        "timecards": ["card_id", "employee_id"],
    }
    return raw.union_table_reports(
        list(candidates),
        lambda table: profile_keys(
            raw.read(spark, data_dir, table), candidates[table], "load_no"
        ),
    )


def approx_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles for service request string columns to help size destination columns."""
    return compute_text_width_percentiles(raw.read(spark, data_dir, "service_requests"))


def date_style_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the format of each date string column in the requests and count the values that would parse to null."""
    return infer_date_styles(
        raw.read(spark, data_dir, "service_requests"),
        ["opened_text", "closed_text", "due_text"],
    )


JOBS = (
    promotion_audit,
    staging_master_diff,
    not_null_check,
    require_new_keys,
    schema_contract_generate,
    wide_text_detect,
    approx_key_profile,
    approx_text_widths,
    date_style_detect,
)
