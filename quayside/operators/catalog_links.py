"""Match flagged tables and columns to data catalog records and to their stewards.

``flagged`` has one row per flagged column. ``tables`` and ``columns`` are catalog records, one row per collection.
Comparisons are exact, nulls never match, and string minimums use code point order. Each side is deduplicated on the
join key before joining, which avoids fan-out and key skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lower,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from quayside.operators.joins import all_keys_not_null, count_by_side

TABLE_KEY = ["table_title", "collection_name"]
# Tables with fewer flagged columns than this have those columns listed individually.
SMALL_TABLE_LIMIT = 5


def _with_table_key(records: DataFrame, title_column: str) -> DataFrame:
    return records.withColumns(
        {"table_title": col(title_column), "collection_name": col("collection_id")}
    )


def get_recipients(flagged: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``steward`` and lowercased ``email``."""
    with_contact = flagged.where(all_keys_not_null(["steward", "steward_email"]))
    return with_contact.select(
        "steward", lower("steward_email").alias("email")
    ).distinct()


def get_table_owners(flagged: DataFrame) -> DataFrame:
    """Return each flagged table's minimum ``steward`` and their minimum lowercased ``steward_email`` for that table."""
    email = lower("steward_email")
    candidate = struct(
        "steward", email.isNull().alias("lacks_email"), email.alias("steward_email")
    )
    owners = flagged.groupBy(*TABLE_KEY).agg(
        F.min(when(isnotnull("steward"), candidate)).alias("owner")
    )
    return owners.select(*TABLE_KEY, "owner.steward", "owner.steward_email")


def link_tables_to_catalog(flagged: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the flagged tables whose title matches a catalog record's id, with the minimum ``iri`` and their owner."""
    links = (
        _with_table_key(tables, "id").groupBy(*TABLE_KEY).agg(F.min("iri").alias("iri"))
    )
    return links.join(get_table_owners(flagged), TABLE_KEY)


def with_source_id(linked: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the minimum ``source_id`` of the catalog tables that match on collection and title (rather than id)."""
    sources = (
        _with_table_key(tables, "title")
        .groupBy(*TABLE_KEY)
        .agg(F.min("parent").alias("source_id"))
    )
    return linked.join(sources, TABLE_KEY, "left")


def get_small_table_columns(flagged: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each small table's flagged ``columns`` found in the catalog, as sorted (``column_title``, ``iri``)."""
    join_keys = [*TABLE_KEY, "column_title"]
    catalog_columns = _with_table_key(columns, "table_id").withColumn(
        "column_title", col("title")
    )
    matched = (
        catalog_columns.groupBy(*join_keys)
        .agg(F.min("iri").alias("iri"))
        .join(flagged.select(*join_keys).distinct(), join_keys)
    )
    # The first few columns are enough to tell if a table is small. Spark applies this rank limit before the shuffle.
    rank = row_number().over(Window.partitionBy(*TABLE_KEY).orderBy("column_title"))
    first_columns = matched.withColumn("rank", rank).where(
        col("rank") <= SMALL_TABLE_LIMIT
    )
    column_list = sort_array(collect_list(struct("column_title", "iri"))).alias(
        "columns"
    )
    return (
        first_columns.groupBy(*TABLE_KEY)
        .agg(column_list)
        .where(size("columns") < SMALL_TABLE_LIMIT)
    )


def reconcile(flagged: DataFrame, tables: DataFrame) -> DataFrame:
    """Return every flagged or catalogued table with its ``side``, ``flagged_rows`` and ``catalog_rows``."""
    has_key = all_keys_not_null(TABLE_KEY)
    side_counts = count_by_side(
        flagged.where(has_key), _with_table_key(tables, "id").where(has_key), TABLE_KEY
    )
    return side_counts.selectExpr(
        *TABLE_KEY, "side", "left_rows AS flagged_rows", "right_rows AS catalog_rows"
    )
