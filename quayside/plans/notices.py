"""Queue notifications for data stewards in an outbox table. Sending is left to a separate mailer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from quayside.operators.catalog_links import (
    TABLE_KEY,
    link_tables_to_catalog,
    get_small_table_columns,
)
from quayside.operators.checks import require_unique
from quayside.operators.digests import (
    DEFAULT_TEMPLATE,
    build_digest_pages,
    build_steward_digests,
)
from quayside.operators.key_sets import KeySet
from quayside.session import cached
from quayside.sources.catalog import explode_records_by_collection
from quayside.warehouse import Table


def _exclude_existing_stewards(notices_df: DataFrame, table: Table) -> DataFrame:
    return (
        notices_df.join(table.read().select("steward").distinct(), "steward", "anti")
        if table.exists()
        else notices_df
    )


def queue_notices(notices_df: DataFrame, outbox: Table, ledger: Table) -> None:
    """Queue notices (rows with ``steward`` and ``email``) for stewards not already in the ledger or outbox.

    The ledger is then updated from the outbox, so the next run recovers from a failure between the two writes: no
    steward is notified twice or recorded without a notice.
    """
    outbox.append(
        _exclude_existing_stewards(
            _exclude_existing_stewards(notices_df, ledger), outbox
        )
    )
    ledger.append(
        _exclude_existing_stewards(outbox.read(), ledger)
        .selectExpr("steward", "email AS steward_email")
        .distinct()
    )


def queue_digests(
    flagged: DataFrame,
    catalog_responses: DataFrame,
    outbox: Table,
    ledger: Table,
    *,
    base_url: str,
    subject: str,
    template: str = DEFAULT_TEMPLATE,
    page_size: int | None = None,
) -> None:
    """Queue one digest of links to flagged tables for each steward who has an email address and is not yet notified.

    With ``page_size``, digests are paginated into messages with at most that many tables each. The pages are queued
    together, with subject suffixes such as '(1/3)'. Use this when a steward may own a large number of tables.
    """
    table_records_df, column_records_df = explode_records_by_collection(
        catalog_responses, "tables", "columns"
    )
    linked_df = link_tables_to_catalog(flagged, table_records_df)
    columns_df = get_small_table_columns(flagged, column_records_df)
    with cached(linked_df):
        # Linking yields one owner row per table by construction. This check only guards against regressions.
        require_unique(linked_df, TABLE_KEY)
        tables_df = (
            KeySet(ledger.read(), ["steward"]).others(linked_df)
            if ledger.exists()
            else linked_df
        )
        emails_df = (
            tables_df.groupBy("steward")
            .agg(F.min("steward_email").alias("email"))
            .where("email IS NOT NULL")
        )
        if page_size is None:
            digests_df = build_steward_digests(
                tables_df.join(columns_df, TABLE_KEY, "left"), base_url, template
            )
            subject_line = lit(subject)
        else:
            digests_df = build_digest_pages(tables_df, base_url, page_size, template)
            subject_line = format_string(
                "%s (%d/%d)", lit(subject), "page_no", "page_count"
            )
        messages_df = digests_df.join(emails_df, "steward").select(
            "steward",
            "email",
            subject_line.alias("subject"),
            "table_count",
            col("html").alias("message"),
        )
        queue_notices(messages_df, outbox, ledger)
