"""Load delivered files in any supported format and reconcile row counts to verify that no rows were lost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from quayside.functions.text import WINDOWS_1252
from quayside.operators.checks import require_no_violations
from quayside.operators.columns import union_by_name
from quayside.session import cached
from quayside.sources.delivered import (
    SHEET_KEY,
    delivered_grids,
    found_rows,
    get_rejected_records,
)
from quayside.warehouse import REPORTING, Feed, Table


def reconcile_row_counts(
    source_counts_df: DataFrame,
    grids_df: DataFrame,
    staged_df: DataFrame,
    quarantined_df: DataFrame,
) -> DataFrame:
    """Return ``found_rows``, ``header_rows``, ``staged_rows`` and ``quarantined_rows`` for each file or sheet."""
    input_dfs = [
        source_counts_df,
        grids_df.select(
            *SHEET_KEY, "sheet_name", "outcome", expr("int(size(header) > 0) AS header")
        ),
        staged_df.select(*SHEET_KEY, lit(True).alias("staged")),
        quarantined_df.where("row_no IS NOT NULL").select(
            *SHEET_KEY, lit(True).alias("quarantined")
        ),
    ]
    agg_exprs = [
        "max(sheet_name) AS sheet_name",
        "max(outcome) AS outcome",
        "nvl(sum(found_rows), 0) AS found_rows",
        "nvl(max(header), 0) AS header_rows",
        "count(staged) AS staged_rows",
        "count(quarantined) AS quarantined_rows",
    ]
    return union_by_name(input_dfs).groupBy(*SHEET_KEY).agg(*map(expr, agg_exprs))


def load_reconciled(
    files: DataFrame, feed: Feed, table: str, *, encoding: str = WINDOWS_1252
) -> Table:
    """Stage all rows from CSV files, sheets and GeoJSON files, and fail if the row counts do not reconcile.

    Each staged row has ``file_id``, ``sheet_no``, ``row_no``, ``header`` and ``fields``; a GeoJSON feature is a single
    JSON field. Ragged records and unread files are quarantined with a reason. Returns the '{table}_reconciled' report,
    which compares source and stored row counts. Until they match, rows are held in the '{table}_unchecked' quarantine
    table so that they cannot be promoted. The report is written even if reconciliation fails.
    """
    quarantine = feed.quarantine(table)
    report = feed.table(REPORTING, f"{table}_reconciled")
    unchecked_table = quarantine.beside("unchecked")
    with cached(delivered_grids(files, encoding, with_geojson=True)) as grids_df:
        quarantine.overwrite(get_rejected_records(grids_df))
        records_df = grids_df.select(*SHEET_KEY, "header", inline("records"))
        unchecked_table.overwrite(
            records_df.select(*SHEET_KEY, "row_no", "header", "fields")
        )
        report.overwrite(
            reconcile_row_counts(
                found_rows(files, encoding),
                grids_df,
                unchecked_table.read(),
                quarantine.read(),
            )
        )
    mismatches_df = report.read().where(
        "found_rows != header_rows + staged_rows + quarantined_rows"
    )
    require_no_violations(mismatches_df, "Delivered rows are not accounted for")
    unchecked_table.move_to(feed.staging(table))
    return report
