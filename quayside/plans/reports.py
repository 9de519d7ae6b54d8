"""Reports for configuring or approving a load. They write only to the reporting zone."""

from collections.abc import Sequence

from quayside.operators.key_sets import KeySet
from quayside.operators.profiles import describe_columns
from quayside.operators.versions import compare_by_key, replace_by_key
from quayside.plans.promotion import MergeKey
from quayside.sources.databases import Database, NamedFrames
from quayside.warehouse import REPORTING, Feed, Table


def report_columns(source: Database, feed: Feed, table: str) -> Table:
    """Write null counts and maximum text lengths to '{table}_columns', for choosing required and long-text columns."""
    report = feed.table(REPORTING, f"{table}_columns")
    report.overwrite(describe_columns(source.table(table)))
    return report


def report_changes(
    feed: Feed, table: str, key: MergeKey, *, ignored: Sequence[str] = ()
) -> Table:
    """Write '{table}_changes', showing whether each staged key is new, changed or unchanged relative to the master.

    All staged columns are compared except those in ``ignored``, which is for columns that differ in every load.
    """
    if key.ignore_case:
        raise ValueError("Changes are reported only for keys that are compared exactly")
    staged_df = key.computed_in(feed.staging(table).read())
    existing_df = KeySet(staged_df, key.columns).candidates(feed.master(table).read())
    value_columns = staged_df.drop(*key.columns, *ignored).columns
    report = feed.table(REPORTING, f"{table}_changes")
    report.overwrite(
        compare_by_key(existing_df, staged_df, key.columns, value_columns).where(
            "staged_rows > 0"
        )
    )
    return report


def report_preview(feed: Feed, table: str, key: MergeKey, query: str) -> Table:
    """Run a query on the master as if staging had been upserted into it, and write the result to '{table}_preview'."""
    if key.ignore_case:
        raise ValueError("A preview needs keys that are compared exactly")
    merged_df = replace_by_key(
        feed.master(table).read(),
        key.computed_in(feed.staging(table).read()),
        key.columns,
    )
    report = feed.table(REPORTING, f"{table}_preview")
    report.overwrite(NamedFrames({table: merged_df}).query(query, table))
    return report
