"""End-to-end scheduled load of one table: extract, parse dates, validate, upsert and report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.functions.dates import DEFAULT_STYLE
from quayside.operators.contracts import Contract
from quayside.operators.convert import parse_times
from quayside.operators.incremental import IncrementalFilter
from quayside.plans.database_loads import extract
from quayside.plans.promotion import (
    MergeKey,
    PromotionResult,
    apply_staging,
    is_applied,
)
from quayside.plans.validation import stage_validated
from quayside.sources.databases import Database
from quayside.warehouse import REPORTING, Feed


@dataclass(frozen=True)
class RefreshSettings:
    """Settings for a table refresh. ``report`` transforms the master into a reporting table of the same name."""

    table: str
    increment: IncrementalFilter
    key: MergeKey
    contract: Contract
    date_columns: Sequence[str] = ()
    date_style: int = DEFAULT_STYLE
    long_text: Sequence[str] = ()
    report: Callable[[DataFrame], DataFrame] | None = None


def refresh(source: Database, feed: Feed, settings: RefreshSettings) -> PromotionResult:
    """Refresh a master table and its report. A contract violation fails the run with the master unchanged.

    Staging is dropped last, so a staging table that is already applied indicates an interrupted run. In that case the
    run resumes without extracting again, because the watermark has already advanced.
    """
    table = settings.table
    staging = feed.staging(table)
    master = feed.master(table)
    if not (staging.exists() and is_applied(staging, master)):
        extracted_df = parse_times(
            extract(source, feed, table, settings.increment),
            settings.date_columns,
            settings.date_style,
        )
        stage_validated(
            extracted_df, feed, table, settings.contract, settings.long_text
        )
    result = apply_staging(staging, master, settings.key, replace=True)
    if settings.report:
        feed.table(REPORTING, table).overwrite(settings.report(master.read()))
    staging.drop()
    return result
