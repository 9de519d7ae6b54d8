"""Promote staging tables to master tables by overwrite, append or upsert.

Every mode updates the master atomically and then drops the staging table. A missing master is created by renaming the
staging table, unless a key has to be computed. The master records the last staging write applied to it, so a task
interrupted at any point can be rerun safely. A table listed as ``required`` must contain at least one new key, or the
task fails with both tables unchanged.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.operators.checks import require_new_key
from quayside.plans.upserts import upsert
from quayside.warehouse import MASTER, WriteId, Feed, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeKey:
    """The columns used to match rows. With a SQL ``expression``, the single key column is always computed from it.

    With ``ignore_case``, an upsert also matches keys that differ only in case or trailing spaces.
    """

    columns: Sequence[str]
    expression: str | None = None
    ignore_case: bool = False

    def __post_init__(self):
        if (
            isinstance(self.columns, str)
            or not self.columns
            or (self.expression and len(self.columns) > 1)
        ):
            raise ValueError(
                "A key is a list of columns, and a computed key has exactly one"
            )

    def computed_in(self, df: DataFrame) -> DataFrame:
        """Add or replace the computed key column. Return ``df`` unchanged if there is no expression."""
        return (
            df.withColumn(self.columns[0], expr(self.expression))
            if self.expression
            else df
        )


@dataclass(frozen=True)
class PromotionResult:
    """Counts of the rows a promotion deleted from and inserted into a master table."""

    table: str
    deleted: int
    inserted: int

    @property
    def net_loss(self) -> int:
        """The net decrease in row count, or zero if the table did not shrink."""
        return max(self.deleted - self.inserted, 0)


def is_applied(staging: Table, master: Table) -> bool:
    """Return whether the staging table has been fully applied to the master."""
    write_id = staging.as_change()
    return master.applied_through(write_id) >= write_id.number


def apply_staging(
    staging: Table, master: Table, key: MergeKey | None, replace: bool
) -> PromotionResult:
    """Append or upsert staged rows not yet applied to the master, without dropping the staging table."""
    write_id = staging.as_change()
    applied_version = master.applied_through(write_id)
    if applied_version >= write_id.number:
        log.warning("%s was already applied to %s", staging, master)
        master.tidy()
        return PromotionResult(str(master), deleted=0, inserted=0)
    pending_df = staging.read(after_version=max(applied_version, 0))
    pending_df = key.computed_in(pending_df) if key else pending_df
    if replace:
        upsert(master, pending_df, key.columns, write_id, ignore_case=key.ignore_case)
    else:
        master.append(pending_df, write_id)
    return _log_promotion(PromotionResult(str(master), *master.last_write()))


def promote_change(
    staging: Table,
    master: Table,
    key: MergeKey,
    write_id: WriteId,
    *,
    overwrite: bool = False
) -> PromotionResult:
    """Upsert a staging table written under ``write_id``, which the master records. The key must already be computed."""
    if overwrite or not master.exists():
        return _promote_by_move(staging, master)
    upsert(master, staging.read(), key.columns, write_id, ignore_case=key.ignore_case)
    staging.drop()
    return _log_promotion(PromotionResult(str(master), *master.last_write()))


def promote_overwrite(
    feed: Feed,
    tables: Sequence[str],
    key: MergeKey | None = None,
    *,
    required: Collection[str] = (),
    zone: str = MASTER
) -> list[PromotionResult]:
    """Replace each master, including its schema, by renaming the staging table. No rows are copied."""
    if key and key.expression:
        raise ValueError(
            "An overwrite takes staging as it is, so it cannot compute a key"
        )
    for table in tables:
        feed.table(zone, table).finish_move()
    return [
        _promote_by_move(staging, master)
        for staging, master in _iter_pending_tables(feed, tables, key, required, zone)
    ]


def promote_append(
    feed: Feed,
    tables: Sequence[str],
    key: MergeKey | None = None,
    *,
    required: Collection[str] = (),
    zone: str = MASTER
) -> list[PromotionResult]:
    """Append all staged rows, matching columns by name. Fail if a staged column is missing from the master."""
    return [
        _consume_staging(*pair, key, replace=False)
        for pair in _iter_pending_tables(feed, tables, key, required, zone)
    ]


def promote_replace(
    feed: Feed,
    tables: Sequence[str],
    key: MergeKey,
    *,
    required: Collection[str] = (),
    zone: str = MASTER
) -> list[PromotionResult]:
    """Delete every master row whose key is staged, and insert every staged row. Null keys never match."""
    return [
        _consume_staging(*pair, key, replace=True)
        for pair in _iter_pending_tables(feed, tables, key, required, zone)
    ]


def _iter_pending_tables(
    feed: Feed,
    tables: Sequence[str],
    key: MergeKey | None,
    required: Collection[str],
    zone: str,
) -> Iterator[tuple[Table, Table]]:
    if required and key is None:
        raise ValueError("Required tables need a key")
    for table in tables:
        staging = feed.staging(table)
        master = feed.table(zone, table)
        if not staging.exists():
            log.warning("Skipped %s: it is missing or was already promoted", staging)
            continue
        if table in required and not is_applied(staging, master):
            require_new_key(
                key.computed_in(staging.read()),
                master.read() if master.exists() else None,
                key.columns,
            )
        yield staging, master


def _promote_by_move(staging: Table, master: Table) -> PromotionResult:
    result = PromotionResult(
        str(master), deleted=master.row_count(), inserted=staging.row_count()
    )
    staging.move_to(master)
    return _log_promotion(result)


def _consume_staging(
    staging: Table, master: Table, key: MergeKey | None, replace: bool
) -> PromotionResult:
    if not (master.exists() or key and key.expression):
        return _promote_by_move(staging, master)
    result = apply_staging(staging, master, key, replace)
    staging.drop()
    return result


def _log_promotion(result: PromotionResult) -> PromotionResult:
    log.info(
        "%s: %d rows deleted, %d inserted",
        result.table,
        result.deleted,
        result.inserted,
    )
    if result.net_loss:
        log.warning(
            "%s lost %d rows that staging did not replace",
            result.table,
            result.net_loss,
        )
    return result
