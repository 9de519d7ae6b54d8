"""Validate and upsert a backlog of loads in order, logging each load's effect on the master table."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayside.functions.names import column_named, quoted
from quayside.operators.incremental import Mark
from quayside.plans.promotion import MergeKey, PromotionResult, promote_change
from quayside.plans.validation import stage_counting_nulls
from quayside.session import create_small_dataframe
from quayside.warehouse import REPORTING, WriteId, Feed, Table

_OUTCOME_SCHEMA = "outcome string, deleted bigint, inserted bigint, net_loss bigint, master_rows bigint"


def _run(
    df: DataFrame,
    feed: Feed,
    table: str,
    key: MergeKey,
    required: Sequence[str],
    write_id: WriteId,
) -> tuple:
    """Promote or reject one load, and return its run log entry."""
    staging = feed.staging(table)
    master = feed.master(table)
    if master.last_change(write_id.writer) == write_id:
        # A previous attempt was interrupted before writing the log. Recover that write's counts from the master.
        result = PromotionResult(str(master), *master.last_write())
        staged_count = result.inserted
        null_counts = dict.fromkeys(required, 0)
        master.tidy()
    else:
        null_counts = stage_counting_nulls(
            key.computed_in(df), staging, required, write_id
        )
        staged_count = staging.row_count()
        if any(null_counts.values()):
            feed.quarantine(table).append(staging.read(), write_id)
            result = PromotionResult(str(master), deleted=0, inserted=0)
        else:
            result = promote_change(staging, master, key, write_id)
    staging.drop()
    outcome = "refused" if any(null_counts.values()) else "promoted"
    return (
        staged_count,
        *null_counts.values(),
        outcome,
        result.deleted,
        result.inserted,
        result.net_loss,
        master.row_count(),
    )


def promote_loads(
    loads: DataFrame,
    feed: Feed,
    table: str,
    key: MergeKey,
    required: Sequence[str],
    *,
    load: str = "load_no",
) -> Table:
    """Stage, validate and upsert loads sequentially, recording each in a run log.

    Each value of the ``load`` column identifies one load, and loads run in ascending order. A load with a null in a
    ``required`` column is rejected and quarantined in full; later loads still run. Loads already in the log are
    skipped, so the task can be rerun after an interruption or when new loads arrive.

    Returns the run log, the '{table}_runs' report. For each load it has ``staged_rows``, ``null_{column}``,
    ``outcome`` ('promoted' or 'refused'), ``deleted``, ``inserted``, ``net_loss`` and ``master_rows``. All counts are
    collected during the staging write and the upsert, with no extra table scans.
    """
    run_log = feed.table(REPORTING, f"{table}_runs")
    spark = loads.sparkSession
    data_type = loads.schema[load].dataType
    entry_schema = ", ".join(
        [
            "staged_rows bigint",
            *[f"{quoted(f'null_{name}')} bigint" for name in required],
            _OUTCOME_SCHEMA,
        ]
    )
    if not run_log.exists():
        run_log.overwrite(
            create_small_dataframe(
                spark, [], f"{quoted(load)} {data_type.simpleString()}, {entry_schema}"
            )
        )
    load_col = column_named(load)
    pending_df = (
        loads.select(load_col)
        .distinct()
        .subtract(run_log.read().select(load_col))
        .orderBy(load_col)
    )
    for (load_text,) in pending_df.select(Mark.text_of(load_col, data_type)).collect():
        load_value = lit(load_text and Mark(load_text, data_type).zoned_text).cast(
            data_type
        )
        write_id = WriteId(
            str(run_log), hashlib.sha256(repr(load_text).encode()).hexdigest(), 0
        )
        entry = _run(
            loads.where(load_col.eqNullSafe(load_value)),
            feed,
            table,
            key,
            required,
            write_id,
        )
        run_log.append(
            create_small_dataframe(spark, [entry], entry_schema).withColumn(
                load, load_value
            )
        )
    return run_log
