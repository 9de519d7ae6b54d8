"""Streaming loads into master and staging tables. Results do not depend on arrival order, batch size or restarts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.names import column_named
from quayside.functions.text import WINDOWS_1252
from quayside.operators import grids
from quayside.operators.contracts import Contract
from quayside.operators.incremental import IncrementalFilter, Mark
from quayside.operators.joins import all_keys_not_null
from quayside.plans.promotion import MergeKey, promote_change
from quayside.plans.upserts import upsert_changed, upsert_newer
from quayside.plans.validation import stage_complete
from quayside.session import cached, spread
from quayside.sources.csv_files import parse_csv_grids
from quayside.sources.feature_layers import LayerColumns, build_feature_table
from quayside.sources.geojson import explode_feature_collections
from quayside.sources.growing_tables import GrowingTable, read_incremental_stream
from quayside.sources.landing import has_extension
from quayside.sources.margins import WatermarkMargins
from quayside.sources.responses import is_usable
from quayside.streaming.batches import StreamConfig
from quayside.warehouse import WriteId, Feed, Table


def _validate_batch(
    batch: DataFrame, contract: Contract, quarantine: Table, write_id: WriteId
) -> DataFrame:
    """Return the valid rows and quarantine those missing a required value. A schema mismatch fails the stream."""
    contract.require_schema(batch.schema)
    failed_columns = contract.failed_columns()
    quarantine.append(
        batch.withColumn("failed_columns", failed_columns).where(
            "failed_columns IS NOT NULL"
        ),
        write_id,
    )
    return batch.where(failed_columns.isNull())


def append_stream(
    rows: DataFrame, feed: Feed, table: str, contract: Contract, run: StreamConfig
) -> StreamingQuery:
    """Append rows that satisfy the contract to the master table and quarantine the rest."""

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        feed.master(table).append(
            _validate_batch(batch, contract, feed.quarantine(table), write_id), write_id
        )

    return run.start(rows, process_batch)


def upsert_stream(
    rows: DataFrame,
    feed: Feed,
    table: str,
    contract: Contract,
    keys: Sequence[str],
    version: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Upsert all rows of each key's highest version into the master table. Quarantine rows missing a key or version."""
    keyed_contract = Contract(
        contract.types, tuple(dict.fromkeys([*contract.required, *keys, version]))
    )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        valid_rows = _validate_batch(
            batch, keyed_contract, feed.quarantine(table), write_id
        )
        upsert_newer(feed.master(table), valid_rows, keys, col(version), write_id)

    return run.start(rows, process_batch)


def table_stream(
    growing: GrowingTable,
    feed: Feed,
    table: str,
    mark: str,
    key: MergeKey,
    contract: Contract,
    run: StreamConfig,
    *,
    stamps: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Read a source table incrementally by the watermark column ``mark`` and upsert new rows into the master table.

    Each batch is equivalent to an incremental load, validation and promotion, so the stream can take over from such
    loads. While the master table has no watermark, it is overwritten with the source rows. A batch that violates the
    contract fails the stream, leaves the master table unchanged and is re-read on restart. ``stamps`` are audit columns
    to add to new rows, such as the load timestamp.
    """
    staging = feed.staging(table)
    master = feed.master(table)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        if master.applied_through(write_id) >= write_id.number:
            master.tidy()
            staging.drop()
            return
        contract.require_schema(batch.schema)
        stage_complete(
            key.computed_in(batch).withColumns(dict(stamps or {})),
            feed,
            table,
            contract.required,
            write_id,
        )
        has_watermark = (
            master.exists()
            and not master.read().where(column_named(mark).isNotNull()).isEmpty()
        )
        promote_change(staging, master, key, write_id, overwrite=not has_watermark)

    initial_watermark = (
        IncrementalFilter(mark).mark(master.read()) if master.exists() else None
    )
    return run.start(
        read_incremental_stream(feed.warehouse.spark, growing, mark, initial_watermark),
        process_batch,
    )


def version_stream(
    growing: GrowingTable,
    feed: Feed,
    table: str,
    mark: str,
    key: MergeKey,
    contract: Contract,
    run: StreamConfig,
    margins: WatermarkMargins,
    *,
    stamps: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Upsert each key's latest version into the master table from a source with late-arriving or future-dated rows.

    Unlike in ``table_stream``, batches overlap by ``margins``, so rows at or behind the watermark are still picked up.
    A late row never overwrites a newer one, and re-read rows are not written again, whether or not they have a key. The
    stream can take over a master table whose watermark was advanced by clock skew. Rows that arrive later than the
    margins allow, and rows with no timestamp after the first batch, are left to ``load_overdue``.
    """
    if key.ignore_case:
        raise ValueError("Versions are kept only for keys that are compared exactly")
    spark = feed.warehouse.spark
    staging = feed.staging(table)
    master = feed.master(table)

    def process_batch(batch: DataFrame, _: WriteId) -> None:
        contract.require_schema(batch.schema)
        stage_complete(key.computed_in(batch), feed, table, contract.required)
        upsert_changed(master, staging.read(), key.columns, mark, stamps)
        staging.drop()

    initial_watermark = None
    if master.exists():
        upper_bound = margins.ceiling(master.schema()[mark].dataType)
        rows_in_range = IncrementalFilter(mark, comparison="<=").rows_past(
            master.read(), upper_bound and Mark.from_value(upper_bound)
        )
        initial_watermark = IncrementalFilter(mark).mark(rows_in_range)
    return run.start(
        read_incremental_stream(spark, growing, mark, initial_watermark, margins),
        process_batch,
    )


def get_file_log_table(feed: Feed, table: str) -> Table:
    """Return the table where ``csv_stream`` logs each file's ``loaded_rows`` and ``rejected_rows``."""
    return feed.staging(table).beside("files")


def csv_stream(
    files: DataFrame,
    feed: Feed,
    table: str,
    run: StreamConfig,
    encoding: str = WINDOWS_1252,
    expected: Sequence[str] = (),
) -> StreamingQuery:
    """Append records from incoming CSV files to the staging table, matching columns by snake_case name.

    If ``expected`` columns are given, all others go into the map column 'other_fields'. Otherwise, the schema evolves
    to include new columns.
    """

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        with cached(parse_csv_grids(batch, encoding)) as parsed:
            rows = grids.union_well_formed_records(parsed, ["file_id"], expected)
            feed.staging(table).add_columns(rows)
            feed.staging(table).append(rows, write_id)
            feed.quarantine(table).append(
                grids.find_ragged_records(parsed, ["file_id"]), write_id
            )
            rejected = F.sum(grids.ragged_count())
            counts = (F.sum(size("records")) - rejected).alias(
                "loaded_rows"
            ), rejected.alias("rejected_rows")
            get_file_log_table(feed, table).append(
                parsed.groupBy("file_id", "name").agg(*counts), write_id
            )

    return run.start(files.where(has_extension("csv")), process_batch)


def feature_stream(
    responses: DataFrame,
    feed: Feed,
    table: str,
    run: StreamConfig,
    columns: LayerColumns = LayerColumns(),
) -> StreamingQuery:
    """Upsert the most recently received version of each map feature that has an ID. Quarantine unusable responses.

    Properties with no type declared in ``columns`` are stored as strings, since later batches cannot change the master
    table's column types.
    """
    keys = ["layer", *columns.ids]
    arrival_order = struct("pull_no", "response_id", "feature_no")

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        feed.quarantine(table).append(batch.where(~is_usable()), write_id)
        pages = spread(batch).where(is_usable())
        features = explode_feature_collections(
            pages, col("body"), ["layer", "pull_no", "response_id"]
        )
        master = feed.master(table)
        with cached(
            build_feature_table(features, columns, lit("text"), master.schema()).where(
                all_keys_not_null(keys)
            )
        ) as rows:
            master.add_columns(rows)
            upsert_newer(
                master, rows, keys, arrival_order, write_id, whole_versions=True
            )

    return run.start(responses, process_batch)
