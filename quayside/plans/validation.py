"""Tasks that run between loading and promotion: type conversion, contract generation and validation."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if

from quayside.errors import CheckFailed
from quayside.files import child_path, new_file, read_text
from quayside.functions.dates import DEFAULT_STYLE
from quayside.functions.names import column_named
from quayside.operators.checks import require_no_nulls
from quayside.operators.columns import move_long_text_last
from quayside.operators.contracts import Contract
from quayside.operators.convert import parse_times
from quayside.sources.databases import Database
from quayside.warehouse import WriteId, Feed, Table


def fix_dates(
    feed: Feed,
    table: str,
    columns: Collection[str] | Mapping[str, int],
    style: int = DEFAULT_STYLE,
) -> None:
    """Rewrite a staging table with the given string columns parsed as timestamps. Unparseable values become null."""
    staging = feed.staging(table)
    staging.overwrite(parse_times(staging.read(), columns, style))


def write_contract(
    source: Database, table: str, folder: str, required: Collection[str] = ()
) -> str:
    """Write a starter contract inferred from the table's schema to ``{table}_schema.json``, and return its path."""
    path = child_path(folder, f"{table}_schema.json")
    contract = Contract.of(source.table(table).schema, required)
    with new_file(path) as stream:
        stream.write(contract.to_json().encode())
    return path


def read_contract(path: str) -> Contract:
    """Read a contract from a JSON file."""
    return Contract.from_json(read_text(path))


def validate(feed: Feed, table: str, contract: Contract) -> None:
    """Validate the staging table against the contract, failing on a violation to prevent promotion."""
    contract.require(feed.staging(table).read())


def require_values(
    feed: Feed, table: str, columns: Sequence[str], *, by: Sequence[str] = ()
) -> None:
    """Fail if staged columns contain nulls, using ``by`` to identify the source loads or files. Needs no contract."""
    require_no_nulls(feed.staging(table).read(), columns, by)


def stage_counting_nulls(
    rows: DataFrame,
    staging: Table,
    columns: Sequence[str],
    write_id: WriteId | None = None,
) -> dict[str, int]:
    """Overwrite a staging table and return the null count of each given column, observed during the write."""
    observation = Observation()
    null_count_exprs = [
        count_if(column_named(name).isNull()).alias(f"nulls_{index}")
        for index, name in enumerate(columns)
    ]
    staging.overwrite(
        rows.observe(observation, *null_count_exprs) if null_count_exprs else rows,
        write_id,
    )
    return {
        name: observation.get[f"nulls_{index}"] for index, name in enumerate(columns)
    }


def stage_complete(
    rows: DataFrame,
    feed: Feed,
    table: str,
    required: Sequence[str],
    write_id: WriteId | None = None,
) -> Table:
    """Stage rows. If a required column contains a null, quarantine the entire batch and fail."""
    staging = feed.staging(table)
    if null_counts := {
        name: count
        for name, count in stage_counting_nulls(
            rows, staging, required, write_id
        ).items()
        if count
    }:
        staging.move_to(feed.quarantine(table))
        raise CheckFailed(f"The table breaks its contract: has_nulls in {null_counts}")
    return staging


def stage_validated(
    rows: DataFrame,
    feed: Feed,
    table: str,
    contract: Contract,
    long_text: Collection[str] = (),
) -> Table:
    """Stage and validate in one pass. On a contract violation, fail without leaving the rows in staging."""
    contract.require_schema(rows.schema)
    return stage_complete(
        move_long_text_last(rows, long_text), feed, table, contract.required
    )
