"""Dashboard extracts: named Parquet datasets in the warehouse's extracts zone."""

from collections.abc import Collection, Sequence

from quayside.operators.columns import select_where
from quayside.operators.convert import cast_to_dashboard_types
from quayside.operators.key_sets import filter_new_rows
from quayside.sources.databases import Database
from quayside.warehouse import EXTRACTS, Table, Warehouse


def publish_extract(
    source: Database,
    table: str,
    warehouse: Warehouse,
    name: str,
    *,
    columns: Sequence[str] = ("*",),
    floats: Collection[str] = (),
    fix_dates: bool = True,
    dates_by_name: bool = False,
    mode: str = "overwrite",
) -> Table:
    """Publish selected columns of a table, cast to dashboard types. ``mode`` is 'overwrite', 'append' or 'create'."""
    df = select_where(source.table(table), columns)
    extract = warehouse.table(EXTRACTS, name)
    extract.write(
        cast_to_dashboard_types(
            df, floats, fix_dates=fix_dates, dates_by_name=dates_by_name
        ),
        mode,
    )
    return extract


def extend_extract(
    source: Database,
    table: str,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    *,
    columns: Sequence[str] = ("*",),
    floats: Collection[str] = (),
    convert_types: bool = True,
) -> Table:
    """Append all rows whose key is not yet in the extract, using null-safe equality. Creates the extract if missing."""
    df = select_where(source.table(table), columns)
    extract = warehouse.table(EXTRACTS, name)
    if convert_types:
        df = cast_to_dashboard_types(df, floats)
    extract.append(
        filter_new_rows(df, extract.read(), keys, nulls_match=True)
        if extract.exists()
        else df
    )
    return extract
