"""Convert raw values from a settings file into task arguments, based on the task's type hints."""

import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import is_dataclass
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.operators.boundaries import counties
from quayside.operators.contracts import Contract
from quayside.operators.geocode import Provider, RecordedProvider, RegisterProvider
from quayside.plans.validation import read_contract
from quayside.sources.catalog import CatalogService, broken_listings, list_collections
from quayside.sources.databases import (
    Database,
    Destination,
    JdbcDatabase,
    ParquetFolder,
    WarehouseZone,
)
from quayside.sources.file_streams import create_file_stream_reader
from quayside.sources.geocoders import ServiceProvider
from quayside.sources.geojson import read_boundaries
from quayside.sources.growing_tables import (
    GrowingParquet,
    GrowingSqlTable,
    GrowingTable,
)
from quayside.sources.http import Connection, HttpConnection
from quayside.sources.landing import scan_folder
from quayside.sources.paged import PagedService
from quayside.sources.portals import LivePortal, QueryPortal, RecordedPortal
from quayside.warehouse import Table, Warehouse

# Implementations of each interface, keyed by the setting that selects them.
_IMPLEMENTATIONS = {
    Database: {"url": JdbcDatabase, "folder": ParquetFolder, "zone": WarehouseZone},
    Destination: {"url": JdbcDatabase, "folder": ParquetFolder, "zone": WarehouseZone},
    GrowingTable: {"path": GrowingParquet, "module": GrowingSqlTable},
    Provider: {
        "endpoint": ServiceProvider,
        "address_points": RegisterProvider,
        "replies": RecordedProvider,
    },
    QueryPortal: {"query_url": LivePortal, "responses": RecordedPortal},
    Connection: {"headers": HttpConnection, "timeout_seconds": HttpConnection},
}
# Settings that can be defined once at the top level of the file and shared by all steps.
_SHARED_SETTINGS = ("warehouse", "feed", "source")


def _select_implementation(
    implementations: Mapping[str, Callable], config: Mapping
) -> tuple[str, Callable]:
    for setting, implementation in implementations.items():
        if setting in config:
            return setting, implementation
    raise ValueError(
        f"Expected one of the settings {list(implementations)}, but found {list(config)}"
    )


def _get_parameter_hints(target: Callable) -> dict[str, object]:
    hints = get_type_hints(target.__init__ if isinstance(target, type) else target)
    return {name: hint for name, hint in hints.items() if name != "return"}


def _resolve_concrete_type(hint: object, value: object) -> object:
    """Return the type to build for a value, unwrapping optionals and resolving interfaces to implementations."""
    if (
        isinstance(hint, UnionType)
        and len(member_types := set(get_args(hint)) - {NoneType}) == 1
    ):
        (hint,) = member_types
    return (
        _select_implementation(_IMPLEMENTATIONS[hint], value)[1]
        if hint in _IMPLEMENTATIONS
        else hint
    )


def _has_nested_settings(hint: object) -> bool:
    return hint is Warehouse or (is_dataclass(hint) and hint is not Contract)


def check_settings(target: Callable, config: Mapping, settings: Mapping) -> None:
    """Recursively validate the settings for a function or class, failing on unknown or missing ones. Reads no data."""
    hints = _get_parameter_hints(target)
    values = {name: settings[name] for name in _SHARED_SETTINGS if name in settings} | {
        "spark": None,
        **config,
    }
    if unknown := set(config) - set(hints):
        raise ValueError(f"{target.__name__} has no settings {sorted(unknown)}")
    required = {
        name
        for name, param in inspect.signature(target).parameters.items()
        if param.default is param.empty
    }
    if missing := required - set(values):
        raise ValueError(f"{target.__name__} needs the settings {sorted(missing)}")
    for name in hints.keys() & values.keys():
        hint = _resolve_concrete_type(hints[name], values[name])
        if get_origin(hint) in (Sequence, Collection) and isinstance(values[name], str):
            raise ValueError(
                f"The setting {name!r} of {target.__name__} must be a list"
            )
        if _has_nested_settings(hint):
            check_settings(hint, values[name], settings)


class ArgumentBuilder:
    """Builds task arguments from a settings file for a given Spark session."""

    def __init__(self, spark: SparkSession, settings: Mapping):
        self._spark = spark
        self._shared = {
            name: settings[name] for name in _SHARED_SETTINGS if name in settings
        } | {"spark": spark}

    def for_call(self, target: Callable, config: Mapping) -> dict:
        """Validate ``config`` and build the keyword arguments for a function or class."""
        check_settings(target, config, self._shared)
        values = {**self._shared, **config}
        return {
            name: self._build(hint, values[name])
            for name, hint in _get_parameter_hints(target).items()
            if name in values
        }

    def _build(self, hint: object, value: object) -> object:
        hint = _resolve_concrete_type(hint, value)
        converters = {
            Column: expr,
            Contract: read_contract,
            DataFrame: self._frame,
            Table: self._table,
        }
        if hint in converters:
            return converters[hint](value)
        if _has_nested_settings(hint):
            return hint(**self.for_call(hint, value))
        if get_origin(hint) is Mapping:
            return {
                name: self._build(get_args(hint)[1], nested_value)
                for name, nested_value in value.items()
            }
        return value

    def _table(self, name: str) -> Table:
        return self._build(Warehouse, self._shared["warehouse"]).table(*name.split("."))

    def _frame(self, config: Mapping) -> DataFrame:
        spark = self._spark
        readers = {
            "table": lambda name: self._table(name).read(),
            "parquet": spark.read.parquet,
            "sql": spark.sql,
            "landing": lambda path: scan_folder(spark, path),
            "landing_stream": lambda path: scan_folder(spark, path, streaming=True),
            "parquet_stream": lambda path: create_file_stream_reader(spark)
            .schema(config["schema"])
            .parquet(path),
            "boundaries": lambda path: read_boundaries(spark, path),
            "counties": lambda path: counties(
                read_boundaries(spark, path), self._frame(config["area_codes"])
            ),
            "service": lambda service: self._build(PagedService, service).responses(
                spark
            ),
            "catalog": lambda service: self._build(CatalogService, service).crawl(
                self._frame(config["organisations"])
            ),
            "broken_listings": lambda responses: broken_listings(
                self._frame(responses)
            ),
            "collections": lambda responses: list_collections(self._frame(responses)),
        }
        setting, reader = _select_implementation(readers, config)
        return reader(config[setting])
