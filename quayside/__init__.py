"""Load, check, promote and publish warehouse data with PySpark."""

import sys

from pyspark import cloudpickle

from quayside.errors import CheckFailed, ServiceError, TableExists
from quayside.session import build_session
from quayside.warehouse import Feed, Table, Warehouse

__all__ = [
    "CheckFailed",
    "Feed",
    "ServiceError",
    "Table",
    "TableExists",
    "Warehouse",
    "build_session",
]

# The few helpers that run inside tasks travel with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
