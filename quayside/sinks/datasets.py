"""Write many small tables with different schemas in a single Spark job."""

from collections.abc import Iterator
from itertools import chain, repeat, zip_longest

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.files import child_path, new_file, resolve_shared_folder
from quayside.functions.names import clean_name, deduplicate_names
from quayside.session import checkpoint_rows

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}


def _build_arrow_table(part: dict, values: pa.ListScalar) -> pa.Table:
    """Build a typed Arrow table for one part, filling any missing trailing columns with nulls."""
    names = deduplicate_names(
        clean_name(name or "") for name, _ in zip_longest(part["header"], part["types"])
    )
    arrays = chain(
        (column.values for column in values), repeat(pa.nulls(part["row_count"]))
    )
    return pa.table(
        [
            array.cast(_ARROW_TYPES[dtype])
            for array, dtype in zip(arrays, part["types"])
        ],
        names=names,
    )


def write_dataset_parts(parts: DataFrame, folder: str) -> DataFrame:
    """Write each row as file ``part_no`` of the Parquet dataset ``table_name``.

    Spark's writer supports one schema per write, so it would need a job per table. Each input row holds its table's
    ``header`` and ``types``, and the part's ``row_count`` and ``values``. Returns the input rows without ``values``,
    adding the cleaned ``column_names``, their ``null_counts`` and the dataset's ``location``.
    """
    folder = resolve_shared_folder(parts.sparkSession, folder)
    metadata_schema = StructType.fromDDL(
        "column_names array<string>, null_counts array<bigint>, location string"
    )
    schema = StructType([*parts.drop("values").schema, *metadata_schema])
    arrow_schema = to_arrow_schema(schema)

    def write_part(part: dict, values: pa.ListScalar) -> dict:
        table = _build_arrow_table(part, values)
        location = child_path(folder, part["table_name"])
        with new_file(f"{location}/part-{part['part_no']:09d}.parquet") as stream:
            pq.write_table(table, stream)
        null_counts = [column.null_count for column in table.columns]
        return part | {
            "column_names": table.column_names,
            "null_counts": null_counts,
            "location": location,
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(
                write_part, batch.drop_columns("values").to_pylist(), batch["values"]
            )
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return checkpoint_rows(parts.mapInArrow(write_partition, schema))
