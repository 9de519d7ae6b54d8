"""CSV exports with UTF-8 encoding, a header in every file, RFC 4180 quoting and unmodified values."""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.files import escape_glob_paths
from quayside.sinks.deliveries import delivery

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class CsvExport:
    """The ordered output files of a CSV export."""

    paths: Sequence[str]
    schema: StructType
    null_text: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export back as a recipient would. Strings equal to ``null_text`` are read as null."""
        reader = spark.read.schema(self.schema).options(**_CSV_OPTIONS)
        return reader.csv(
            escape_glob_paths(self.paths), nullValue=self.null_text, multiLine=True
        )


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    null_text: str = "NA",
    *,
    overwrite: bool = True,
    named_by: str = ""
) -> CsvExport:
    """Write one file per partition, named '{name}.csv', '{name}-2.csv' and so on, or by the ``named_by`` column's values.

    Replaces any previous delivery of this export, or fails if one exists and ``overwrite`` is false.
    """
    partition_columns = [named_by] if named_by else []
    schema = df.drop(*partition_columns).schema
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(schema.names)
    # With a single column, an unquoted empty value would produce a blank line, which writers and readers skip.
    writer = df.write.options(
        **_CSV_OPTIONS,
        nullValue=null_text,
        quoteAll=null_text == "" and len(schema) == 1
    )
    with delivery(df.sparkSession, folder, name, "csv", overwrite) as files:
        writer.partitionBy(*partition_columns).csv(files.drafts, mode="append")
        return CsvExport(
            files.publish_parts(header.getvalue().encode()), schema, null_text
        )
