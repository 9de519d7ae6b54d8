"""Landing zone files as rows of ``file_id`` (higher is newer), ``folder``, ``name``, ``created_at`` and ``content``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    unix_millis,
)

from quayside.functions.dates import utc_clock_time
from quayside.operators.joins import salted_join
from quayside.session import checkpoint_rows
from quayside.sources.file_streams import create_file_stream_reader

# Columns of the quarantine record for a file that failed to load.
PROBLEM_COLUMNS = ["file_id", "name", "problem"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_folder(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Scan a landing folder recursively, as a batch or a stream. File contents are read only if they are used."""
    reader = create_file_stream_reader(spark) if streaming else spark.read
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return files_df.select(
        format_string("%013d %s", unix_millis("modificationTime"), "path").alias(
            "file_id"
        ),
        expr("split_part(path, '/', -2) AS folder"),
        expr("split_part(path, '/', -1) AS name"),
        utc_clock_time(col("modificationTime")).alias("created_at"),
        "content",
    )


def has_extension(extension: str, any_case: bool = True) -> Column:
    """Return whether the file name ends with ``.<extension>``."""
    return (lower("name") if any_case else col("name")).endswith(f".{extension}")


def find_unsupported_files(files_df: DataFrame, is_supported: Column) -> DataFrame:
    """Return quarantine records for files with an unsupported extension."""
    return (
        files_df.where(~is_supported)
        .withColumn("problem", lit("unsupported extension"))
        .select(*PROBLEM_COLUMNS)
    )


def file_stem() -> Column:
    """Return the file name without its extension."""
    return regexp_replace("name", r"\.[^.]*\z", "")


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file in the same folder, with the original's ID as ``first_file_id``.

    Contents are compared by SHA-256, so only digests are shuffled. Empty files are not treated as duplicates.
    """
    non_empty_df = files_df.where(length("content") > 0)
    digests_df = checkpoint_rows(
        non_empty_df.select(
            "file_id", "folder", "name", sha2("content", 256).alias("digest")
        )
    )
    originals_df = digests_df.groupBy("folder", "digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    return (
        salted_join(digests_df, originals_df, ["folder", "digest"], "inner")
        .where("file_id != first_file_id")
        .drop("digest")
    )
