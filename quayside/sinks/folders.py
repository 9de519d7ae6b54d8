"""Write a folder of part files without overwriting unrelated data at the target path."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from quayside.errors import TableExists


def save_parts(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    extension: str,
    overwrite: bool = True,
) -> None:
    """Save part files, overwriting the path only if it holds a previous export with the same extension.

    Spark's overwrite mode would delete whatever is at the path, such as a shared folder with the same name as a table.
    """
    try:
        writer.mode("errorifexists").save(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        if not overwrite:
            raise TableExists(f"{path} already exists") from error
        _require_earlier_export(spark, path, extension)
        writer.mode("overwrite").save(path)


def _require_earlier_export(spark: SparkSession, path: str, extension: str) -> None:
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path")
    )
    unrelated_file = files.where(
        ~col("path").rlike(rf"/part-[0-9]+-[^/]+\.{extension}\z")
    ).first()
    if unrelated_file:
        raise TableExists(
            f"{path} is not an earlier export, so it is not replaced: it holds {unrelated_file.path}"
        )
