"""High-watermark filtering for incremental loads, and detection of the rows it misses."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.dates import utc_clock_time
from quayside.functions.names import column_named, underscored
from quayside.operators.joins import all_keys_not_null, dimension_join
from quayside.operators.versions import get_latest_versions
from quayside.session import checkpoint_rows

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "<>": operator.ne,
}


@dataclass(frozen=True)
class Mark:
    """A watermark or boundary value, stored as a string with its Spark type.

    Native Python types would shift timestamps to the local time zone. Timezone-aware timestamps are stored in UTC.
    """

    text: str
    data_type: DataType

    @staticmethod
    def text_of(value: Column, data_type: DataType) -> Column:
        """Serialize a value of the given type to its ``text`` representation."""
        return (utc_clock_time(value) if data_type == TimestampType() else value).cast(
            "string"
        )

    @classmethod
    def from_aggregate(cls, df: DataFrame, aggregate: Column) -> "Mark | None":
        """Create a ``Mark`` from an aggregate over ``df``, or return None if the result is null."""
        data_type = df.agg(aggregate).schema[0].dataType
        ((text,),) = df.agg(cls.text_of(aggregate, data_type)).collect()
        return None if text is None else cls(text, data_type)

    @classmethod
    def from_value(cls, value: object) -> "Mark":
        """Create a ``Mark`` from a Python number, date, datetime or string."""
        if isinstance(value, datetime) and value.tzinfo:
            return cls(str(value.astimezone(UTC).replace(tzinfo=None)), TimestampType())
        types = {
            int: LongType(),
            float: DoubleType(),
            date: DateType(),
            datetime: TimestampNTZType(),
        }
        return cls(str(value), types.get(type(value), StringType()))

    @property
    def zoned_text(self) -> str:
        """The string value, with a 'Z' suffix for timezone-aware timestamps."""
        return self.text + "Z" if self.data_type == TimestampType() else self.text

    @property
    def spark_sql(self) -> str:
        """The value as a typed Spark SQL literal."""
        escaped = self.zoned_text.replace("\\", "\\\\").replace("'", "\\'")
        return f"CAST('{escaped}' AS {self.data_type.simpleString()})"


@dataclass(frozen=True)
class IncrementalFilter:
    """Selects source rows that satisfy ``source.column <comparison> aggregate(master.column)``."""

    column: str
    aggregate: str = "max"
    comparison: str = ">"

    def __post_init__(self):
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"Comparison {self.comparison!r} is not one of {list(COMPARISONS)}"
            )

    def mark(self, master: DataFrame) -> Mark | None:
        """Return the master table's watermark, or None if the table is empty or the column is all null."""
        # Loads that use a legacy encoding replace spaces in the column name with underscores.
        master_col = (
            self.column if self.column in master.columns else underscored(self.column)
        )
        return Mark.from_aggregate(
            master, call_function(self.aggregate, column_named(master_col))
        )

    def rows_past(self, source: DataFrame, watermark: Mark | None) -> DataFrame:
        """Return the rows past the watermark, or all rows if it is None.

        The watermark is a literal, so the predicate can be pushed down to the source.
        """
        if watermark is None:
            return source
        return source.where(
            COMPARISONS[self.comparison](
                column_named(self.column), expr(watermark.spark_sql)
            )
        )


def _get_watermarks_by_load(
    history: DataFrame, load_col: str, updated_col: str
) -> DataFrame:
    """Return one row per load with ``mark``, the watermark set by earlier loads.

    ``full_runs`` lists the loads from this one onward that have no watermark.
    """
    load_maxima = history.groupBy(load_col).agg(F.max(updated_col).alias("newest"))
    # Unpartitioned windows are safe here: there is one row per scheduled load, regardless of history size.
    window = Window.orderBy(load_col)
    watermarks = load_maxima.withColumn(
        "mark", F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    full_runs = collect_list(when(col("mark").isNull(), col(load_col))).over(
        Window.orderBy(desc(load_col))
    )
    return checkpoint_rows(
        watermarks.select(load_col, "mark", full_runs.alias("full_runs"))
    )


def find_late_arriving_rows(
    history: DataFrame, load_col: str, updated_col: str
) -> DataFrame:
    """Return late-arriving rows missed by the watermark filter, with ``mark``, ``reason`` and ``days_late``."""
    watermarks = (
        _get_watermarks_by_load(history, load_col, updated_col)
        .where("mark IS NOT NULL")
        .drop("full_runs")
    )
    updated_at = col(updated_col)
    watermark = col("mark")
    missed = dimension_join(history, watermarks, [load_col], "inner").where(
        updated_at.isNull() | (updated_at <= watermark)
    )
    reason = (
        when(updated_at.isNull(), "undated")
        .when(updated_at == watermark, "tie")
        .otherwise("late")
    )
    return missed.withColumns(
        {
            "reason": reason,
            "days_late": datediff(watermark.cast("date"), updated_at.cast("date")),
        }
    )


def find_unsynced_rows(
    source: DataFrame, master: DataFrame, keys: Sequence[str], updated_col: str
) -> DataFrame:
    """Return the latest source rows for each key that is missing or stale in the master table.

    A null timestamp counts as older than any other. Rows with a null key are excluded because they cannot be matched
    against the master. Only keys and timestamps are shuffled to find the unsynced keys.
    """
    source_versions = source.select(
        *keys, col(updated_col).alias("_offered"), lit(False).alias("_is_stored")
    )
    master_versions = master.select(
        *keys, col(updated_col).alias("_stored"), lit(True).alias("_is_stored")
    )
    combined = source_versions.unionByName(
        master_versions, allowMissingColumns=True
    ).where(all_keys_not_null(keys))
    latest = combined.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in ("_offered", "_stored", "_is_stored")]
    )
    unsynced_keys = latest.where(
        "NOT _is_stored OR coalesce(_offered > _stored, _offered IS NOT NULL)"
    )
    joined = dimension_join(
        source, checkpoint_rows(unsynced_keys.select(*keys, "_offered")), keys, "inner"
    )
    return joined.where(col(updated_col).eqNullSafe(col("_offered"))).drop("_offered")


def replay_loads(
    history: DataFrame, keys: Sequence[str], load_col: str, updated_col: str
) -> DataFrame:
    """Rebuild the master table as if each load were incrementally upserted, with the ``run_no`` that added each row.

    The runs do not need to be executed in sequence. An upsert only replaces rows with later ones, so each run's
    watermark is the maximum timestamp of all earlier loads. That determines which runs stage a row, and each key keeps
    the rows from its last run.
    """
    joined = dimension_join(
        history,
        _get_watermarks_by_load(history, load_col, updated_col),
        [load_col],
        "inner",
    )
    runs = when(col(updated_col) > col("mark"), array(load_col)).otherwise(
        col("full_runs")
    )
    staged = joined.select(*history.columns, explode(runs).alias("run_no"))
    return get_latest_versions(staged, keys, col("run_no"))
