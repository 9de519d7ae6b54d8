"""Schema contracts: the column names, types and not-null constraints that a table must satisfy to be promoted."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from quayside.errors import CheckFailed
from quayside.functions.names import column_named
from quayside.operators.columns import GEOGRAPHY, get_column_tag

# Maps Spark type names to the SQL Server type names used in contracts.
TYPE_NAMES = {
    "boolean": "bit",
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "float": "real",
    "double": "float",
    "decimal": "decimal",
    "string": "varchar",
    "binary": "varbinary",
    "date": "date",
    "timestamp": "datetime",
    "timestamp_ntz": "datetime",
}


def get_contract_type_name(field: StructField) -> str:
    """Return the column's contract type name, without length or precision."""
    spark_type_name = field.dataType.typeName()
    return (
        GEOGRAPHY
        if get_column_tag(field) == GEOGRAPHY
        else TYPE_NAMES.get(spark_type_name, spark_type_name)
    )


@dataclass(frozen=True)
class Contract:
    """A table's expected type name for each column, and its non-nullable columns."""

    types: dict[str, str]
    required: tuple[str, ...] = ()

    @classmethod
    def of(cls, schema: StructType, required: Collection[str] = ()) -> "Contract":
        """Build a contract from a schema. Required columns that are not in the schema are ignored."""
        types = {field.name: get_contract_type_name(field) for field in schema}
        return cls(types, tuple(name for name in required if name in types))

    @classmethod
    def from_json(cls, text: str) -> "Contract":
        """Parse a JSON array of COLUMN_NAME, DATA_TYPE and optional NAs. Only ``"NAs": false`` forbids nulls."""
        entries = json.loads(text)
        types = {entry["COLUMN_NAME"]: entry["DATA_TYPE"] for entry in entries}
        return cls(
            types,
            tuple(
                entry["COLUMN_NAME"] for entry in entries if entry.get("NAs") is False
            ),
        )

    def to_json(self) -> str:
        """Serialize the contract to the format read by ``from_json``."""
        entries = [
            {
                "COLUMN_NAME": name,
                "DATA_TYPE": data_type,
                **({"NAs": False} if name in self.required else {}),
            }
            for name, data_type in self.types.items()
        ]
        return json.dumps(entries, indent=2, ensure_ascii=False)

    def _compare(
        self, schema: StructType
    ) -> list[tuple[str, str | None, str | None, str | None]]:
        actual_types = Contract.of(schema).types

        def get_mismatch(name: str) -> str | None:
            if name not in actual_types:
                return "missing"
            if name not in self.types:
                return "extra"
            return "retyped" if actual_types[name] != self.types[name] else None

        return [
            (name, self.types.get(name), actual_types.get(name), get_mismatch(name))
            for name in self.types | actual_types
        ]

    def findings(self, df: DataFrame) -> DataFrame:
        """Return one validation result per column in either the contract or the DataFrame.

        ``finding`` is 'missing', 'extra', 'retyped', 'has_nulls' or 'ok'.
        """
        entries = []
        for name, expected_type, actual_type, mismatch in self._compare(df.schema):
            check_nulls = name in self.required and actual_type is not None
            null_count = (
                count_if(column_named(name).isNull()) if check_nulls else lit(None)
            )
            entries.append(
                struct(
                    lit(name),
                    lit(expected_type),
                    lit(actual_type),
                    null_count,
                    lit(mismatch),
                )
            )
        result_schema = "column_name string, expected_type string, actual_type string, null_count bigint, finding string"
        findings_df = df.agg(
            array(*entries).cast(f"array<struct<{result_schema}>>").alias("all")
        ).select(inline("all"))
        return findings_df.withColumn(
            "finding", expr("coalesce(finding, if(null_count > 0, 'has_nulls', 'ok'))")
        )

    def require_schema(self, schema: StructType) -> None:
        """Raise ``CheckFailed`` unless column names and types match the contract, in any order. Reads no data."""
        violations = {
            name: mismatch for name, _, _, mismatch in self._compare(schema) if mismatch
        }
        if violations:
            raise CheckFailed(f"The schema breaks its contract: {violations}")

    def require(self, df: DataFrame) -> None:
        """Raise ``CheckFailed`` if the DataFrame violates the contract, listing every failing column."""
        violations = {
            row.column_name: row.finding
            for row in self.findings(df).collect()
            if row.finding != "ok"
        }
        if violations:
            raise CheckFailed(f"The table breaks its contract: {violations}")

    def failed_columns(self) -> Column:
        """Return the comma-separated names of the required columns that are null in each row, or null if none are."""
        names = [when(column_named(name).isNull(), lit(name)) for name in self.required]
        return nullif(concat_ws(",", *names), lit(""))
