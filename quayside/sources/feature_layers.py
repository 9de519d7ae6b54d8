"""Flatten features from paginated map layers into rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, struct
from pyspark.sql.types import StructField

from quayside.functions.geometry import to_wkt
from quayside.functions.json_values import as_whole
from quayside.operators.columns import move_long_text_last
from quayside.operators.convert import cast_numeric_columns
from quayside.operators.joins import dimension_join
from quayside.operators.records import map_layer_rule, records_to_table
from quayside.session import checkpoint_rows
from quayside.sources.geojson import explode_feature_collections

LAYER_REQUEST_KEY = ["layer", "pull_no", "page_offset"]


@dataclass(frozen=True)
class LayerColumns:
    """Explicit property types, which stop the inferred types of sparse properties from drifting between loads.

    ``ids`` are 64-bit and ``integers`` 32-bit integers; ``dates`` hold epoch milliseconds regardless of their name.
    If ``others_as_columns`` is False, all other properties go in the 'other_fields' map column and pages are parsed once.
    """

    ids: Sequence[str] = ("OBJECTID",)
    integers: Sequence[str] = ()
    floats: Sequence[str] = ()
    dates: Sequence[str] = ()
    texts: Sequence[str] = ()
    wkt_decimals: int = 6
    others_as_columns: bool = True

    def with_date(self, name: str | None) -> "LayerColumns":
        """Return a copy with ``name`` added to ``dates``, or this instance if no name is given."""
        return replace(self, dates=(*self.dates, name)) if name else self


def build_feature_table(
    features: DataFrame,
    columns: LayerColumns = LayerColumns(),
    rule: Column | None = None,
    stored: Iterable[StructField] = (),
) -> DataFrame:
    """Expand ``fields`` into a typed column per property and convert ``geometry`` to long-text ``geometry_wkt``.

    Properties keep their existing column names from ``stored``, the schema of the master table.
    """
    declared_types = {
        **dict.fromkeys(columns.ids, "whole"),
        **dict.fromkeys([*columns.texts, *columns.integers, *columns.floats], "text"),
        **dict.fromkeys(columns.dates, "epoch"),
    }
    wkt_df = features.withColumn(
        "geometry_wkt", to_wkt(col("geometry"), columns.wkt_decimals)
    ).drop("geometry")
    rule = map_layer_rule() if rule is None else rule
    flattened_df = records_to_table(
        wkt_df, rule, declared_types, columns.others_as_columns, stored
    )
    return move_long_text_last(
        cast_numeric_columns(flattened_df, columns.integers, columns.floats),
        ["geometry_wkt"],
    )


def find_deleted_features(pages: DataFrame, id_property: str = "OBJECTID") -> DataFrame:
    """Return the IDs missing from each layer's latest full pull, with the ``last_seen`` pull that contained them.

    Upserts never delete, so these remain in the master tables. ``is_certain`` is false if the latest pull is missing a
    page that could contain them.
    """
    pulls = pages.groupBy("layer", "pull_no").agg(
        bool_and(isnotnull("response_id")).alias("is_certain")
    )
    latest_pulls = pulls.groupBy("layer").agg(
        F.max(struct("pull_no", "is_certain")).alias("last_pull")
    )
    features = explode_feature_collections(pages, col("body"), ["layer", "pull_no"])
    feature_ids = features.select(
        "layer", "pull_no", as_whole(col("fields")[id_property]).alias("feature_id")
    ).dropna()
    last_seen_df = feature_ids.groupBy("layer", "feature_id").agg(
        F.max("pull_no").alias("last_seen")
    )
    deleted_df = dimension_join(
        last_seen_df, checkpoint_rows(latest_pulls), ["layer"], "inner"
    ).where("last_seen < last_pull.pull_no")
    return deleted_df.select("layer", "feature_id", "last_seen", "last_pull.is_certain")
