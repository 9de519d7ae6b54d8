"""Load map layers from feature services.

Services filter by date, so an incremental load re-reads from the start of the day of the master table's latest edit.
It should be followed by a promotion that upserts by ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from quayside.functions.dates import utc_clock_time, utc_midnight
from quayside.functions.json_values import as_instant
from quayside.functions.names import column_named
from quayside.operators.drift import resolve_common_types, widened
from quayside.operators.incremental import Mark
from quayside.operators.joins import checkpoint_and_join
from quayside.plans.database_loads import stage
from quayside.plans.portal_loads import reported_pages
from quayside.plans.promotion import MergeKey, PromotionResult, promote_replace
from quayside.sources.feature_layers import (
    LAYER_REQUEST_KEY,
    LayerColumns,
    build_feature_table,
)
from quayside.sources.geojson import explode_feature_collections
from quayside.sources.paged import PagedService
from quayside.warehouse import Feed, Table


def get_layer_watermarks(master_df: DataFrame, update_column: str) -> DataFrame:
    """Return the watermark (``mark``) for each ``layer``: the start of the UTC day of its latest edit."""
    return master_df.groupBy("layer").agg(
        utc_midnight(F.max(column_named(update_column))).alias("mark")
    )


def _fetch_since_watermark(
    service: PagedService, master: Table, update_column: str | None
) -> DataFrame:
    """Fetch responses from a live service, filtered by the watermark if any. ``service.resource`` is the layer name."""
    pull_no = 1
    if master.exists():
        pull_no += master.as_change().number
        if update_column:
            last_edit_date = utc_clock_time(F.max(column_named(update_column))).cast(
                "date"
            )
            watermark = Mark.from_aggregate(
                master.read().where(col("layer") == service.resource), last_edit_date
            )
            service = (
                service.narrowed(f"{update_column} > DATE '{watermark.text}'")
                if watermark
                else service
            )
    return (
        service.responses(master.spark)
        .withColumnRenamed("resource", "layer")
        .withColumn("pull_no", lit(pull_no))
    )


def load_layers(
    responses: DataFrame,
    feed: Feed,
    table: str,
    *,
    columns: LayerColumns = LayerColumns(),
    update_column: str | None = None,
    where: str | None = None,
) -> Table:
    """Stage the features of all layers in the responses, with their properties and WKT geometry.

    Only features that match the SQL filter ``where`` and whose ``update_column`` is after the layer's watermark are
    staged. Layers without a watermark are loaded in full. Failed pages are recorded in the quarantine table.
    """
    master = feed.master(table)
    with reported_pages(
        responses, LAYER_REQUEST_KEY, feed.quarantine(table)
    ) as pages_df:
        if update_column and master.exists():
            watermarked_df = checkpoint_and_join(
                pages_df, get_layer_watermarks(master.read(), update_column), ["layer"]
            )
            features_df = explode_feature_collections(
                watermarked_df, col("body"), ["layer", "pull_no", "mark"]
            )
            updated_at = as_instant(col("fields")[update_column])
            features_df = features_df.where(
                isnull("mark") | (updated_at > col("mark"))
            ).drop("mark")
        else:
            features_df = explode_feature_collections(
                pages_df, col("body"), ["layer", "pull_no"]
            )
        df = build_feature_table(
            features_df.drop("feature_no"),
            columns.with_date(update_column),
            stored=master.schema(),
        )
        return stage(df.where(where) if where else df, feed, table)


def load_live_layer(
    service: PagedService,
    feed: Feed,
    table: str,
    *,
    columns: LayerColumns = LayerColumns(),
    update_column: str | None = None,
) -> Table:
    """Stage a layer from a live service, pushing down both the service's filter and the watermark predicate."""
    responses = _fetch_since_watermark(service, feed.master(table), update_column)
    return load_layers(
        responses, feed, table, columns=columns, update_column=update_column
    )


def sync_layers(
    responses: DataFrame,
    feed: Feed,
    table: str,
    update_column: str,
    *,
    columns: LayerColumns = LayerColumns(),
) -> PromotionResult:
    """Stage features newer than each layer's watermark and upsert them by ID. Source deletes are not propagated.

    New properties add columns to the master table. If a property needs a wider type, the master table is rewritten.
    """
    staging = load_layers(
        responses, feed, table, columns=columns, update_column=update_column
    )
    if (master := feed.master(table)).exists():
        common_types = resolve_common_types(master.read(), staging.read())
        for target in (staging, master):
            if (widened_df := widened(df := target.read(), common_types)) is not df:
                target.overwrite(widened_df)
        master.add_columns(staging.read())
    (result,) = promote_replace(feed, [table], MergeKey(["layer", *columns.ids]))
    return result
