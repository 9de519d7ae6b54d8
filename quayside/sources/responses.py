"""HTTP responses as a table with one row per attempt: ``response_id`` (higher is later), ``status`` and ``body``.

Live reads and recordings share this schema, so every loader supports both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from quayside.functions.json_values import is_well_formed
from quayside.operators.joins import checkpoint_and_join
from quayside.session import spread

# Each row holds a whole page, so a key counts as skewed at a much lower row count than usual.
PAGES_PER_TASK = 1_000


def is_usable() -> Column:
    """Return whether a response has status 200 and a well-formed JSON body."""
    return col("status").eqNullSafe(200) & is_well_formed(col("body"))


def get_latest_pages(responses: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return each request's ``attempts`` count and latest usable response. ``body`` is null if none is usable.

    ``response_id`` must be unique within a request. Deduplication uses only the IDs, and only retried or failed
    requests are joined back. As long as there are few of those, response bodies are not shuffled.
    """
    payload_columns = [
        name for name in responses.columns if name not in (*request_keys, "status")
    ]
    # Wrap the request keys in a struct to make the join null-safe.
    keyed = responses.withColumn("_request", struct(*request_keys))
    attempt_stats = keyed.groupBy("_request").agg(
        count("*").alias("_attempts"),
        F.max(when(is_usable(), col("response_id"))).alias("_usable"),
        F.max("response_id").alias("_last"),
    )
    retried_or_failed = attempt_stats.where("_attempts > 1 OR _usable IS NULL")
    joined = checkpoint_and_join(
        spread(keyed), retried_or_failed, ["_request"], rows_per_task=PAGES_PER_TASK
    )
    deduplicated = joined.where("response_id = coalesce(_usable, _last, response_id)")
    is_failed = isnotnull("_last") & isnull("_usable")
    attempts = coalesce("_attempts", lit(1)).alias("attempts")
    return deduplicated.select(
        *request_keys,
        attempts,
        *[when(~is_failed, col(name)).alias(name) for name in payload_columns],
    )


def lost_pages(pages: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return the requests that have no usable response, with their ``attempts`` count."""
    return pages.where("response_id IS NULL").select(*request_keys, "attempts")
