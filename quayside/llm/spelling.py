"""Byte-level Kneser-Ney models of word spelling in ordinary and marked text.

A word's probability is the product of the probabilities of its bytes and its end marker, each given the previous six
bytes. This captures rare or unseen variants of an insult, wherever the informative substring appears in the word. The
marked class has its own counts as in ``kneser_ney``, and both classes back off to their pooled continuation counts:

    P(byte | context, marked)   = own n-grams / context + backoff * P(byte | context, ordinary)
    P(byte | context, ordinary) = discounted ordinary n-grams / context + backoff * shared continuations / all

The models differ only in contexts where the marked class has its own counts, so only those are stored, as log ratios.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    shiftright,
    struct,
)

from quayside.llm.arrays import list_sums, parent_indices
from quayside.llm.documents import checkpoint_and_clean_shuffle, stored
from quayside.llm.kneser_ney import DISCOUNT, Counts, count_columns
from quayside.llm.texts import Texts, iter_text_batches
from quayside.operators.joins import dimension_join

ORDER = 7
# The remaining probability mass always goes to backoff, so an unseen suffix cannot outweigh a known stem.
OWN_WEIGHT = 0.25

_NUM_BYTE_VALUES = 256
_WORD_BOUNDARY = ord(" ")
_CHUNK_BYTES = 1 << 18


def _encode_ngrams(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams packed into integers, with the predicted byte least significant, and per-word offsets."""
    offsets = words.offsets + np.arange(len(words) + 1)
    symbols = np.insert(words.data, words.offsets[1:], _WORD_BOUNDARY).astype(np.int64)
    position = np.arange(len(symbols)) - offsets[parent_indices(offsets)]
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams |= (
            np.where(position >= lag, np.roll(symbols, lag), _WORD_BOUNDARY) << 8 * lag
        )
    return ngrams, offsets


def spelling_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lookup keys for each word's n-grams and their contexts (bitwise inverted), and per-word offsets."""
    ngrams, offsets = _encode_ngrams(Texts.of(words))
    return np.column_stack([ngrams, ~(ngrams >> 8)]).ravel(), 2 * offsets


def spelling_log_likelihood_ratio(
    words: pa.Array, model: pa.Table, variant: str
) -> np.ndarray:
    """Return the log-likelihood ratio of each word's spelling in marked versus ordinary text."""
    keys, offsets = spelling_keys(words)
    entry_idx = pc.index_in(pa.array(keys), model["key"]).fill_null(-1).to_numpy()
    return list_sums(
        np.append(model[variant].to_numpy(), 0)[entry_idx], offsets, np.float64
    )


def estimate_spelling_model(
    words: DataFrame, variants: Sequence[str], max_uses: int
) -> DataFrame:
    """Fit the model for ``spelling_log_likelihood_ratio`` from words (``key``) with ``uses`` and ``count_columns``.

    Each word's counts are scaled to at most ``max_uses`` so that a few frequent words do not dominate the model.
    """
    names = ["uses", *count_columns(variants)]
    words = words.withColumns(
        {name: col(name) * least(max_uses / col("uses"), lit(1)) for name in names}
    )

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["key"], _CHUNK_BYTES):
                ngrams, offsets = _encode_ngrams(texts)
                yield batch[rows].select(names).take(
                    parent_indices(offsets)
                ).append_column("key", pa.array(ngrams))

    exploded = words.mapInArrow(
        explode_ngrams, f"{' double, '.join(names)} double, key bigint"
    )
    ngrams = stored(
        exploded.groupBy("key").agg(*[F.sum(name).alias(name) for name in names])
    )
    models = Counts.of(ngrams, variants)
    predicted_byte = (col("key") % _NUM_BYTE_VALUES).cast("int")
    continuations = np.ones((len(models), _NUM_BYTE_VALUES))
    type_count_exprs = [
        count_if(model.ordinary > 0) + count_if(model.marked > 0) for model in models
    ]
    for byte_value, *type_counts in (
        ngrams.groupBy(predicted_byte).agg(*type_count_exprs).collect()
    ):
        continuations[:, byte_value] += type_counts

    def apply_discount(counts: Counts) -> Column:
        return greatest(counts.ordinary - DISCOUNT, lit(0))

    def compute_weights(counts: Counts) -> Column:
        per_own, per_ordinary = (
            1 / greatest(F.sum(count), lit(1))
            for count in (counts.marked, counts.ordinary)
        )
        return struct(
            (OWN_WEIGHT * per_own).alias("per_own"),
            (1 - OWN_WEIGHT * per_own * F.sum(counts.own)).alias("own_freed"),
            per_ordinary.alias("per_ordinary"),
            (1 - per_ordinary * F.sum(apply_discount(counts))).alias("ordinary_freed"),
        ).alias(counts.name)

    def get_backoff_weight(counts: Counts) -> Column:
        return col(counts.name)["own_freed"]

    def compute_ratio_to_backoff(counts: Counts, lower_order: np.ndarray) -> Column:
        shared_prob = expr(
            f"array({', '.join(f'{prob}D' for prob in lower_order / lower_order.sum())})"
        )[predicted_byte]
        weights = col(counts.name)
        ordinary_prob = (
            apply_discount(counts) * weights["per_ordinary"]
            + weights["ordinary_freed"] * shared_prob
        )
        return 1 + counts.own * weights["per_own"] / ordinary_prob / get_backoff_weight(
            counts
        )

    def build_entries(
        df: DataFrame, key: Column, ratios: Iterator[Column]
    ) -> DataFrame:
        log_ratios = [
            log(ratio).cast("float").alias(name)
            for name, ratio in zip(variants, ratios)
        ]
        return df.select(key.alias("key"), "uses", *log_ratios)

    with_context = ngrams.withColumn("context", shiftright("key", 8))
    own_ngrams = checkpoint_and_clean_shuffle(
        with_context.where(sum(model.own for model in models) > 0)
    )
    context_ngrams = dimension_join(
        with_context, own_ngrams.select("context"), ["context"], "semi"
    )
    contexts = checkpoint_and_clean_shuffle(
        context_ngrams.groupBy("context").agg(
            F.sum("uses").alias("uses"), *map(compute_weights, models)
        )
    )
    with_weights = own_ngrams.join(contexts.drop("uses"), "context")
    ngram_entries = build_entries(
        with_weights, col("key"), map(compute_ratio_to_backoff, models, continuations)
    )
    return checkpoint_and_clean_shuffle(
        build_entries(
            contexts, bitwise_not("context"), map(get_backoff_weight, models)
        ).union(ngram_entries)
    )
