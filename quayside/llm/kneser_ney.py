"""Interpolated Kneser-Ney bigram models for ordinary and marked (e.g. toxic) text, with shared backoff counts.

Each level discounts its counts and passes the freed probability mass to the next. Unigrams use continuation counts
(the number of distinct preceding words), so a phrase duplicated a thousand times counts only once. In the formulas,
"own" counts are those specific to the marked class:

    P(word | context, marked)   = own bigrams / context + freed * (own continuations / all + freed * shared)
    P(word | context, ordinary) = shared
    shared                      = discounted shared bigrams / context + freed * shared continuations / all

An n-gram's marked count is discounted by as much as ordinary usage could explain, and the discounted amount is added
to the ordinary count to form the shared count. The ordinary class has no class-specific counts, since any ordinary
text can also appear in a marked document. Rare n-grams, and those that only reflect the mix of languages and topics,
therefore get about the same probability under both models. With a single fixed discount, their random differences
would outweigh the few informative words.

The models are DataFrames that grow with the training corpus. Multiple *variants*, such as cross-validation folds, are
estimated together, with one column per variant.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    shiftright,
    sqrt,
    struct,
    zeroifnull,
)

from quayside.llm.documents import checkpoint_and_clean_shuffle
from quayside.operators.joins import dimension_join

# A bigram's key is ``context << WORD_BITS | word``.
WORD_BITS = 30
DISCOUNT = 0.75
# Marked counts are class-specific only above RATE_FACTOR times the ordinary rate plus DEVIATIONS standard deviations.
RATE_FACTOR = 3
DEVIATIONS = 2
# Down-weight class-specific bigrams: duplicate marked texts inflate bigram counts, but not continuation counts.
OWN_BIGRAM_WEIGHT = 0.1


def count_columns(variants: Sequence[str]) -> list[str]:
    """Return the names of the ordinary and marked count columns for each variant."""
    return [
        f"{variant}_{label}" for variant in variants for label in ("ordinary", "marked")
    ]


def _own(
    ordinary: Column,
    marked: Column,
    total_ordinary: int | None,
    total_marked: int | None,
) -> Column:
    baseline = (ordinary + 1) * (
        RATE_FACTOR * (total_marked or 1) / (total_ordinary or 1)
    )
    return greatest(marked - baseline - DEVIATIONS * sqrt(baseline) - DISCOUNT, lit(0))


def _float_struct(**values: Column) -> Column:
    return struct(*[value.cast("float").alias(name) for name, value in values.items()])


def _sum_struct(**values: Column) -> Column:
    return struct(*[F.sum(value).alias(name) for name, value in values.items()])


class Counts:
    """One variant's n-gram count columns, including the class-specific (``own``) and discounted ``shared`` parts."""

    def __init__(self, name: str, totals: Sequence[int | None]):
        self.name, self.totals, (self.ordinary, self.marked) = (
            name,
            totals,
            map(col, count_columns([name])),
        )
        self.both, self.own = self.ordinary + self.marked, _own(
            self.ordinary, self.marked, *totals
        )
        self.shared = greatest(self.both - self.own - DISCOUNT, lit(0))

    @classmethod
    def of(cls, df: DataFrame, variants: Sequence[str]) -> list["Counts"]:
        """Create one instance per variant, computing all totals in a single scan."""
        totals = df.agg(
            *[array(*map(F.sum, count_columns([name]))) for name in variants]
        ).first()
        return list(map(cls, variants, totals))

    def by_context(self) -> Column:
        """Return an aggregate expression that sums the counts for a context, aliased to the variant name."""
        return _sum_struct(
            marked=self.marked, both=self.both, own=self.own, shared=self.shared
        ).alias(self.name)


class _WordLevelFormulas:
    """Column expressions for one variant, over rows that hold each word's totals as a context and as a second word."""

    def __init__(self, counts: Counts):
        self._counts = counts
        self._name = f"{counts.name}_second"
        self.types = [
            zeroifnull(col(self._name)[f"{label}_types"])
            for label in ("ordinary", "marked")
        ]

    def by_second_word(self) -> Column:
        token_counts = {
            "ordinary": self._counts.ordinary,
            "marked": self._counts.marked,
        }
        type_counts = {
            f"{label}_types": least(count, lit(1))
            for label, count in token_counts.items()
        }
        return _sum_struct(**token_counts, **type_counts).alias(self._name)

    def own_continuations(self, type_totals: Sequence[int]) -> Column:
        # Cap by the token-level excess. A very common word follows nearly every word in both classes, so its
        # continuation counts alone would make it look class-specific.
        token_excess = _own(
            col(self._name)["ordinary"], col(self._name)["marked"], *self._counts.totals
        )
        return least(_own(*self.types, *type_totals), token_excess)

    def weights(
        self, type_totals: Sequence[int], own_total: float, vocab_size: int
    ) -> Column:
        context = col(self._counts.name)
        own = zeroifnull(context["own"])
        shared = zeroifnull(context["shared"])
        own_scale = OWN_BIGRAM_WEIGHT / greatest(context["marked"], lit(1))
        shared_scale = 1 / greatest(context["both"] - own, lit(1))
        continuations = self.own_continuations(type_totals)
        marked_types = type_totals[1] or 1
        return _float_struct(
            per_own=own_scale,
            own_freed=1 - own * own_scale,
            own_word=continuations / marked_types,
            own_word_freed=lit(1 - own_total / marked_types),
            per_shared=shared_scale,
            shared_freed=1 - shared * shared_scale,
            shared_word=(sum(self.types) - continuations + 1)
            / (sum(type_totals) - own_total + vocab_size),
        ).alias(self._counts.name)


def estimate_models(
    counts: DataFrame, vocabulary: DataFrame, variants: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Estimate the models and return the vocabulary and the bigrams (``key``, ``uses``), with a column per variant.

    ``vocabulary`` has one ``id`` per word. ``counts`` is scanned several times and has one row per bigram, with
    ``key``, ``uses`` and the ``count_columns``. Low counts are not pruned.
    """
    models = Counts.of(counts, variants)
    formulas = list(map(_WordLevelFormulas, models))
    context_sums = counts.groupBy(shiftright("key", WORD_BITS).alias("id")).agg(
        *[model.by_context() for model in models]
    )
    second_word_id = (col("key") % (1 << WORD_BITS)).alias("id")
    word_sums = counts.groupBy(second_word_id).agg(
        *[formula.by_second_word() for formula in formulas]
    )
    words = checkpoint_and_clean_shuffle(
        vocabulary.join(context_sums, "id", "left").join(word_sums, "id", "left")
    )

    vocab_size, *type_totals = words.agg(
        F.count("*"), *[array(*map(F.sum, formula.types)) for formula in formulas]
    ).first()
    own_totals = words.agg(
        *[
            F.sum(formula.own_continuations(types))
            for formula, types in zip(formulas, type_totals)
        ]
    ).first()
    weights = [
        formula.weights(types, own, vocab_size)
        for formula, types, own in zip(formulas, type_totals, own_totals)
    ]
    discounted = [
        _float_struct(own=model.own, shared=model.shared).alias(model.name)
        for model in models
    ]
    return words.select(*vocabulary.columns, *weights), counts.select(
        "key", "uses", *discounted
    )


def filter_informative_bigrams(
    words: DataFrame, bigrams: DataFrame, variants: Sequence[str]
) -> DataFrame:
    """Keep the bigrams that affect the likelihood ratio of the two models in at least one variant.

    If neither a bigram nor its second word has a class-specific count, both probabilities are multiples of the shared
    probability and the bigram's count cancels out. This holds for nearly all bigrams, so only the remainder are needed
    to compare the models.
    """

    def is_class_specific(field: str) -> Column:
        return greatest(lit(0), *[col(variant)[field] for variant in variants]) > 0

    specific_words = words.where(is_class_specific("own_word")).select(
        "id", lit(True).alias("ends_in_owned_word")
    )
    joined = dimension_join(
        bigrams.withColumn("id", col("key") % (1 << WORD_BITS)), specific_words, ["id"]
    )
    return checkpoint_and_clean_shuffle(
        joined.where(is_class_specific("own") | col("ends_in_owned_word")).select(
            *bigrams.columns
        )
    )


def _fields(structs: pa.ChunkedArray) -> dict[str, np.ndarray]:
    return {
        field.name: values.to_numpy()
        for field, values in zip(structs.type, structs.flatten())
    }


def bigram_probabilities(
    words: pa.ChunkedArray,
    bigrams: pa.ChunkedArray,
    context_idx: np.ndarray,
    word_idx: np.ndarray,
    bigram_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(word | context) under the ordinary model and under the marked model.

    ``words`` and ``bigrams`` are the columns of a single variant, and the other arguments are indices into them. A
    ``bigram_idx`` of -1 denotes a bigram missing from ``bigrams``.
    """
    weights = _fields(words)
    counts = {
        name: np.append(values, np.float32(0))[bigram_idx]
        for name, values in _fields(bigrams).items()
    }
    shared_prob = counts["shared"] * weights["per_shared"][context_idx]
    shared_prob += (
        weights["shared_freed"][context_idx] * weights["shared_word"][word_idx]
    )
    backoff_prob = (
        weights["own_word"][word_idx]
        + weights["own_word_freed"][word_idx] * shared_prob
    )
    return (
        shared_prob,
        counts["own"] * weights["per_own"][context_idx]
        + weights["own_freed"][context_idx] * backoff_prob,
    )
