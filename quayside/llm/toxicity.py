"""Toxicity scoring based on the likelihood ratio between a toxic and a non-toxic language model.

Spark counts the words and bigrams of all labelled texts. From these counts, ``kneser_ney`` estimates a word bigram
model per class, and ``spelling`` a character-level model. A text's margin is the difference between the classes in the
sum of both log-likelihoods, normalised by text length. Logistic calibration, fitted on out-of-fold margins, converts
the margin to a probability.

Training counts a term once per text, which limits the influence of a single repetitive text. Scoring counts every
occurrence.

Model size is unbounded. Scoring needs the vocabulary, plus the few bigrams and spellings that do not cancel out in the
margin. The most frequent entries are shipped to the tasks, and ``lookups`` joins the rest to the texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    rint,
    row_number,
    tanh,
    when,
    xxhash64,
)

from quayside.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from quayside.llm.documents import (
    unused_column_name,
    checkpoint_and_clean_shuffle,
    stored,
    valid_utf8_text,
)
from quayside.llm.kneser_ney import (
    WORD_BITS,
    estimate_models,
    bigram_probabilities,
    filter_informative_bigrams,
)
from quayside.llm.lookups import KeyLists, Lookup, known_entries
from quayside.llm.scripts import Words
from quayside.llm.spelling import (
    estimate_spelling_model,
    spelling_log_likelihood_ratio,
    spelling_keys,
)
from quayside.llm.texts import Texts, iter_text_batches
from quayside.session import create_small_dataframe

# Words below this document frequency or above this length are distinguished by the spelling model only.
MIN_WORD_DOC_FREQ = 5
MAX_WORD_LENGTH = 40
COMMON_WORDS = 1 << 19
COMMON_BIGRAMS = 1 << 20

_FOLDS = 4
# Variant ``n`` holds out fold ``n``; the last variant is trained on all folds.
_VARIANTS = (*(f"without_{fold}" for fold in range(_FOLDS)), "whole")
_FULL_VARIANT = _VARIANTS[-1]
# An example's stratum (the ``part`` column) is ``2 * fold + label``.
_NUM_STRATA = 2 * _FOLDS
# Sentinels for out-of-vocabulary words and text boundaries. No real word is a space or empty, so they cannot collide.
_UNKNOWN, _EDGE = " ", ""
_CELLS_PER_BATCH = 1 << 21
_ALWAYS_COMMON = 1 << 62
_NUMBERING_BUCKETS = 1024
# Smoothing added to every text's length, so that one unusual word cannot make a very short text score as toxic.
_PRIOR_LENGTH = 20
_MARGIN_STEP = 0.001
_SLOPE_PENALTY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``fit_toxicity``. Its rare entries are DataFrames bound to the session that fitted it."""

    words: Lookup
    bigrams: Lookup
    spellings: Lookup
    intercept: float
    slope: float


class _Parsed(NamedTuple):
    """Each text's words, and its bigrams (including boundary tokens) as vocabulary indices and as lookup keys."""

    context: np.ndarray
    word: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: Texts, vocabulary: pa.Table) -> "_Parsed":
        words = Words.of(texts)
        lookup_keys = pa.concat_arrays(
            [words.distinct, pa.array([_UNKNOWN, _EDGE], words.distinct.type)]
        )
        vocab_indices = (
            pc.index_in(lookup_keys, vocabulary["key"].cast(lookup_keys.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_indices, (unknown_index, boundary_index) = (
            vocab_indices[:-2],
            vocab_indices[-2:],
        )
        token_indices = np.where(word_indices < 0, unknown_index, word_indices)[
            words.number
        ]
        offsets = words.spans.offsets
        context = np.insert(token_indices, offsets[:-1], boundary_index)
        word = np.insert(token_indices, offsets[1:], boundary_index)
        ids = vocabulary["id"].to_numpy()
        keys = ids[context] << WORD_BITS | ids[word]
        return cls(context, word, keys, offsets + np.arange(len(offsets)), words)


def _extract_word_keys(texts: Texts) -> list[KeyLists]:
    words = Words.of(texts)
    return [(words.distinct, words.number, words.spans.offsets)]


def _extract_bigram_keys(
    common_words: pa.Table, texts: Texts, rare_words: pa.ListArray
) -> list[KeyLists]:
    parsed = _Parsed.of(texts, known_entries(common_words, rare_words))
    return [(pa.array(parsed.keys), np.arange(len(parsed.keys)), parsed.offsets)]


def _extract_spelling_keys(texts: Texts) -> list[KeyLists]:
    words = Words.of(texts)
    keys, offsets = spelling_keys(words.distinct)
    sizes = np.diff(offsets)[words.number]
    return [
        (
            pa.array(keys),
            concat_ranges(offsets[words.number], sizes),
            sizes_to_offsets(sizes)[words.spans.offsets],
        )
    ]


def _select_variant(variant: str, lookups: Iterable[Lookup]) -> list[Lookup]:
    return [lookup.drop(*set(_VARIANTS) - {variant}) for lookup in lookups]


def _margins(
    texts: Texts, variant: str, words: pa.Table, bigrams: pa.Table, spellings: pa.Table
) -> np.ndarray:
    """Return each text's toxic to non-toxic log-likelihood ratio per bigram, clipped to [-1, 1]."""
    parsed = _Parsed.of(texts, words)
    bigram_indices = (
        pc.index_in(pa.array(parsed.keys), bigrams["key"]).fill_null(-1).to_numpy()
    )
    p_non_toxic, p_toxic = bigram_probabilities(
        words[variant], bigrams[variant], parsed.context, parsed.word, bigram_indices
    )
    log_ratios = list_sums(np.log(p_toxic / p_non_toxic), parsed.offsets, np.float64)
    spelling_log_ratios = spelling_log_likelihood_ratio(
        parsed.words.distinct, spellings, variant
    )
    log_ratios += list_sums(
        spelling_log_ratios[parsed.words.number], parsed.words.spans.offsets, np.float64
    )
    return np.clip(log_ratios / (np.diff(parsed.offsets) + _PRIOR_LENGTH), -1, 1)


def _with_margin(
    docs: DataFrame,
    output_column: str,
    variant: str,
    words: Lookup,
    bigrams: Lookup,
    spellings: Lookup,
) -> DataFrame:
    common_entries = words.common, bigrams.common, spellings.common

    def compute_margins(values: pa.Array, *rare_entries: pa.Array) -> pa.Array:
        margins = [
            _margins(
                texts,
                variant,
                *map(
                    known_entries,
                    common_entries,
                    (entries[rows] for entries in rare_entries),
                ),
            )
            for rows, texts in iter_text_batches(values)
        ]
        return pa.array(np.concatenate(margins))

    rare_columns = [
        unused_column_name(docs, f"rare_{kind}")
        for kind in ("words", "bigrams", "spellings")
    ]
    docs = words.fetch(docs, rare_columns[0], _extract_word_keys)
    docs = bigrams.fetch(
        docs,
        rare_columns[1],
        partial(_extract_bigram_keys, words.common),
        rare_columns[0],
    )
    docs = spellings.fetch(docs, rare_columns[2], _extract_spelling_keys)
    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when a filter uses its result.
    margin_udf = arrow_udf(compute_margins, "double").asNondeterministic()
    return docs.withColumn(
        output_column, margin_udf(valid_utf8_text(), *rare_columns)
    ).drop(*rare_columns)


def _cells(items: np.ndarray, offsets: np.ndarray, strata: pa.Array) -> np.ndarray:
    """Return ``item * _NUM_STRATA + stratum`` for each distinct (item, text) pair."""
    pairs = np.sort(items.astype(np.int64) * len(strata) + parent_indices(offsets))
    item, text_index = np.divmod(pairs[runs(pairs)[0]], len(strata))
    return item * _NUM_STRATA + strata.to_numpy()[text_index]


def _counts(stratum: Column) -> list[Column]:
    """Build aggregates that sum ``texts`` overall (``uses``) and per variant and class."""
    by_stratum = [
        F.sum(when(stratum == index, col("texts")).otherwise(0))
        for index in range(_NUM_STRATA)
    ]
    return [sum(by_stratum).alias("uses")] + [
        sum(
            by_stratum[2 * fold + label] for fold in range(_FOLDS) if fold != held_out
        ).alias(f"{variant}_{class_name}")
        for held_out, variant in enumerate(_VARIANTS)
        for label, class_name in enumerate(("ordinary", "marked"))
    ]


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each word (``key``) per variant and class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                words = Words.of(texts)
                cells, counts = np.unique_counts(
                    _cells(words.number, words.spans.offsets, batch["part"][rows])
                )
                key = words.distinct.take(cells // _NUM_STRATA).cast(pa.string())
                yield pa.record_batch(
                    {"key": key, "part": cells % _NUM_STRATA, "texts": counts}
                )

    partial_counts = examples.mapInArrow(
        count_partition, "key string, part bigint, texts bigint"
    )
    return stored(partial_counts.groupBy("key").agg(*_counts(col("part"))))


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Return ``key``, ``uses`` and a unique ``id`` for each word, including the unknown and boundary tokens."""
    special_tokens = [(_UNKNOWN, _ALWAYS_COMMON), (_EDGE, _ALWAYS_COMMON)]
    keys = words.select("key", "uses").union(
        create_small_dataframe(
            words.sparkSession, special_tokens, "key string, uses bigint"
        )
    )
    bucket = pmod(xxhash64("key"), lit(_NUMBERING_BUCKETS))
    word_id = (
        row_number().over(Window.partitionBy(bucket).orderBy("key")).cast("bigint")
        * _NUMBERING_BUCKETS
        + bucket
    )
    checked_id = when(col("id") < 1 << WORD_BITS, col("id")).otherwise(
        raise_error("Too many distinct words")
    )
    return checkpoint_and_clean_shuffle(
        keys.withColumn("id", word_id).withColumn("id", checked_id)
    )


def _count_bigrams(examples: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Compute each bigram's document frequency per variant and class, in the schema ``estimate_models`` expects."""
    common_words = vocabulary.common

    def iter_cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = [np.empty(0, np.int64)]
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                parsed = _Parsed.of(
                    texts, known_entries(common_words, batch["rare_words"][rows])
                )
                encoded = pa.array(parsed.keys).dictionary_encode()
                cells = _cells(
                    encoded.indices.to_numpy(), parsed.offsets, batch["part"][rows]
                )
                buffer.append(
                    encoded.dictionary.to_numpy()[cells // _NUM_STRATA] * _NUM_STRATA
                    + cells % _NUM_STRATA
                )
                if sum(map(len, buffer)) >= _CELLS_PER_BATCH:
                    yield np.concatenate(buffer)
                    del buffer[1:]
        yield np.concatenate(buffer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in iter_cell_batches(batches):
            yield pa.record_batch(list(np.unique_counts(cells)), ["cell", "texts"])

    key = expr(f"cell div {_NUM_STRATA}")
    partial_counts = vocabulary.fetch(
        examples, "rare_words", _extract_word_keys
    ).mapInArrow(count_partition, "cell bigint, texts bigint")
    # Counts are already pre-aggregated per task, and most bigrams are too rare for map-side aggregation to help again.
    return stored(
        partial_counts.repartition(key)
        .groupBy(key.alias("key"))
        .agg(*_counts(col("cell") % _NUM_STRATA))
    )


def _calibrate(examples: DataFrame, lookups: list[Lookup]) -> list[float]:
    """Fit the logistic intercept and slope by Newton's method on a histogram of out-of-fold margins."""
    scored_folds = [
        _with_margin(
            examples.where(f"part div 2 = {fold}"),
            "margin",
            variant,
            *_select_variant(variant, lookups),
        )
        for fold, variant in enumerate(_VARIANTS[:_FOLDS])
    ]
    out_of_fold = reduce(DataFrame.union, scored_folds)
    histogram = (
        out_of_fold.groupBy(rint(col("margin") / _MARGIN_STEP), col("part") % 2)
        .count()
        .collect()
    )
    # A pseudocount of 0.5 per class at margin 0 keeps the fit finite when a class is missing.
    bins, labels, counts = np.array([*sorted(histogram), (0, 0, 0.5), (0, 1, 0.5)]).T
    features = np.stack([np.ones_like(bins), bins * _MARGIN_STEP])
    penalty = np.diag([0, _SLOPE_PENALTY])

    def loss(coefs: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, coefs @ features) - labels * (coefs @ features))
            + coefs @ penalty @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(coefs @ features / 2)) / 2
        hessian = (
            features * (counts * predicted * (1 - predicted)) @ features.T + penalty
        )
        step = np.linalg.solve(
            hessian, features @ (counts * (labels - predicted)) - penalty @ coefs
        )
        coefs = min((coefs + step / 2**halvings for halvings in range(10)), key=loss)
    return coefs.tolist()


def fit_toxicity(
    labelled: DataFrame,
    common_words: int = COMMON_WORDS,
    common_bigrams: int = COMMON_BIGRAMS,
    min_doc_freq: int = MIN_WORD_DOC_FREQ,
) -> ToxicityModel:
    """Fit a toxicity model on ``text`` and the 0/1 label ``toxic``. Rows with a null or any other label are ignored.

    There is no sampling or size cap, so the model grows with the training data. The spelling model covers every letter
    of every word. In bigrams, words with over 40 letters or in fewer than ``min_doc_freq`` texts map to one unknown
    token. At most ``common_words`` words and ``common_bigrams`` each of bigrams and spellings are collected to the
    driver and shipped to the tasks; these two limits affect only the query plan, never a score. Rows are not
    deduplicated, and a null text is treated as empty. If a class is missing, every text scores roughly the fraction of
    toxic examples, or 0.5 if there are no examples at all.
    """
    if common_words < 2:
        raise ValueError("common_words must be at least 2")
    # Assign folds by text hash so that duplicates cannot leak between training and held-out folds.
    stratum = 2 * pmod(xxhash64(valid_utf8_text()), lit(_FOLDS)) + col("toxic").cast(
        "int"
    )
    columns = (
        monotonically_increasing_id().alias("doc_id"),
        valid_utf8_text().alias("text"),
        stratum.alias("part"),
    )
    examples = checkpoint_and_clean_shuffle(
        labelled.where(col("toxic").cast("int").isin(0, 1)).select(*columns)
    )

    word_counts = _count_words(examples)
    vocabulary = _assign_word_ids(
        word_counts.where(
            (col("uses") >= min_doc_freq) & (length("key") <= MAX_WORD_LENGTH)
        )
    )
    spellings = estimate_spelling_model(word_counts, _VARIANTS, min_doc_freq)
    bigram_counts = _count_bigrams(examples, Lookup.of(vocabulary, common_words))
    words, bigrams = estimate_models(bigram_counts, vocabulary, _VARIANTS)
    informative_bigrams = filter_informative_bigrams(words, bigrams, _VARIANTS)
    lookups = [
        Lookup.of(words, common_words),
        Lookup.of(informative_bigrams, common_bigrams),
        Lookup.of(spellings, common_bigrams),
    ]
    return ToxicityModel(
        *_select_variant(_FULL_VARIANT, lookups), *_calibrate(examples, lookups)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on the document's full text.

    Texts with no words, including null or empty ones, score 0. See ``documents`` for the handling of null ids,
    duplicate rows, other columns and empty inputs. No shuffle is needed unless the model has rare entries to join.
    """
    scored = _with_margin(
        docs, "toxicity", _FULL_VARIANT, model.words, model.bigrams, model.spellings
    )
    probability = (1 + tanh((model.intercept + model.slope * col("toxicity")) / 2)) / 2
    return scored.withColumn(
        "toxicity", when(valid_utf8_text().rlike(r"\p{L}"), probability).otherwise(0.0)
    )
