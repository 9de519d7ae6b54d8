"""Language identification for documents and for spans within mixed-language documents.

A word's script rules out languages that do not use it. The remaining languages score the word by its character
n-grams. Viterbi decoding then finds the highest-scoring label sequence, with a penalty for each language switch so
that a name or loanword does not start its own span.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.llm.arrays import (
    list_sums,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    to_struct_array,
)
from quayside.llm.documents import valid_utf8_text, with_struct_fields
from quayside.llm.scripts import SCRIPTS, Words
from quayside.llm.texts import TEXT_BATCH_BYTES, Texts, make_text_udf, iter_text_batches

UNDETERMINED = "und"
BUCKET_BITS = 18

_MAX_NGRAM_ORDER = 4
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
# Scores are fixed-point integers in units of 1/16 nat. A word's n-gram penalty is capped at six nats per language.
_SCORE_SCALE = 16
_MAX_WORD_PENALTY = 6 * _SCORE_SCALE
_LANE_WORDS = 256


def _hash_ngrams(
    words: pa.LargeStringArray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of each n-gram, one order at a time. Words are space-padded on both sides."""
    space, empty = pa.array([" ", ""], words.type)
    padded = pc.binary_join_element_wise(space, words, space, empty)
    code_points = np.frombuffer(
        Texts.of(padded).data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_idx = parent_indices(sizes_to_offsets(pc.utf8_length(padded).to_numpy()))
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for shift in range(_MAX_NGRAM_ORDER):
        hashes = (hashes[:-1] + code_points[shift:]) * np.uint64(0x9E3779B97F4A7C15)
        within_word = np.flatnonzero(word_idx[: len(hashes)] == word_idx[shift:])
        yield word_idx[within_word], (
            hashes[within_word] >> np.uint64(64 - bucket_bits)
        ).view(np.int64)


def _viterbi_forward(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Run the Viterbi forward pass, returning path scores by language and word relative to the best at each word.

    Words are split into lanes that are processed in parallel. A lane is recomputed whenever its initial state changes,
    so the result is exact. Paths converge quickly from any initial state, so a lane is rarely recomputed more than once.
    """
    n_languages, n_words = scores.shape
    n_lanes = -(-n_words // _LANE_WORDS)
    padding = n_lanes * _LANE_WORDS - n_words
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_languages, n_lanes, _LANE_WORDS)
        .transpose(2, 0, 1)
    )
    floors = (
        np.pad(np.where(is_text_start, 0, -penalty).astype(np.int32), (0, padding))
        .reshape(n_lanes, _LANE_WORDS)
        .T
    )
    path_scores = np.zeros(emissions.shape, np.int32)
    initial_states = np.zeros((n_languages, n_lanes), np.int32)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        prev_state = initial_states[:, stale_lanes]
        states = emissions.take(stale_lanes, axis=2)
        for state, floor in zip(states, floors.take(stale_lanes, axis=1)):
            state += np.maximum(prev_state, floor)
            state -= state.max(axis=0)
            prev_state = state
        path_scores[:, :, stale_lanes] = states
        stale_lanes = 1 + np.flatnonzero(
            (initial_states[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(n_languages, -1)[:, :n_words]


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word and language of each span on the Viterbi path, given scores by language and word."""
    n_words = scores.shape[1]
    is_text_start = np.zeros(n_words + 1, bool)
    is_text_start[offsets] = True
    path_scores = _viterbi_forward(scores, is_text_start[:-1], penalty)
    # A span can start where its language trailed the best path by more than the penalty at the previous word.
    can_start_span = np.tile(is_text_start[:-1], (len(scores), 1))
    can_start_span[:, 1:] |= path_scores[:, :-1] < -penalty
    candidate_starts = np.flatnonzero(can_start_span)
    spans = [np.empty((2, 0), np.int64)]
    last_word = offsets[1:][np.diff(offsets) > 0] - 1
    while len(last_word):
        language = path_scores[:, last_word].argmax(axis=0)
        first_word = (
            candidate_starts[
                np.searchsorted(
                    candidate_starts, language * n_words + last_word, "right"
                )
                - 1
            ]
            - language * n_words
        )
        spans.append(np.stack([first_word, language]))
        last_word = first_word[~is_text_start[first_word]] - 1
    first_word, language = np.concatenate(spans, axis=1)
    return np.sort(first_word), language[np.argsort(first_word)]


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by ``fit_language_model``, with one row per language, most frequent first."""

    languages: list[str]
    uses_script: np.ndarray
    log_probabilities: np.ndarray

    def word_scores(self, words: Words, penalty: int) -> np.ndarray:
        """Return scores by language and distinct word. A script mismatch costs more than two language switches."""
        log_likelihoods = np.zeros((len(self.languages), len(words.distinct)))
        for word_idx, bucket in _hash_ngrams(
            words.distinct, self.log_probabilities.shape[1].bit_length() - 1
        ):
            log_likelihoods += [
                np.bincount(word_idx, row[bucket], log_likelihoods.shape[1])
                for row in self.log_probabilities
            ]
        is_candidate = self.uses_script[:, words.script]
        best = np.where(
            is_candidate, log_likelihoods, log_likelihoods.min(initial=0)
        ).max(axis=0)
        scores = np.where(
            is_candidate,
            np.maximum(
                (log_likelihoods - best) * _SCORE_SCALE / _MAX_NGRAM_ORDER,
                -_MAX_WORD_PENALTY,
            ),
            -2 * penalty - 1,
        )
        return np.round(scores * is_candidate.any(axis=0)).astype(np.int32)

    def label(self, texts: Texts, penalty: int) -> pa.Array:
        """Compute the ``identify_languages`` output for a batch of texts."""
        words = Words.of(texts)
        n_languages = len(self.languages)
        scores = self.word_scores(words, penalty).take(words.number, axis=1)
        first_word, language = viterbi_spans(scores, words.spans.offsets, penalty)
        bounds = np.append(first_word, len(words.number))
        span_offsets = np.searchsorted(first_word, words.spans.offsets)
        span_scores = (
            np.stack([list_sums(row, bounds) for row in scores]) / _SCORE_SCALE
        )
        confidence = np.exp(
            span_scores[language, np.arange(len(first_word))]
            - np.logaddexp.reduce(span_scores, axis=0)
        )

        starts = words.spans.starts
        ends = words.spans.ends
        span_bytes = list_sums(ends - starts, bounds)
        flat_idx = parent_indices(span_offsets) * n_languages + language
        language_bytes, weighted_bytes = (
            np.bincount(flat_idx, weights, len(texts) * n_languages).reshape(
                -1, n_languages
            )
            for weights in (span_bytes, span_bytes * confidence)
        )
        dominant = language_bytes.argmax(axis=1)
        names = pa.array([*self.languages, UNDETERMINED])
        text_starts = texts.offsets[parent_indices(span_offsets)]
        spans = to_struct_array(
            start=starts[first_word] - text_starts,
            end=ends[bounds[1:] - 1] - text_starts,
            language=names.take(language),
        )
        return to_struct_array(
            language=names.take(
                np.where(language_bytes.any(axis=1), dominant, n_languages)
            ),
            language_score=weighted_bytes[np.arange(len(texts)), dominant]
            / np.maximum(language_bytes.sum(axis=1), 1),
            language_spans=to_list_array(span_offsets, spans),
        )


def _chunk_bytes(n_languages: int) -> int:
    """Return the batch size in bytes. Tasks hold several values per word and language, so more languages need smaller batches."""
    return TEXT_BATCH_BYTES * 2 // max(n_languages, 4)


def fit_language_model(
    labelled_docs: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null ``lang``. Duplicate rows each count.

    Each language's n-grams are hashed into ``2 ** bucket_bits`` buckets regardless of the number of languages, so
    adding a language does not affect the others' rows. This takes 1 MiB per language by default, and each task emits
    one count table regardless of its input size. A model fitted on no examples labels everything 'und'.
    """
    examples = labelled_docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    language_counts = examples.groupBy("lang").count().collect()
    languages = [
        name
        for name, _ in sorted(language_counts, key=lambda entry: (-entry[1], entry[0]))
    ] or [UNDETERMINED]
    # Each language's row holds n-gram counts per bucket, followed by word counts per script.
    shape = (len(languages), (1 << bucket_bits) + len(SCRIPTS))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for name in batch["lang"].unique():
                row = counts[languages.index(name.as_py())]
                for _, texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["lang"], name))
                ):
                    words = Words.of(texts)
                    word_counts = np.bincount(words.number)
                    row[1 << bucket_bits :] += np.bincount(
                        words.script, word_counts, len(SCRIPTS)
                    )
                    for word_idx, bucket in _hash_ngrams(words.distinct, bucket_bits):
                        row += np.bincount(bucket, word_counts[word_idx], len(row))
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": counts.ravel()[nonzero_idx]}
        )

    totals = (
        examples.mapInArrow(count_features, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [1 << bucket_bits])
    )
    return LanguageModel(
        languages,
        script_freqs >= _MIN_SCRIPT_SHARE,
        np.log(ngram_freqs + _SMOOTHING / (1 << bucket_bits)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10
) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_spans`` (byte offsets ``start`` and ``end``, and ``language``).

    The document language is the one whose spans cover the most word bytes, with ties going to the language more
    frequent in training. The score, from 0 to 1, is its share of word bytes weighted by span confidence.
    ``switch_penalty`` is in nats. A word in a script that no language uses scores equally for all languages. A text
    without letters, including a null or empty one, is 'und' with score 0 and no spans. See ``documents`` for the
    handling of null ids, duplicate rows, other columns and empty input. Reads only the text and requires no shuffle.
    """
    penalty = round(switch_penalty * _SCORE_SCALE)
    spans_type = "array<struct<start bigint, end bigint, language string>>"
    result_schema = (
        f"language string, language_score double, language_spans {spans_type}"
    )
    label_udf = make_text_udf(
        lambda texts: model.label(texts, penalty),
        result_schema,
        _chunk_bytes(len(model.languages)),
    )
    return with_struct_fields(docs, label_udf(valid_utf8_text()))
