"""Tests for Viterbi decoding against the standard recurrence, and for language models on unseen texts."""

import math
import random
import re
from collections import Counter
from itertools import chain, groupby, product

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.language_id import (
    fit_language_model,
    identify_languages,
    viterbi_spans,
)
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_rows, get_query_plan, read_raw_rows, collect_rows

LABELLED_SCHEMA = "lang string, text string"
SAMPLES = {
    "en": "the weather is fine and the children are playing with their friends in the garden while we watch",
    "de": "das wetter ist schön und die kinder spielen mit ihren freunden im garten während wir zuschauen",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
    "hi": "मौसम अच्छा है और बच्चे बगीचे में खेल रहे हैं",
    "ja": "天気が良くて子供たちは庭で遊んでいます",
}


@pytest.fixture(scope="module")
def model(frame):
    return fit_language_model(
        frame(
            LABELLED_SCHEMA,
            [*SAMPLES.items(), ("en", SAMPLES["en"]), ("en", None), (None, "zzz")],
        )
    )


@pytest.mark.parametrize(("spread", "penalty"), [(30, 25), (2, 400), (5, 0)])
def test_viterbi_finds_optimal_path(spread, penalty):
    offsets = np.array([0, 0, 1, 256, 256, 300, 2000, 2003])
    scores = -np.random.default_rng(spread).integers(
        spread, size=(3, offsets[-1]), dtype=np.int32
    )
    span_starts, span_languages = viterbi_spans(scores, offsets, penalty)
    labels = span_languages.repeat(np.diff(span_starts, append=offsets[-1]))
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3)
        for pos in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[:, pos]
            )
        path = labels[start:end]
        assert (
            scores[path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def buckets(word):
    for ngram_size in range(1, 5):
        for start in range(len(word) + 3 - ngram_size):
            ngram_hash = 0
            for char in f" {word} "[start : start + ngram_size]:
                ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
            yield ngram_hash >> 46


def reference_languages(samples, text, penalty):
    """Yield the language, score and spans of each optimal labelling by brute force. Assumes Latin or Cyrillic text."""
    counts_by_lang = {
        lang: Counter(chain(*map(buckets, sample.split())))
        for lang, sample in samples.items()
    }
    words = list(re.finditer(rb"\S+", text.encode()))
    scores = []
    for word in (match[0].decode().lower() for match in words):
        log_probs = {
            lang: sum(
                math.log(counts[bucket] / counts.total() + 0.01 / 2**18)
                for bucket in buckets(word)
            )
            for lang, counts in counts_by_lang.items()
            if (lang == "ru") == (word >= "а")
        }
        relative_scores = {
            lang: round(max(4 * (log_prob - max(log_probs.values())), -96))
            for lang, log_prob in log_probs.items()
        }
        scores.append(dict.fromkeys(samples, -32 * penalty - 1) | relative_scores)
    path_scores = {
        path: sum(map(dict.get, scores, path)) - 16 * penalty * len(list(groupby(path)))
        for path in product(samples, repeat=len(words))
    }
    for path in (
        path
        for path, score in path_scores.items()
        if score == max(path_scores.values())
    ):
        bytes_by_lang = dict.fromkeys(sorted(samples), 0)
        weighted_confidence = Counter()
        spans = []
        for lang, positions in (
            (lang, list(positions))
            for lang, positions in groupby(range(len(path)), path.__getitem__)
        ):
            likelihoods = {
                candidate: math.exp(
                    sum(scores[pos][candidate] for pos in positions) / 16
                )
                for candidate in samples
            }
            bytes_by_lang[lang] += (
                span_bytes := sum(len(words[pos][0]) for pos in positions)
            )
            weighted_confidence[lang] += (
                span_bytes * likelihoods[lang] / sum(likelihoods.values())
            )
            spans.append(
                (words[positions[0]].start(), words[positions[-1]].end(), lang)
            )
        dominant_lang = max(bytes_by_lang, key=bytes_by_lang.get)
        yield dominant_lang, pytest.approx(
            weighted_confidence[dominant_lang] / sum(bytes_by_lang.values())
        ), spans


def test_identify_languages_matches_brute_force_reference(frame):
    samples = {lang: SAMPLES[lang] for lang in ("en", "de", "ru")}
    rng = random.Random(0)
    words = [*" ".join(samples.values()).split(), "Winter", "kindergarten", "Сады"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(60)]
    result_df = identify_languages(
        frame(DOCS_SCHEMA, list(enumerate(texts))),
        fit_language_model(frame(LABELLED_SCHEMA, samples.items())),
        3,
    )
    for row in result_df.collect():
        assert (
            row.language,
            row.language_score,
            row.language_spans,
        ) in reference_languages(samples, row.text, 3)


def test_log_probabilities_are_independent_of_other_languages(frame, model):
    larger_model = fit_language_model(
        frame(
            LABELLED_SCHEMA,
            [("de", SAMPLES["de"]), *[(f"made up {n}", "word") for n in range(40)]],
        )
    )
    german_log_probs = [
        lang_model.log_probabilities[lang_model.languages.index("de")]
        for lang_model in (model, larger_model)
    ]
    assert np.array_equal(*german_log_probs)


def test_detects_spans_in_mixed_language_text(frame, model):
    segments = [
        ("en", SAMPLES["en"].replace("garden", "Garten")),
        ("de", SAMPLES["de"] * 2),
        ("ru", "Да"),
        ("en", "the"),
    ]
    text = ". ".join(segment for _, segment in segments)
    (row,) = identify_languages(frame(DOCS_SCHEMA, [(1, text)]), model).collect()
    assert [
        (lang, text.encode()[start:end].decode())
        for start, end, lang in row.language_spans
    ] == segments
    assert row.language == "de" and 0.5 < row.language_score < 0.8


def test_handles_scripts_ties_and_texts_without_letters(frame, model):
    lang_by_text = {
        "ЩЪЭ": "ru",
        "किताब": "hi",
        "東京": "ja",
        "한국어": "en",
        "12 + 3 😀 ́": "und",
        "": "und",
        None: "und",
    }
    result_df = identify_languages(
        frame(DOCS_SCHEMA, list(enumerate(lang_by_text))), model
    )
    expected_scores = {"und": 0.0, "en": pytest.approx(1 / len(SAMPLES))}
    expected = [
        (text, lang, expected_scores.get(lang, pytest.approx(1)))
        for text, lang in lang_by_text.items()
    ]
    assert (
        collect_rows(result_df.select("text", "language", "language_score")) == expected
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_preserves_edge_case_rows(frame, model):
    rows = support.make_edge_case_corpus()
    result_df = identify_languages(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)), model
    )
    assert_rows(
        result_df.where("language_score BETWEEN 0 AND 1").select("doc_id", "text"), rows
    )
    assert result_df.select(
        "text", "language", "language_score"
    ).distinct().count() == len({text for _, text in rows})
    support.assert_preserves_other_columns(result_df)


def test_empty_tables(frame, model):
    assert_rows(identify_languages(frame(DOCS_SCHEMA, []), model), [])
    empty_model = fit_language_model(frame(LABELLED_SCHEMA, []))
    assert_rows(
        identify_languages(frame(DOCS_SCHEMA, [(1, "word")]), empty_model).select(
            "language"
        ),
        [("und",)],
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_raw_rows(data_dir, "documents")
        if row["lang"] and row["text"]
    }
    predictions = (
        queries.document_languages(spark, data_dir).where("held_out").collect()
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in predictions
        if row.doc_id in true_labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.97
