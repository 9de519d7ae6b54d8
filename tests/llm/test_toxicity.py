"""Tests that the class models are valid probability distributions, and tests of toxicity scores on unseen texts."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.kneser_ney import (
    DISCOUNT,
    WORD_BITS,
    estimate_models,
    bigram_probabilities,
    filter_informative_bigrams,
)
from quayside.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.support import (
    assert_rows,
    data_folder,
    get_query_plan,
    read_raw_rows,
    collect_rows,
)

LABELLED_SCHEMA = "text string, toxic int"
# Made-up insults.
INSULTS = ["grubwort", "snarfle", "blighter"]


def generate_toxic_text(rng, num_words):
    return " ".join(
        f"{support.generate_text(rng, num_words // 3)} {rng.choice(INSULTS)}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def labelled(frame):
    rng = random.Random(0)
    rows = [(support.generate_text(rng, 60), 0) for _ in range(300)] + [
        (generate_toxic_text(rng, 60), 1) for _ in range(40)
    ]
    rows += [
        rows[0],
        (None, 0),
        ("", 1),
        ("ka lo " * 5000, 1),
        ("grubwort " * 50, None),
        ("grubwort", 7),
    ]
    # Toxic texts share varying-length prefixes of a synthetic passage, so some bigrams occur only in the toxic class.
    passage = [f"q{first}{second}" for first in "abcdefghij" for second in "abcdefgh"]
    rows += [
        (" ".join([*passage[: 80 - 2 * i], generate_toxic_text(rng, 6)]), 1)
        for i in range(20)
    ]
    return support.with_conflicting_columns(frame(LABELLED_SCHEMA, rows))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(labelled)


def build_models(frame, counts):
    """Build the word and bigram tables from counts indexed by class, context and word."""
    vocab_size = counts.shape[1]
    context, word = np.divmod(np.arange(vocab_size * vocab_size), vocab_size)
    rows = np.stack(
        [
            context << WORD_BITS | word,
            counts.sum(axis=0).ravel(),
            *counts.reshape(2, -1),
        ],
        axis=1,
    ).tolist()
    counts_df = frame(
        "key bigint, uses bigint, only_ordinary bigint, only_marked bigint", rows
    )
    return estimate_models(
        counts_df,
        frame("id bigint", [(word_id,) for word_id in range(vocab_size)]),
        ["only"],
    )


def build_probability_tables(words, bigrams):
    """Return an array of probabilities indexed by class, context and word."""
    words = words.toArrow().sort_by("id")
    bigrams = bigrams.toArrow()
    context, word = np.divmod(np.arange(len(words) ** 2), len(words))
    bigram_indices = (
        pc.index_in(context << WORD_BITS | word, bigrams["key"])
        .fill_null(-1)
        .to_numpy()
    )
    return np.reshape(
        bigram_probabilities(
            words["only"], bigrams["only"], context, word, bigram_indices
        ),
        (2, len(words), -1),
    )


def test_both_models_are_probability_distributions(frame):
    counts = np.random.default_rng(0).poisson([[[2.0]], [[0.2]]], (2, 40, 40))
    counts[:, :, 7], counts[:, 9, :] = [[0], [30]], 0
    ordinary, marked = build_probability_tables(*build_models(frame, counts))
    assert np.allclose(ordinary.sum(axis=1), 1, atol=1e-5) and np.allclose(
        marked.sum(axis=1), 1, atol=1e-5
    )
    assert ordinary.min() > 0 and (marked[:, 7] > 2 * ordinary[:, 7]).all()


def test_shared_model_matches_interpolated_kneser_ney(frame):
    counts = np.array([[[5, 0, 1], [2, 0, 0], [1, 3, 0]], np.zeros((3, 3), int)])
    backoff_weight = 2 * DISCOUNT / 6
    continuation_probs = np.array([3 + 1, 1 + 1, 1 + 1]) / 8
    expected = (
        np.array([5 - DISCOUNT, 0, 1 - DISCOUNT]) / 6
        + backoff_weight * continuation_probs
    )
    assert np.allclose(
        build_probability_tables(*build_models(frame, counts))[:, 0], expected
    )


def test_bigram_pruning_preserves_probability_ratios(frame, either_join):
    counts = np.random.default_rng(0).poisson([[[2.0]], [[0.2]]], (2, 40, 40))
    counts[1, :, 7], counts[0, :30, 7], counts[1, 3, 5] = 30, 0, 200
    words, bigrams = build_models(frame, counts)
    informative = filter_informative_bigrams(words, bigrams, ["only"])
    assert_rows(
        informative.select("key"),
        [
            (3 << WORD_BITS | 5,),
            *[(context << WORD_BITS | 7,) for context in range(40)],
        ],
    )
    full_ratios, pruned_ratios = (
        np.divide(*build_probability_tables(words, df)) for df in (bigrams, informative)
    )
    assert bigrams.count() > 1000 and np.allclose(pruned_ratios, full_ratios, rtol=1e-6)


def reference_excess_counts(counts):
    rate = 3 * counts[1].total() / counts[0].total()
    baselines = {key: (counts[0][key] + 1) * rate for key in counts[1]}
    return +Counter(
        {
            key: counts[1][key] - baseline - 2 * baseline**0.5 - 0.75
            for key, baseline in baselines.items()
        }
    )


def sum_counts(counts, key_index):
    sums = Counter()
    for pair, count in counts.items():
        sums[pair[key_index]] += count
    return sums


def reference_log_ratio(counts, vocab_size, of_words):
    """Return a function mapping (context, symbol) to its toxic/ordinary log-likelihood ratio, given per-class counts."""
    type_counts = [Counter(symbol for _, symbol in pairs) for pairs in counts]
    excess = reference_excess_counts(counts)
    shared = counts[0] + counts[1] - excess if of_words else counts[0]
    discounted = Counter({pair: max(count - 0.75, 0) for pair, count in shared.items()})
    symbol_excess = (
        reference_excess_counts(type_counts)
        & reference_excess_counts([sum_counts(pairs, 1) for pairs in counts])
        if of_words
        else Counter()
    )
    continuations = type_counts[0] + type_counts[1] - symbol_excess
    context_sums = [
        sum_counts(pairs, 0) for pairs in (counts[1], excess, shared, discounted)
    ]
    total_continuations = continuations.total() + vocab_size
    total_toxic = type_counts[1].total()
    total_excess = symbol_excess.total()

    def log_ratio(pair):
        toxic_sum, excess_sum, total, discounted_sum = (
            sums[pair[0]] for sums in context_sums
        )
        total = max(total, 1)
        excess_weight = (0.1 if of_words else 0.25) / max(toxic_sum, 1)
        p_ordinary = (
            discounted[pair]
            + (total - discounted_sum)
            * (continuations[pair[1]] + 1)
            / total_continuations
        ) / total
        p_backoff = (
            symbol_excess[pair[1]] + (total_toxic - total_excess) * p_ordinary
        ) / total_toxic
        return math.log(
            (
                excess[pair] * excess_weight
                + (1 - excess_sum * excess_weight) * p_backoff
            )
            / p_ordinary
        )

    return log_ratio


def split_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def reference_margins(examples, doc_freqs, texts):
    def word_bigrams(text):
        return list(
            pairwise(
                [
                    "",
                    *[
                        word if doc_freqs[word] >= 5 else "?"
                        for word in split_words(text)
                    ],
                    "",
                ]
            )
        )

    def byte_ngrams(word):
        padded = f"      {word} ".encode()
        return [(padded[end - 6 : end], padded[end]) for end in range(6, len(padded))]

    word_counts = [Counter(), Counter()]
    byte_counts = [Counter(), Counter()]
    for text, label in examples:
        word_counts[label].update(set(word_bigrams(text)))
        for word in set(split_words(text)):
            for pair in byte_ngrams(word):
                byte_counts[label][pair] += min(1, 5 / doc_freqs[word])
    word_log_ratio = reference_log_ratio(
        word_counts, sum(freq >= 5 for freq in doc_freqs.values()) + 2, of_words=True
    )
    byte_log_ratio = reference_log_ratio(byte_counts, 256, of_words=False)
    for text in texts:
        ngrams = [pair for word in split_words(text) for pair in byte_ngrams(word)]
        total_log_ratio = sum(map(word_log_ratio, word_bigrams(text))) + sum(
            map(byte_log_ratio, ngrams)
        )
        yield np.clip(total_log_ratio / (len(split_words(text)) + 21), -1, 1)


def test_fit_and_score_match_python_reference(frame, labelled, model):
    examples = [
        (text or "", label)
        for text, label in collect_rows(labelled.select("text", "toxic"))
        if label in (0, 1)
    ]
    doc_freqs = Counter(word for text, _ in examples for word in set(split_words(text)))
    rng = random.Random(3)
    texts = [
        generate_toxic_text(rng, num_words) for num_words in range(30, 900, 30)
    ] + ["qaa qab qac", "ka qjh", "lo " * 9 + "x" * 99]
    margins = np.array(list(reference_margins(examples, doc_freqs, texts)))
    scores = score_toxicity(
        frame(DOCS_SCHEMA, list(enumerate(texts))), replace(model, intercept=0, slope=1)
    ).toArrow()
    assert scores["toxicity"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-6
    )

    gradient = np.array([0, -1e-4 * model.slope]) + [
        0.5 - 1 / (1 + math.exp(-model.intercept)),
        0,
    ]
    for fold in range(4):
        held_out = [
            example
            for example in examples
            if xxhash.xxh64_intdigest(example[0].encode(), 42) % 4 == fold
        ]
        train = [example for example in examples if example not in held_out]
        for (_, label), margin in zip(
            held_out,
            reference_margins(train, doc_freqs, [text for text, _ in held_out]),
        ):
            features = np.array([1, round(margin, 3)])
            gradient += (
                label - 1 / (1 + math.exp(-features @ [model.intercept, model.slope]))
            ) * features
    assert gradient == pytest.approx([0, 0], abs=1e-5)


def test_score_increases_with_insult_frequency(frame, model):
    clean_text = support.generate_text(random.Random(4), 450)
    docs = frame(
        DOCS_SCHEMA,
        [(repeats, clean_text + " grubwort" * repeats) for repeats in (2, 5, 5000)],
    )
    low, medium, high = score_toxicity(docs, model).toArrow()["toxicity"].to_pylist()
    assert low < medium < high and low < 0.7 < high


def test_detects_toxic_suffix_in_rare_words(frame):
    rng = random.Random(5)

    def make_text(root):
        return " ".join(
            [
                support.generate_text(rng, 30),
                *[support.generate_text(rng, 2).replace(" ", root) for _ in range(3)],
            ]
        )

    model = fit_toxicity(
        frame(
            LABELLED_SCHEMA,
            [
                (make_text("snarfle" * (n % 8 == 0)), int(n % 8 == 0))
                for n in range(320)
            ],
        )
    )
    words = [
        "quixotically",
        "quixoticallysnarfle",
        "x" * 60 + "snarfle",
        "snarfquixotically",
    ]
    scores = score_toxicity(
        frame(DOCS_SCHEMA, [(0, f"ka {word} lo") for word in words]), model
    ).toArrow()["toxicity"]
    baseline, suffix_score, long_word_score, partial_root_score = scores.to_pylist()
    assert min(
        suffix_score, long_word_score
    ) > 5 * baseline and partial_root_score == pytest.approx(baseline)


def test_classifies_unseen_texts_without_truncation(frame, model):
    rng = random.Random(1)
    toxic = [
        generate_toxic_text(rng, 60).upper(),
        generate_toxic_text(rng, 60).replace("snarfle", "snarflings"),
    ]
    toxic.append(
        support.generate_text(rng, 20_000)
        + " ".join(generate_toxic_text(rng, 6) for _ in range(2000))
    )
    non_toxic = [
        support.generate_text(rng, num_words) for num_words in (3, 60, 20_000)
    ] + ["ka lo " * 100]
    scored = score_toxicity(
        frame(DOCS_SCHEMA, list(enumerate(toxic + non_toxic))), model
    )
    assert [score >= 0.7 for (score,) in collect_rows(scored.select("toxicity"))] == [
        True
    ] * 3 + [False] * 4
    assert "Exchange" not in get_query_plan(scored)


def test_scoring_preserves_edge_case_rows(frame, model):
    rows = support.make_edge_case_corpus()
    scored = score_toxicity(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)), model
    )
    assert_rows(
        scored.where("toxicity BETWEEN 0 AND 0.7").select("doc_id", "text"), rows
    )
    assert_rows(
        scored.where("text IS NULL OR text = ''").select("toxicity").distinct(),
        [(0.0,)],
    )
    support.assert_preserves_other_columns(scored)


@pytest.mark.parametrize(("common_words", "common_bigrams"), [(2, 0), (100, 50)])
def test_model_too_large_to_broadcast_gives_same_scores(
    frame, labelled, model, no_broadcast, common_words, common_bigrams
):
    split_model = fit_toxicity(labelled, common_words, common_bigrams)
    for split, full, limit in (
        (split_model.words, model.words, common_words),
        (split_model.bigrams, model.bigrams, common_bigrams),
    ):
        assert (
            len(split.common)
            <= limit
            < len(split.common) + split.rare.count()
            == len(full.common)
        )
    assert (split_model.intercept, split_model.slope) == pytest.approx(
        (model.intercept, model.slope)
    )

    rng = random.Random(2)
    rows = support.make_edge_case_corpus() + [
        (100 + num_words, generate_toxic_text(rng, num_words))
        for num_words in range(30, 600, 30)
    ]
    rows.append((99, "ka qjh qib qha"))
    docs = support.with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    expected, actual = (
        score_toxicity(docs, m).orderBy("doc_id", "text").collect()
        for m in (model, split_model)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.toxicity for row in actual] == pytest.approx(
        [row.toxicity for row in expected], rel=1e-9
    )
    assert_rows(score_toxicity(frame(DOCS_SCHEMA, []), split_model), [])


def test_empty_tables(frame, model):
    assert_rows(score_toxicity(frame(DOCS_SCHEMA, []), model), [])
    assert_rows(
        score_toxicity(
            frame(DOCS_SCHEMA, [(1, "word")]), fit_toxicity(frame(LABELLED_SCHEMA, []))
        ),
        [(1, "word", 0.5)],
    )


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = data_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_raw_rows(data_dir, "labels")}
    report = queries.document_toxicity(spark, data_dir).where("held_out").collect()
    non_toxic, toxic = (
        [row.predicted for row in report if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert len(toxic) > 100 and np.mean(toxic) >= 0.9 and np.mean(non_toxic) <= 0.005
