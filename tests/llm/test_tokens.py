"""Test token counts and tokenizer fast paths against full-text encoding with the ``tokenizers`` library."""

import re
from array import array
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from quayside.llm import queries
from quayside.llm.texts import Texts
from quayside.llm.token_counts import count_tokens, compute_pre_token_stats
from quayside.llm.tokenizer import SegmentTokenizer, load_tokenizer, get_tokenizer_path
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_rows, get_query_plan, read_raw_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZstJ19.,!'<|   \n\n\t\r\x0b\x1c\x00\x85\xa0 　éßàíÿ×÷ÞİΣ日😀²́̌\U00011f04",
    *[
        "'s",
        "'re",
        "'ll",
        "'S",
        "The",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "endoftext|>",
    ],
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def by_parts(name):
    return load_tokenizer(Path(get_tokenizer_path(name)).read_text())


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=500, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_by_parts_matches_full_text_encoding(name, texts):
    assert type(by_parts(name)) is not SegmentTokenizer
    parts, offsets = by_parts(name).parts(Texts.of(pa.array(texts)))
    ids = by_parts(name).encode(parts.to_pylist())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert list(array("I", b"".join(ids[start:end]))) == reference_token_ids(
            name, text
        )


@pytest.mark.parametrize("common_pre_tokens", [0, 40])
def test_counts_match_reference(frame, no_broadcast, common_pre_tokens):
    rows = [*support.make_edge_case_corpus(), (900, "it's  <|endoftext|> over \n\n")]
    docs_df = support.with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    result = count_tokens(docs_df, get_tokenizer_path(BYTE_LEVEL), common_pre_tokens)
    assert_rows(
        result.select("doc_id", "n_tokens"),
        [(doc_id, len(reference_token_ids(BYTE_LEVEL, text))) for doc_id, text in rows],
    )
    support.assert_preserves_other_columns(result)


def test_long_frequent_pre_token_is_salted(spark, no_broadcast):
    docs_df = spark.range(120_000).selectExpr("id AS doc_id", "repeat('-', 80) AS text")
    result = count_tokens(docs_df, get_tokenizer_path(BYTE_LEVEL))
    assert re.search(r"hashpartitioning\(pre_token#\d+, _salt", get_query_plan(result))
    assert_rows(
        result.groupBy("n_tokens").count(),
        [(len(reference_token_ids(BYTE_LEVEL, "-" * 80)), 120_000)],
    )


def test_stats_have_one_row_per_pre_token(frame):
    stats_df = compute_pre_token_stats(
        frame(DOCS_SCHEMA, [(1, "a cat, a cat"), (2, " cat")]),
        get_tokenizer_path(BYTE_LEVEL),
    )
    assert_rows(stats_df, [(b"a", 1, 1), (b" cat", 3, 1), (b",", 1, 1), (b" a", 1, 1)])


def test_custom_tokenizer_falls_back_to_full_text_encoding(frame, tmp_path):
    custom_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL))
    custom_tokenizer.normalizer = normalizers.Replace("a b", "")
    custom_tokenizer.save(str(tmp_path / "other.json"))
    result = count_tokens(
        frame(DOCS_SCHEMA, [(1, "a b a b c")]), str(tmp_path / "other.json")
    )
    assert_rows(
        result.select("n_tokens"), [(len(custom_tokenizer.encode("a b a b c")),)]
    )


def test_empty_input(frame):
    assert_rows(
        count_tokens(frame(DOCS_SCHEMA, []), get_tokenizer_path(BYTE_LEVEL)), []
    )


def test_report_matches_reference(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_raw_rows(data_dir, "documents")
    }
    counts = {
        doc_id: len(reference_token_ids(BYTE_LEVEL, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 512)
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.document_token_counts(spark, data_dir), expected)
