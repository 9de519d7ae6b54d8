"""Test substring deduplication against a reference that indexes every byte window."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from quayside.llm import queries
from quayside.llm.shared_passages import Sharding
from quayside.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA, doc_id_sort_key
from tests.support import assert_rows, read_raw_rows

RESULT_COLUMNS = ["doc_id", "removed_spans", "kept_bytes"]


def reference_substring_dedup(rows, window):
    encoded = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows),
        key=lambda row: doc_id_sort_key(row[0]),
    )
    first_doc_by_window = {}
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def make_boilerplate_corpus(n_docs):
    rng = random.Random(1)
    boilerplate = support.generate_text(rng, 20)
    return [
        (
            doc_id,
            f"{support.generate_text(rng, 6)} {boilerplate} {support.generate_text(rng, 6)}",
        )
        for doc_id in range(n_docs)
    ]


@pytest.mark.parametrize("window", [50, 21])
def test_matches_reference(frame, no_broadcast, window):
    rows = support.make_edge_case_corpus()
    result = remove_duplicate_substrings(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)), window
    )
    assert_rows(result.select(*RESULT_COLUMNS), reference_substring_dedup(rows, window))
    support.assert_preserves_other_columns(result)


@pytest.mark.parametrize("bucket_crowd", [100_000, 40])
def test_splitting_frequent_passage_preserves_result(frame, bucket_crowd):
    rows = make_boilerplate_corpus(300)
    result = remove_duplicate_substrings(
        frame(DOCS_SCHEMA, rows), crowd=3, bucket_crowd=bucket_crowd
    )
    assert_rows(result.select(*RESULT_COLUMNS), reference_substring_dedup(rows, 50))


def test_shard_size_is_bounded_under_skew(frame):
    rows = [
        (doc_id, 0, 0, text.encode()) for doc_id, text in make_boilerplate_corpus(2000)
    ]
    passages_df = Sharding(50, 25, crowd=32).passages(
        frame("doc bigint, version bigint, start int, bytes binary", rows)
    )
    ((max_docs_per_shard,),) = (
        passages_df.groupBy("shard")
        .agg(count_distinct("doc").alias("docs"))
        .agg(F.max("docs"))
        .collect()
    )
    assert max_docs_per_shard <= 64


def test_min_bytes_is_exact_and_may_split_multibyte_characters(frame):
    rows = [(1, "abcd.xyzé abcd"), (2, "abc xyzè"), (3, "bcd."), (4, "d.x")]
    result = remove_duplicate_substrings(frame(DOCS_SCHEMA, rows), min_bytes=4)
    assert_rows(
        result.select("doc_id", "kept_text"), [rows[0], (2, "abc �"), (3, ""), rows[3]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_empty_input_and_texts_shorter_than_window(frame, rows):
    assert_rows(
        remove_duplicate_substrings(frame(DOCS_SCHEMA, rows)).select(*RESULT_COLUMNS),
        reference_substring_dedup(rows, 50),
    )


def test_report_matches_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(data_dir, "documents")
    ]
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
