"""Tests that compare each pipeline stage with a pure Python reference implementation on the same input."""

import zlib

import pytest
from pyspark.sql.functions import length, lit
from xxhash import xxh64_intdigest

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.toxicity import score_toxicity
from quayside.session import checkpoint_rows
from tests.llm import support
from tests.llm.test_decontamination import reference_matches
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import get_contiguous_bin_fills, reference_pieces
from tests.llm.test_simhash import (
    reference_fingerprint,
    reference_groups,
    reference_near_duplicates,
    signed,
)
from tests.support import assert_rows, data_folder, read_raw_rows, collect_rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]


def test_full_pipeline_matches_reference(spark):
    data_dir = data_folder("sf0.001")
    toxic_ids = {
        row.doc_id
        for row in queries.document_toxicity(spark, data_dir)
        .where("predicted = 1")
        .collect()
    }
    non_toxic_docs = [
        (row["doc_id"], row["text"])
        for row in read_raw_rows(data_dir, "documents")
        if row["doc_id"] not in toxic_ids
    ]
    line_deduped = {
        doc_id: text for doc_id, text, *_ in reference_line_dedup(non_toxic_docs, 2, 10)
    }
    deduped_docs = [
        (doc_id, line_deduped[doc_id])
        for doc_id in reference_near_duplicates(line_deduped.items())[1]
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_raw_rows(data_dir, "benchmark")
    ]
    clean_docs = [
        (doc_id, text)
        for doc_id, text in deduped_docs
        if not reference_matches(text, items, 10)[1]
    ]
    assert toxic_ids and len(clean_docs) < len(deduped_docs) < len(non_toxic_docs)

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(
        packed_df.select(*PIECE_COLUMNS, "ids_crc32"),
        [(*row, zlib.crc32(row[-1])) for row in reference_pieces(clean_docs, 4096)],
    )
    assert (
        max(
            get_contiguous_bin_fills(
                collect_rows(packed_df.select("sequence_id", "offset", "length"))
            )
        )
        <= 4096
    )


def expected_stage_output(stage_name, docs_df, data_dir):
    rows = collect_rows(docs_df)
    if stage_name == "toxicity":
        scored_df = score_toxicity(
            docs_df, queries.fit_corpus_toxicity_model(docs_df.sparkSession, data_dir)
        )
        return [
            (doc_id, text)
            for doc_id, text, score in collect_rows(scored_df)
            if score < 0.7
        ]
    if stage_name == "line_dedup":
        rows_with_text = [row for row in rows if row[1] is not None]
        return [row[:2] for row in reference_line_dedup(rows_with_text, 2, 10)] + [
            row for row in rows if row[1] is None
        ]
    if stage_name == "simhash_near_dedup":
        groups = reference_groups(reference_fingerprint(text) for _, text in rows)
        rows.sort(
            key=lambda row: (
                support.doc_id_sort_key(row[0]),
                signed(xxh64_intdigest((row[1] or "").encode(), 42)),
            )
        )
        return {
            groups[reference_fingerprint(row[1])]: row for row in reversed(rows)
        }.values()
    items = [
        (row["item_id"], row["text"]) for row in read_raw_rows(data_dir, "benchmark")
    ]
    return [
        (doc_id, text)
        for doc_id, text in rows
        if not reference_matches(text, items, 10)[1]
    ]


@pytest.mark.parametrize(
    "rows", [support.make_edge_case_corpus(), []], ids=["awkward", "empty"]
)
def test_stages_preserve_input_columns(spark, frame, rows):
    extra_columns = {
        name: lit(name)
        for name in (
            "toxicity",
            "kept_text",
            "others",
            "fingerprint",
            "matches",
            "n_hit",
        )
    }
    docs_df = support.with_conflicting_columns(
        frame(support.DOCS_SCHEMA, rows)
    ).withColumns({"n_chars": length("text"), **extra_columns})
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = checkpoint_rows(stage(spark, docs_df, data_folder("sf0.001")))
        assert_rows(
            filtered_df.select("doc_id", "text"),
            expected_stage_output(
                name, docs_df.select("doc_id", "text"), data_folder("sf0.001")
            ),
        )
        assert filtered_df.dtypes == docs_df.dtypes
        assert filtered_df.where("NOT n_chars <=> length(text)").isEmpty()
        assert_rows(
            filtered_df.select(*extra_columns).distinct(),
            [tuple(extra_columns)] if rows else [],
        )
        docs_df = filtered_df
    packed_df = pack(spark, docs_df, data_folder("sf0.001"))
    assert_rows(
        packed_df.select(*PIECE_COLUMNS),
        reference_pieces(collect_rows(docs_df.select("doc_id", "text")), 4096),
    )
