"""Count tokens per document without materializing each document's token ids.

Each distinct pre-token in the corpus is encoded once. A document's token count is the sum, over its pre-tokens, of the
pre-token's frequency times the number of subword pieces it encodes to.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, length, lit

from quayside.files import read_text
from quayside.llm.arrays import (
    list_sums,
    to_list_array,
    parent_indices,
    to_struct_array,
)
from quayside.llm.documents import (
    ROW_KEY,
    select_with_row_key,
    checkpoint_and_clean_shuffle,
    valid_utf8_text,
    join_results,
)
from quayside.llm.frequent import most_frequent
from quayside.llm.texts import iter_text_batches
from quayside.llm.tokenizer import load_tokenizer
from quayside.operators.joins import salted_join
from quayside.session import checkpoint_rows

COMMON_PRE_TOKENS = 1 << 18

_MAX_COMMON_PRE_TOKEN_BYTES = 64


def compute_pre_token_stats(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the documents with its number of ``occurrences`` and subword ``pieces``."""
    tokenizer_json = read_text(tokenizer_file)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            for _, texts in iter_text_batches(batch["text"]):
                values, counts = tokenizer.parts(texts)[0].value_counts().flatten()
                yield pa.record_batch(
                    {"pre_token": values.cast(pa.binary()), "occurrences": counts}
                )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            piece_counts = [
                len(ids) // 4
                for ids in tokenizer.encode(batch["pre_token"].to_pylist())
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    schema = "pre_token binary, occurrences bigint"
    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_occurrences, schema
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.mapInArrow(count_pieces, f"{schema}, pieces bigint")


def _count_pre_token_frequencies(
    docs: DataFrame, tokenizer_json: str, common: pa.Table
) -> DataFrame:
    """For each row, return the total token count of its common pre-tokens and the frequency of each rare pre-token."""
    common_values = common["pre_token"].combine_chunks().cast(pa.large_binary())
    common_pieces = common["pieces"]
    pieces_or_zero = np.append(common_pieces.to_numpy(), 0).astype(np.int32)

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                pre_tokens, offsets = tokenizer.parts(texts)
                lookup_idx = (
                    pc.index_in(pre_tokens, common_values).fill_null(-1).to_numpy()
                )
                rare_idx = np.flatnonzero(lookup_idx < 0)
                encoded = pre_tokens.take(rare_idx).dictionary_encode()
                pairs = (
                    parent_indices(offsets)[rare_idx].astype(np.int64) << 32
                    | encoded.indices.to_numpy()
                )
                pairs, frequency = np.unique(pairs, return_counts=True)
                rare_values = encoded.dictionary.take(pairs & 0xFFFFFFFF).cast(
                    pa.binary()
                )
                rare_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
                yield pa.record_batch(
                    {
                        **{name: batch[name][rows] for name in ROW_KEY},
                        "common_tokens": list_sums(pieces_or_zero[lookup_idx], offsets),
                        "rare": to_list_array(
                            rare_offsets,
                            to_struct_array(pre_token=rare_values, frequency=frequency),
                        ),
                    }
                )

    schema = "doc bigint, version bigint, common_tokens bigint, rare array<struct<pre_token binary, frequency bigint>>"
    return select_with_row_key(docs, valid_utf8_text().alias("text")).mapInArrow(
        count_frequencies, schema
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids that the ``tokenizers`` library produces for the text.

    No special tokens are added, but one that appears literally in a text counts as that token. Null and empty texts
    have zero tokens. See ``documents`` for how null ids, duplicate rows, other columns and empty tables are handled.

    A pre-token such as " the" occurs in nearly every document and would skew a join. The ``common_pre_tokens`` most
    frequent pre-tokens of up to 64 bytes are therefore broadcast for a map-side join. The rest use a shuffle join, with
    any remaining hot keys salted. This setting only affects the query plan, never the counts.
    """
    vocabulary = checkpoint_and_clean_shuffle(
        compute_pre_token_stats(docs, tokenizer_file)
    )
    broadcast_candidates = vocabulary.where(
        length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    common = most_frequent(
        broadcast_candidates, "occurrences", common_pre_tokens
    ).toArrow()
    frequencies = checkpoint_rows(
        _count_pre_token_frequencies(docs, read_text(tokenizer_file), common)
    )

    rare = salted_join(
        frequencies.select(*ROW_KEY, inline("rare")), vocabulary, ["pre_token"], "inner"
    )
    rare_counts = rare.select(
        *ROW_KEY,
        (col("frequency") * col("pieces")).alias("tokens"),
        lit(0).alias("rows"),
    )
    partial_counts = rare_counts.union(
        frequencies.select(*ROW_KEY, "common_tokens", lit(1))
    )
    totals = partial_counts.groupBy(*ROW_KEY).agg(
        expr("sum(tokens) div sum(rows)").alias("n_tokens")
    )
    return join_results(docs, totals, lambda result: result)
