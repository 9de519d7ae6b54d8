"""Test that results are unchanged when tasks fail midway and are retried, as happens after executor loss."""

from pyspark import TaskContext

from quayside.llm.packing import pack_pieces, tokenize_into_pieces
from quayside.llm.substring_dedup import remove_duplicate_substrings
from quayside.llm.tokenizer import get_tokenizer_path
from tests.llm.support import DOCS_SCHEMA
from tests.llm.test_packing import (
    get_contiguous_bin_fills,
    reference_bin_fills,
    reference_pieces,
)
from tests.llm.test_substring_dedup import (
    RESULT_COLUMNS,
    make_boilerplate_corpus,
    reference_substring_dedup,
)
from tests.llm.test_tokens import WORD_LEVEL
from tests.support import assert_rows, collect_rows

ROWS = make_boilerplate_corpus(40)


def inject_task_failures(docs_df):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made up for the test")
            yield batch[len(batch) // 2 :]

    return docs_df.coalesce(2).mapInArrow(fail_first_attempt, docs_df.schema)


def test_substring_dedup_is_unaffected_by_task_retries(frame):
    assert_rows(
        remove_duplicate_substrings(
            inject_task_failures(frame(DOCS_SCHEMA, ROWS))
        ).select(*RESULT_COLUMNS),
        reference_substring_dedup(ROWS, 50),
    )


def test_packing_is_unaffected_by_task_retries(frame):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            inject_task_failures(frame(DOCS_SCHEMA, ROWS)),
            get_tokenizer_path(WORD_LEVEL),
            300,
            1,
        ),
        300,
    )
    lengths = [piece[3] for piece in reference_pieces(ROWS, 300)]
    assert get_contiguous_bin_fills(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ) == reference_bin_fills(lengths, 300)
