"""Tests that deletion sweeps archive exactly the rows whose keys were deleted at the source, even if interrupted."""

from itertools import count

import pytest

from quayside.errors import CheckFailed
from quayside.plans.deletions import sweep_deletions, get_deleted_rows_table
from quayside.plans.promotion import MergeKey
from quayside.sources.databases import NamedFrames
from tests.support import SimulatedCrash, assert_rows, list_catalog_tables, crash_after

ROW = "k bigint, note string"
KEY = MergeKey(["k"])
ACTIVE_ROWS = [(1, "stays"), (1, "stays"), (None, "no key")]
DELETED_ROWS = [(2, "twice"), (2, "twice"), (3, None)]


def make_key_only_source(frame, *keys, table="t"):
    """Build a source that raises an error if its non-key column is read."""
    return NamedFrames(
        {
            table: frame("k int", list(zip(keys))).selectExpr(
                "k", "string(raise_error('read')) AS note"
            )
        }
    )


def test_archives_rows_deleted_from_source(frame, feed, either_join):
    master = feed.master("t")
    assert sweep_deletions(make_key_only_source(frame, 1), feed, "t", KEY) == 0
    master.overwrite(frame(ROW, ACTIVE_ROWS + DELETED_ROWS))
    for expected_count in (3, 0):
        assert (
            sweep_deletions(
                make_key_only_source(frame, 1, 1, 9), feed, "t", KEY, max_share=0.5
            )
            == expected_count
        )
        assert_rows(master.read(), ACTIVE_ROWS)
        assert_rows(get_deleted_rows_table(feed, "t").read(), DELETED_ROWS)
    master.add_columns(frame("added int", []))
    assert (
        sweep_deletions(make_key_only_source(frame), feed, "t", KEY, max_share=1) == 2
    )
    assert master.row_count() == 1
    assert_rows(
        get_deleted_rows_table(feed, "t").read(),
        [(*row, None) for row in DELETED_ROWS + ACTIVE_ROWS[:2]],
    )


def test_exceeding_deletion_threshold_fails_without_changes(frame, feed):
    feed.master("t").overwrite(frame(ROW, ACTIVE_ROWS + DELETED_ROWS))
    with pytest.raises(CheckFailed, match="3 of the 6 rows"):
        sweep_deletions(
            make_key_only_source(frame, 1, None), feed, "t", KEY, max_share=0.49
        )
    assert_rows(feed.master("t").read(), ACTIVE_ROWS + DELETED_ROWS)
    assert list_catalog_tables(feed) == ["master__works_ops_t"]
    with pytest.raises(ValueError, match="compared exactly"):
        sweep_deletions(
            make_key_only_source(frame, 1), feed, "t", MergeKey(["k"], ignore_case=True)
        )


def test_computed_merge_key_is_applied_to_source(frame, feed):
    key = MergeKey(["uid"], "concat('R', k)")
    feed.master("t").overwrite(key.computed_in(frame(ROW, ACTIVE_ROWS + DELETED_ROWS)))
    assert (
        sweep_deletions(
            make_key_only_source(frame, 1, 2), feed, "t", key, max_share=0.2
        )
        == 1
    )
    assert_rows(get_deleted_rows_table(feed, "t").read(), [(3, None, "R3")])


def test_retry_after_crash_keeps_restored_keys_without_data_loss_or_duplication(
    frame, feed
):
    retained_counts = set()
    for num_changes in count():
        table = f"t{num_changes}"
        feed.master(table).overwrite(frame(ROW, ACTIVE_ROWS + DELETED_ROWS))
        try:
            sweep_deletions(
                make_key_only_source(frame, 1, table=table),
                crash_after(feed, num_changes),
                table,
                KEY,
                max_share=1,
            )
            break
        except SimulatedCrash:
            retained_rows = (
                DELETED_ROWS[2:]
                if feed.master(table).row_count() == len(ACTIVE_ROWS + DELETED_ROWS)
                else []
            )
        sweep_deletions(
            make_key_only_source(frame, 1, 3, table=table),
            feed,
            table,
            KEY,
            max_share=1,
        )
        assert_rows(feed.master(table).read(), ACTIVE_ROWS + retained_rows)
        assert_rows(
            get_deleted_rows_table(feed, table).read(),
            [row for row in DELETED_ROWS if row not in retained_rows],
        )
        retained_counts.add(len(retained_rows))
    assert retained_counts == {0, 1} and not [
        name for name in list_catalog_tables(feed) if not name.startswith("master")
    ]
