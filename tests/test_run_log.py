"""Tests for row counts collected during table writes and the promotion run log built from them."""

from itertools import count

import pytest

from quayside import CheckFailed, Feed, Warehouse
from quayside.operators.contracts import Contract
from quayside.plans.maintenance import compact, sort_by_key
from quayside.plans.promotion import (
    MergeKey,
    PromotionResult,
    promote_append,
    promote_overwrite,
)
from quayside.plans.run_log import promote_loads
from quayside.plans.validation import stage_validated
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_catalog_tables,
    executed_plans,
    inject_task_failures,
    crash_after,
)

LINE_SCHEMA = "load_no int, card int, `line.no` int"
LOADS = [
    (1, 1, None),
    (1, 1, 1),
    (2, 1, 1),
    (2, 1, 1),
    (2, 1, 2),
    (2, None, 1),
    (10, 1, 9),
    (10, None, 1),
]
LOG = [
    (1, 2, 1, "refused", 0, 0, 0, 0),
    (2, 4, 0, "promoted", 0, 4, 0, 4),
    (10, 2, 0, "promoted", 3, 2, 1, 3),
]
CONTRACT = Contract(
    dict.fromkeys(["load_no", "card", "line.no"], "int"), required=("line.no",)
)


def promote(df, feed):
    return promote_loads(df, feed, "t", MergeKey(["card"]), ["line.no"])


def test_task_retries_do_not_affect_counts_and_logged_loads_are_skipped(frame, feed):
    assert_rows(promote(frame(LINE_SCHEMA, []), feed).read(), [])
    assert_rows(
        promote(
            inject_task_failures(frame(LINE_SCHEMA, LOADS[:6]).coalesce(1)), feed
        ).read(),
        LOG[:2],
    )
    assert_rows(promote(frame(LINE_SCHEMA, LOADS[1:]), feed).read(), LOG)
    assert_rows(feed.master("t").read(), LOADS[5:])
    assert_rows(feed.quarantine("t").read(), LOADS[:2])


def test_rerun_recovers_from_crash_at_any_step(spark, frame):
    df = frame(LINE_SCHEMA, LOADS).coalesce(1)
    for crash_point in count(3):
        feed = Feed(Warehouse.scratch(spark), "works", "ops")
        try:
            promote(df, crash_after(feed, crash_point))
            break
        except SimulatedCrash as crash:
            # Crashing before a table is created is equivalent to crashing before its first write is committed.
            if str(crash).startswith(("CREATE TABLE", "DROP TABLE IF EXISTS")):
                continue
        assert_rows(promote(df, feed).read(), LOG)
        assert_rows(feed.master("t").read(), LOADS[5:])
        assert_rows(feed.quarantine("t").read(), LOADS[:2])
        assert [name.split("__")[0] for name in list_catalog_tables(feed)] == [
            "master",
            "quarantine",
            "reporting",
        ]


def test_validation_and_auditing_add_no_table_scans(spark, frame, feed):
    with executed_plans(spark) as plans:
        for expected in (
            PromotionResult("master.works_ops_t", 0, 7),
            PromotionResult("master.works_ops_t", 7, 7),
        ):
            stage_validated(frame(LINE_SCHEMA, LOADS[1:]), feed, "t", CONTRACT)
            assert promote_overwrite(feed, ["t"]) == [expected]
        stage_validated(frame(LINE_SCHEMA, LOADS[6:]), feed, "t", CONTRACT)
        assert promote_append(feed, ["t"]) == [
            PromotionResult("master.works_ops_t", 0, 2)
        ]
    # The only scan is the append reading the rows it inserts.
    assert ["Insert" in plan for plan in plans if "Scan parquet" in plan] == [True]


def test_contract_violations_are_quarantined_and_not_promoted(frame, feed):
    with pytest.raises(CheckFailed, match="has_nulls in {'line.no': 1}"):
        stage_validated(frame(LINE_SCHEMA, LOADS), feed, "t", CONTRACT)
    with pytest.raises(CheckFailed, match="missing"):
        stage_validated(frame(LINE_SCHEMA, LOADS).drop("card"), feed, "t", CONTRACT)
    assert promote_append(feed, ["t"]) == []
    assert_rows(feed.quarantine("t").read(), LOADS)


def test_compaction_and_sorting_preserve_row_count(frame, feed):
    master = feed.master("t")
    for _ in range(2):
        master.append(frame(LINE_SCHEMA, LOADS))
    assert compact(master) > 0
    sort_by_key(master, ["card"])
    assert master.row_count() == master.read().count() == 2 * len(LOADS)
