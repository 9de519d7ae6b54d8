from quayside.plans.promotion import MergeKey
from quayside.plans.reports import report_changes, report_columns, report_preview
from quayside.sources.databases import NamedFrames
from tests.support import assert_rows

ROW_SCHEMA = "k int, v string, load int"


def test_report_columns_profiles_each_column(frame, feed):
    report = report_columns(
        NamedFrames({"t": frame("k int, v string", [(1, "é😀"), (None, "")])}),
        feed,
        "t",
    )
    assert str(report) == "reporting.works_ops_t_columns"
    assert_rows(report.read(), [("k", 1, False, 2, 1, None), ("v", 2, False, 2, 0, 2)])


def test_changes_are_previewed_without_promoting(frame, feed, either_join):
    master_rows = [(1, None, 1), (2, "b", 1), (3, "untouched", 1)]
    feed.master("t").overwrite(frame(ROW_SCHEMA, master_rows))
    feed.staging("t").overwrite(
        frame(
            ROW_SCHEMA,
            [(1, None, 2), (2, "b", 2), (2, "b", 2), (4, "d", 2), (None, "e", 2)],
        )
    )
    report = report_changes(feed, "t", MergeKey(["k"]), ignored=["load"])
    assert_rows(
        report.read(), [(1, 1, 1, "same"), (2, 1, 2, "changed"), (4, 0, 1, "new")]
    )
    assert_rows(feed.master("t").read(), master_rows)
    preview = report_preview(
        feed, "t", MergeKey(["k"]), "SELECT load, count(*) AS n FROM t GROUP BY load"
    )
    assert_rows(preview.read(), [(1, 1), (2, 5)])
