import pytest

from quayside.plans.maintenance import compact, load_overdue
from quayside.plans.promotion import MergeKey, promote_replace
from quayside.sources.databases import NamedFrames
from quayside.warehouse import WriteId
from tests.support import assert_rows

ROW_SCHEMA = "k int, at int, note string"


def test_late_arriving_rows_are_staged_without_overwriting_newer_versions(
    frame, feed, either_join
):
    current = [
        (1, 9, "newer"),
        (2, 5, "same"),
        (3, None, "undated"),
        (None, 1, "no key"),
    ]
    outdated = [(4, 1, "old"), (5, None, "old")]
    late_arriving = [
        (4, 2, "late"),
        (4, 2, "late"),
        (5, 1, "dated at last"),
        (6, None, "undated"),
        (7, 9, "tie"),
    ]
    superseded = [
        (1, 3, "late"),
        (2, None, "undated"),
        (7, 8, "old"),
        (None, 2, "no key"),
    ]
    feed.master("t").overwrite(frame(ROW_SCHEMA, current + outdated))
    source = NamedFrames(
        {"t": frame(ROW_SCHEMA, current + outdated + late_arriving + superseded)}
    )
    merge_key = MergeKey(["k"])
    assert_rows(load_overdue(source, feed, "t", merge_key, "at").read(), late_arriving)
    promote_replace(feed, ["t"], merge_key)
    assert_rows(feed.master("t").read(), current + late_arriving)
    assert_rows(load_overdue(source, feed, "t", merge_key, "at").read(), [])
    with pytest.raises(ValueError, match="compared exactly"):
        load_overdue(source, feed, "t", MergeKey(["k"], ignore_case=True), "at")


def test_compaction_merges_only_small_files_and_preserves_rows_and_stream_progress(
    spark, frame, feed
):
    master = feed.master("t")
    small_batch = [(None, 1, "repeated")]
    master.append(
        spark.range(0, 2000, 1, 1).selectExpr(
            "int(id) AS k", "0 AS at", "sha1(string(id)) AS note"
        )
    )
    (large_file,) = master.read().select("_metadata.file_name").distinct().collect()
    for batch_id in range(3):
        master.append(
            frame(ROW_SCHEMA, small_batch), WriteId("stream", "first run", batch_id)
        )

    assert compact(master, file_bytes=100_000) == 3
    assert compact(master, file_bytes=100_000) == 0
    master.append(frame(ROW_SCHEMA, small_batch), WriteId("stream", "first run", 2))
    rows_by_file = dict(master.read().groupBy("_metadata.file_name").count().collect())
    assert rows_by_file.pop(large_file.file_name) == 2000
    assert list(rows_by_file.values()) == [3]
    assert_rows(master.read().where("at = 1"), small_batch * 3)


def test_compaction_rejects_staging_tables(feed):
    with pytest.raises(ValueError, match="staging"):
        compact(feed.staging("t"))
