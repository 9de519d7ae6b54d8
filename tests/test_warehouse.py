import random
from itertools import count

import pytest

from quayside import CheckFailed, Feed, TableExists, Warehouse
from quayside.files import locate
from quayside.operators.contracts import Contract
from quayside.operators.incremental import IncrementalFilter
from quayside.plans.maintenance import sort_by_key
from quayside.plans.promotion import (
    MergeKey,
    PromotionResult,
    promote_append,
    promote_overwrite,
    promote_replace,
)
from quayside.plans.refresh import RefreshSettings, refresh
from quayside.plans.transfers import MigrationRefused, migrate_tables, transfer_tables
from quayside.plans.upserts import upsert
from quayside.sources.databases import NamedFrames
from quayside.warehouse import (
    MASTER,
    REPORTING,
    SLICE_COLUMN,
    TASKS_PER_SLICE_SETTING,
    WriteId,
)
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_catalog_tables,
    collect_rows,
    shuffled_rows,
    crash_after,
)

ROW_SCHEMA = "k int, v string"
OLD = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
NEW = [(1, "x"), (3, "y"), (3, "y"), (None, "w")]
KEY = MergeKey(["k"])
EXPECTED_BY_MODE = {
    promote_overwrite: NEW,
    promote_append: OLD + NEW,
    promote_replace: OLD[2:] + NEW,
}


@pytest.fixture
def seeded(spark, frame):
    def create_seeded_feed(master=OLD, staging=NEW):
        feed = Feed(Warehouse.scratch(spark), "works", "ops")
        for table, rows in ((feed.master("t"), master), (feed.staging("t"), staging)):
            if rows is not None:
                table.overwrite(frame(ROW_SCHEMA, rows))
        return feed

    return create_seeded_feed


def test_table_names_are_normalized_and_validated(feed):
    named_feed = Feed(
        feed.warehouse,
        "Works",
        "pay-db.agency.example",
        domain_suffix=".agency.example",
    )
    assert str(named_feed.staging("_Time Cards")) == "staging.works_pay_db_time_cards"
    with pytest.raises(ValueError, match="not a valid table name"):
        feed.warehouse.table("staging", "t`; DROP")


def test_write_modes(frame, feed):
    table = feed.master("t")
    table.write(frame(ROW_SCHEMA, []), "create")
    with pytest.raises(TableExists):
        table.write(frame(ROW_SCHEMA, OLD), "create")
    table.write(frame("V string", [("only",)]), "append")
    assert_rows(table.read(), [(None, "only")])
    table.write(table.read().selectExpr("upper(v) AS `new.name`"), "overwrite")
    assert table.read().columns == ["new.name"]
    assert_rows(table.read(), [("ONLY",)])


def test_failed_write_leaves_table_unchanged(spark, seeded):
    master = seeded(staging=None).master("t")
    failing_df = spark.range(4).selectExpr(
        "int(id) AS k", "if(id = 3, raise_error('lost'), 'v') AS v"
    )
    for write in (master.overwrite, master.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert_rows(master.read(), OLD)


def test_append_is_idempotent_per_write_series(frame, feed):
    table = feed.master("t")
    for series, sequence_no in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        table.append(
            frame(ROW_SCHEMA, [(sequence_no, series)]),
            WriteId("the 'secret' token url", series, sequence_no),
        )
    assert_rows(table.read(), [(0, "a"), (1, "a"), (0, "b")])


@pytest.mark.parametrize("promote", EXPECTED_BY_MODE)
def test_promotion_recovers_from_crash_at_any_step(seeded, promote):
    for num_changes in count():
        feed = seeded()
        try:
            promote(crash_after(feed, num_changes), ["t"], KEY, required=["t"])
            crashed = False
        except SimulatedCrash:
            crashed = True
            assert sorted(map(str, collect_rows(feed.master("t").read()))) in (
                sorted(map(str, rows)) for rows in (OLD, EXPECTED_BY_MODE[promote])
            )
        promote(feed, ["t"], KEY, required=["t"])
        assert_rows(feed.master("t").read(), EXPECTED_BY_MODE[promote])
        assert list_catalog_tables(feed) == ["master__works_ops_t"]
        stored_df = feed.warehouse.spark.table(
            f"{feed.warehouse.database}.master__works_ops_t"
        )
        assert_rows(stored_df.drop(SLICE_COLUMN), EXPECTED_BY_MODE[promote])
        assert feed.master("t").row_count() == len(EXPECTED_BY_MODE[promote])
        if not crashed:
            break
    assert num_changes >= 2


@pytest.mark.parametrize("promote", EXPECTED_BY_MODE)
def test_promotion_creates_missing_target_and_skips_missing_staging_table(
    seeded, promote, caplog
):
    feed = seeded(master=None)
    assert promote(feed, ["t"], KEY, required=["t"], zone=REPORTING) == [
        PromotionResult("reporting.works_ops_t", 0, 4)
    ]
    assert promote(feed, ["t"], KEY, zone=REPORTING) == []
    assert "Skipped staging.works_ops_t" in caplog.text
    assert_rows(feed.table(REPORTING, "t").read(), NEW)


@pytest.mark.parametrize(("changes", "visible"), [(2, OLD), (3, NEW)])
def test_read_during_table_swap_drops_no_tables(
    spark, seeded, monkeypatch, changes, visible
):
    feed = seeded()
    statements = []
    original_sql = spark.sql
    with pytest.raises(SimulatedCrash):
        promote_overwrite(crash_after(feed, changes), ["t"])
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    assert_rows(feed.master("t").read(), visible)
    assert not [statement for statement in statements if "DROP" in statement]


def test_dropped_table_is_not_restored_from_interrupted_overwrite(frame, seeded):
    feed = seeded(staging=None)
    with pytest.raises(SimulatedCrash, match="DROP TABLE `"):
        crash_after(feed, 3).master("t").overwrite(frame(ROW_SCHEMA, NEW))
    assert_rows(feed.master("t").read(), OLD)
    feed.master("t").drop()
    assert not feed.master("t").exists() and list_catalog_tables(feed) == []


def test_promotion_rejects_required_table_without_new_keys(seeded):
    updated_rows = [(1, "changed"), (None, "changed")]
    feed = seeded(staging=updated_rows)
    for promote in EXPECTED_BY_MODE:
        with pytest.raises(CheckFailed, match="no new value"):
            promote(feed, ["t"], KEY, required=["t"])
    assert_rows(feed.master("t").read(), OLD)
    assert_rows(feed.staging("t").read(), updated_rows)


def test_promotion_rejects_column_missing_from_master(frame, seeded):
    feed = seeded(staging=None)
    feed.staging("t").overwrite(frame("k int, extra int", [(1, 1)]))
    for promote in (promote_append, promote_replace):
        with pytest.raises(CheckFailed, match="extra"):
            promote(feed, ["t"], KEY)
    assert_rows(feed.master("t").read(), OLD)
    assert feed.staging("t").exists()


def test_mismatched_column_type_requires_lossless_cast(frame, seeded):
    feed = seeded(master=[], staging=None)
    for schema, rows in {
        "k string": [(None,), ("7",)],
        "k double": [(8.0,)],
        "v int": [(9,)],
    }.items():
        feed.master("t").append(frame(schema, rows))
    for schema, value in {
        "k double": 1.5,
        "k string": "wide",
        "k bigint": 2**40,
    }.items():
        feed.staging("t").overwrite(frame(schema, [(value,)]))
        with pytest.raises(
            Exception, match="column k has a value that does not fit the type int"
        ):
            promote_append(feed, ["t"])
    assert_rows(
        feed.master("t").read(), [(None, None), (7, None), (8, None), (None, "9")]
    )
    assert feed.staging("t").exists()


def test_append_rejects_lossy_string_casts(frame, feed):
    master = feed.master("t")
    master.overwrite(frame("pay decimal(6,2), day date, share float", []))
    master.append(
        frame(
            "pay string, day string, share string",
            [(" 1.230", "2024-03-04 00:00:00", "0.1")],
        )
    )
    for column, text in {
        "pay": "1.239",
        "day": "2024-03-04 10:11:12",
        "share": "0.123456789012",
    }.items():
        with pytest.raises(
            Exception, match=f"column {column} has a value that does not fit"
        ):
            master.append(frame(f"{column} string", [(text,)]))
    assert_rows(
        master.read().selectExpr("concat_ws(' ', *)"), [("1.23 2024-03-04 0.1",)]
    )


@pytest.mark.parametrize("promote", [promote_append, promote_replace])
def test_initial_promotion_reuses_staged_files(seeded, promote):
    feed = seeded(master=None)
    staged_rows = collect_rows(
        feed.staging("t").read().select("*", "_metadata.file_name")
    )
    promote(feed, ["t"], KEY)
    assert_rows(feed.master("t").read().select("*", "_metadata.file_name"), staged_rows)


@pytest.fixture
def small_slices(spark):
    settings = {
        TASKS_PER_SLICE_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("sorted_later", [False, True])
def test_upsert_rewrites_only_files_in_updated_key_range(
    spark, frame, feed, small_slices, sorted_later
):
    master = feed.master("t")
    unsorted_df = spark.range(800).selectExpr("int(id * 37 % 800) AS k", "'old' AS v")
    if sorted_later:
        master.overwrite(unsorted_df)
        sort_by_key(master, ["k"])
    else:
        upsert(master, unsorted_df, ["k"])
    for updated_keys in (range(0, 150, 2), range(1, 20, 2)):
        rows_before = set(
            collect_rows(master.read().select("k", "_metadata.file_name"))
        )
        upsert(master, frame(ROW_SCHEMA, [(k, "new") for k in updated_keys]), ["k"])
        rewritten_rows = rows_before - set(
            collect_rows(master.read().select("k", "_metadata.file_name"))
        )
        assert max(k for k, _ in rewritten_rows) < updated_keys[-1] + 120
    assert_rows(
        master.read(),
        [(k, "new" if k < 20 or k in range(0, 150, 2) else "old") for k in range(800)],
    )


def test_first_upsert_sorts_unsorted_master(spark, frame, feed, small_slices):
    master, slices = feed.master("t"), []
    unsorted_df = spark.range(0, 800, 1, 8).selectExpr(
        "int(id * 37 % 800) AS k", "'old' AS v"
    )
    for df in (
        unsorted_df,
        *[
            frame(ROW_SCHEMA, [(k, "new") for k in range(start, start + 50)])
            for start in (100, 500)
        ],
    ):
        feed.staging("t").overwrite(df)
        promote_replace(feed, ["t"], KEY)
        slices.append(set(collect_rows(master.read_with_slices().select(SLICE_COLUMN))))
    assert (
        len(slices[0] - slices[1]) == len(slices[1]) == 8
        and len(slices[1] - slices[2]) <= 2
    )
    assert_rows(
        master.read(), [(k, "new" if k // 50 in (2, 10) else "old") for k in range(800)]
    )
    assert master.row_count() == 800


def test_large_upsert_shuffle_scales_with_update_size(
    spark, feed, no_broadcast, broadcast_limit
):
    master = feed.master("t")
    updates_df = spark.range(0, 200_000, 100).selectExpr("id", "'new' AS v")
    upsert(master, spark.range(200_000).selectExpr("id", "'old' AS v"), ["id"])
    broadcast_limit(8192)
    with shuffled_rows(spark) as shuffle_counts:
        assert upsert(master, updates_df, ["id"]) == 2000
    assert 2000 < sum(shuffle_counts) < 25_000
    assert_rows(master.read().groupBy("v").count(), [("old", 198_000), ("new", 2000)])


def test_promote_append_after_crash_adds_only_newly_staged_rows(frame, seeded):
    feed = seeded()
    with pytest.raises(SimulatedCrash, match="DROP TABLE"):
        promote_append(crash_after(feed, 1), ["t"])
    feed.staging("t").append(frame(ROW_SCHEMA, [(9, "later")]))
    promote_append(feed, ["t"])
    assert_rows(feed.master("t").read(), [*OLD, *NEW, (9, "later")])


def test_upsert_rewrites_only_slices_with_matching_keys(frame, seeded, either_join):
    feed = seeded(staging=[(1, "x")])
    master = feed.master("t")
    master.append(frame(ROW_SCHEMA, [(7, "untouched")]))
    rows_before = collect_rows(master.read_with_slices().where("k = 7"))
    (result,) = promote_replace(feed, ["t"], KEY)
    assert (result.deleted, result.inserted, result.net_loss) == (2, 1, 1)
    assert_rows(master.read_with_slices().where("k = 7"), rows_before)
    assert_rows(master.read(), [(1, "x"), (2, "c"), (None, "d"), (7, "untouched")])


@pytest.mark.parametrize("ignore_case", [False, True])
def test_upsert_logs_rewritten_bytes(frame, feed, caplog, ignore_case):
    master = feed.master("t")
    master.append(frame(ROW_SCHEMA, [(1, "a"), (2, "b")]))
    size_bytes = sum(
        fs.get_file_info(path).size
        for fs, path in map(locate, master.read().inputFiles())
    )
    master.append(frame(ROW_SCHEMA, [(7, "untouched")]))
    with caplog.at_level("INFO", "quayside.plans.upserts"):
        upsert(master, frame(ROW_SCHEMA, [(1, "x")]), ["k"], ignore_case=ignore_case)
    assert f"rewriting {size_bytes} bytes in 1 slices to delete 1 rows" in caplog.text


def test_random_upserts_across_slices_match_python_reference(
    frame, seeded, monkeypatch
):
    monkeypatch.setattr("quayside.warehouse.TASKS_PER_SLICE", 1)
    rng, feed, expected = random.Random(3), seeded(None, None), []
    for load_no in range(4):
        staged_rows = [
            (rng.choice([None, 0, 0, *range(20)]), f"load {load_no}") for _ in range(12)
        ]
        feed.staging("t").overwrite(frame(ROW_SCHEMA, staged_rows))
        (result,) = promote_replace(feed, ["t"], KEY)
        unmatched_rows = [
            (key, value)
            for key, value in expected
            if key is None or key not in dict(staged_rows)
        ]
        assert (result.deleted, result.inserted) == (
            len(expected) - len(unmatched_rows),
            len(staged_rows),
        )
        expected = unmatched_rows + staged_rows
    assert_rows(feed.master("t").read(), expected)


def test_computed_key_overrides_staged_key(seeded):
    feed = seeded(master=[(1, "a"), (2, "bb")], staging=[(2, "x"), (2, None)])
    promote_replace(feed, ["t"], MergeKey(["k"], "length(v)"))
    assert_rows(feed.master("t").read(), [(2, "bb"), (1, "x"), (None, None)])


def test_keys_match_exactly_unless_ignore_case_is_set(seeded):
    master_rows = [(1, "REG "), (2, " reg"), (3, None)]
    staged_rows = [(4, "reg"), (5, None)]
    for ignore_case, unmatched_rows in ((False, master_rows), (True, master_rows[1:])):
        feed = seeded(master_rows, staged_rows)
        promote_replace(feed, ["t"], MergeKey(["v"], ignore_case=ignore_case))
        assert_rows(feed.master("t").read(), unmatched_rows + staged_rows)


REFRESH = RefreshSettings(
    table="t",
    increment=IncrementalFilter("v", comparison=">="),
    key=KEY,
    contract=Contract({"k": "int", "v": "varchar"}, required=("v",)),
    report=lambda master_df: master_df.groupBy().count(),
)


def test_refresh_recovers_from_crash_at_any_step(frame, seeded):
    source = NamedFrames(
        {"t": frame(ROW_SCHEMA, [*OLD, (1, "x"), (1, "z"), (None, "z")])}
    )
    for num_changes in count():
        feed = seeded(staging=None)
        try:
            refresh(source, crash_after(feed, num_changes), REFRESH)
            crashed = False
        except SimulatedCrash:
            crashed = True
            refresh(source, feed, REFRESH)
        assert_rows(
            feed.master("t").read(),
            [(2, "c"), (None, "d"), (None, "d"), (1, "x"), (1, "z"), (None, "z")],
        )
        assert_rows(feed.table(REPORTING, "t").read(), [(6,)])
        assert list_catalog_tables(feed) == [
            "master__works_ops_t",
            "reporting__works_ops_t",
        ]
        if not crashed:
            break


def test_refresh_does_not_promote_on_contract_violation(frame, feed):
    with pytest.raises(CheckFailed, match="has_nulls"):
        refresh(NamedFrames({"t": frame(ROW_SCHEMA, [(1, None)])}), feed, REFRESH)
    assert not feed.master("t").exists()
    refresh(NamedFrames({"t": frame(ROW_SCHEMA, [(1, "mended")])}), feed, REFRESH)
    assert_rows(feed.master("t").read(), [(1, "mended")])


def test_transfers_and_migrations(spark, frame):
    source = Warehouse.scratch(spark)
    target = Warehouse.scratch(spark)
    for name in "abc":
        source.table(MASTER, name).overwrite(frame(ROW_SCHEMA, OLD))
    target.table(MASTER, "b").overwrite(frame(ROW_SCHEMA, []))
    with pytest.raises(MigrationRefused) as exc_info:
        migrate_tables(source, target, list("abc"))
    assert exc_info.value.outcomes == {"a": "copied", "b": "exists", "c": "not_reached"}
    assert_rows(target.table(MASTER, "b").read(), [])

    transfer_tables(source, target, ["a", "c"], zone=MASTER, mode="append")
    assert_rows(target.table(MASTER, "a").read(), OLD + OLD)
    assert_rows(target.table(MASTER, "c").read(), OLD)
    transfer_tables(source, target, ["a"], zone=MASTER, long_text=["k"])
    assert_rows(target.table(MASTER, "a").read(), [row[::-1] for row in OLD])
    assert_rows(source.table(MASTER, "a").read(), OLD)
