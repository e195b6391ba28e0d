"""Table commits are atomic, and retried writes are idempotent."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kerbstone.schema import BY_RACE_BUCKET, DRIVERS, TableSpec
from kerbstone.sources.files import Location
from kerbstone.sources.scratch import ScratchSpace, get_checkpoint_folder
from kerbstone.sources.tables import WriterProgress
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.runner import start_table_stream, await_termination
from tests.comparing import get_final_plan, rows_of, settings
from tests.samples import make_df, write_tables

COLUMNS = "race_id bigint, note string"
NOTES = TableSpec("notes", COLUMNS, BY_RACE_BUCKET)
LATEST_NOTES = TableSpec("live/notes", COLUMNS, upsert_key=("race_id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), COLUMNS)


def test_unwritten_table_is_empty_with_schema_and_raises_without_one(warehouse):
    assert warehouse.read(NOTES).dtypes == [("race_id", "bigint"), ("note", "string")]
    assert warehouse.read(NOTES).isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read(TableSpec("unbuilt"))


def test_opening_missing_warehouse_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, tmp_path / "typo")


def test_append_skips_batches_already_committed_by_the_same_writer(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "a")), WriterProgress("stream", 0))
    assert not table.append(notes((1, "again")), WriterProgress("stream", 0))
    table.rewrite()
    table.append(notes((1, "again")), WriterProgress("stream", 0))
    table.append(notes((2, "b")), WriterProgress("other", 0))
    table.append(notes((3, "c")), WriterProgress("stream", 1))
    assert rows_of(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_commits_from_other_jobs_are_visible(spark, warehouse, notes):
    table_a = warehouse.table(NOTES)
    table_b = Warehouse(spark, warehouse.root.path).table(NOTES)
    for race_id, table in enumerate([table_a, table_b, table_b, table_a]):
        table.append(notes((race_id, "a")))
    assert table_a.read().count() == table_b.read().count() == 4


def test_failed_write_preserves_previous_snapshot(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(lambda df: df.withColumn("note", F.raise_error("disk full")))
    assert rows_of(table.read()) == [(1, "a")]


def test_reads_have_snapshot_isolation(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "old")))
    snapshot_df = table.read()
    table.replace(notes((1, "new")))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(1, "old")], [(1, "new")])


def test_concurrent_upserts_take_precedence_over_rewritten_rows(warehouse, notes):
    table = warehouse.table(LATEST_NOTES)
    table.append(notes((1, "first"), (2, "first")))
    table.append(notes((2, "second")))

    def upsert_during_rewrite(df):
        table.append(notes((1, "meanwhile")))
        return df

    table.rewrite(upsert_during_rewrite)
    assert rows_of(table.read()) == [(1, "meanwhile"), (2, "second")]


def test_small_upserts_are_merged_without_shuffling_existing_rows(
    spark, warehouse, notes
):
    table = warehouse.table(LATEST_NOTES)
    table.replace(
        spark.range(50_000).selectExpr("id AS race_id", "md5(string(id)) AS note")
    )
    table.append(notes((1, "second"), (-1, "second")))
    table.append(notes((1, "third")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = get_final_plan(table.read())
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    for df in (table.read(), warehouse.branch().read(LATEST_NOTES)):
        assert df.count() == 50_001
        assert rows_of(df.filter("abs(race_id) = 1")) == [(-1, "second"), (1, "third")]


def test_concurrent_rewrite_raises_without_duplicating_rows(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "a")))
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(lambda df: table.rewrite()[0])
    assert rows_of(table.read()) == [(1, "a")]


def test_key_lookup_prunes_partitions(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "a"), (2, "b"), (150, "c"), (990, "d")))
    matched_df = table.matching(notes((2, "?"), (990, "?")), ["race_id"])
    assert rows_of(matched_df) == [(2, "b"), (990, "d")]
    assert "IN (0,9)" in get_final_plan(matched_df).replace("(9,0)", "(0,9)")
    empty_df = table.matching(notes(), ["race_id"])
    assert empty_df.isEmpty() and not empty_df.inputFiles()


def test_table_stream_skips_rewrites(warehouse, notes):
    source = warehouse.table(NOTES)
    sink_spec = TableSpec("copy", COLUMNS)
    for race_id in (1, 200):
        source.append(notes((race_id, "a")))
        source.rewrite()
        await_termination(start_table_stream(source.follow(), warehouse, sink_spec))
    assert rows_of(warehouse.read(sink_spec)) == [(1, "a"), (200, "a")]


@pytest.mark.parametrize("step", ["publish_text", "move_once"])
def test_append_retried_after_commit_failure_is_streamed_exactly_once(
    warehouse, notes, monkeypatch, step
):
    source = warehouse.table(NOTES)
    sink_spec = TableSpec("copy", COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, step, lambda *args: 1 / 0)
        source.append(notes((1, "a")), WriterProgress("writer", 0))
    await_termination(start_table_stream(source.follow(), warehouse, sink_spec))
    assert rows_of(warehouse.read(sink_spec)) == rows_of(source.read())
    source.append(notes((1, "a")), WriterProgress("writer", 0))
    await_termination(start_table_stream(source.follow(), warehouse, sink_spec))
    assert rows_of(warehouse.read(sink_spec)) == rows_of(source.read()) == [(1, "a")]


def test_new_stream_starts_from_current_snapshot(warehouse, notes):
    source = warehouse.table(NOTES)
    sink_spec = TableSpec("copy", COLUMNS)
    source.append(notes((1, "expired"), (2, "rewritten"), (200, "spared")))
    source.rewrite(lambda df: df.filter("race_id > 1"), partitions={0})
    await_termination(start_table_stream(source.follow(), warehouse, sink_spec))
    for _ in range(8):
        source.advance()
    source.append(notes((3, "later")))
    await_termination(start_table_stream(source.follow(), warehouse, sink_spec))
    assert rows_of(warehouse.read(sink_spec)) == [
        (2, "rewritten"),
        (3, "later"),
        (200, "spared"),
    ]


def test_backlog_is_streamed_in_bounded_batches(warehouse, notes):
    source = warehouse.table(NOTES)
    sink_spec = TableSpec("copy", COLUMNS)
    source.append(notes((1, "a"), (100, "b"), (200, "c")))
    await_termination(
        start_table_stream(source.follow(batch_bytes=1), warehouse, sink_spec)
    )
    assert (
        len(warehouse.table(sink_spec).paths())
        == warehouse.read(sink_spec).count()
        == 3
    )


def test_branch_inherits_base_rows_and_isolates_writes(spark, tmp_path):
    base = Warehouse(spark, write_tables(tmp_path, raw_drivers=[{"driver_id": 1}]))
    base.table(DRIVERS.raw).append(make_df(spark, "raw_drivers", {"driver_id": 2}))
    branch = base.branch()
    branch.table(DRIVERS.raw).append(make_df(spark, "raw_drivers", {"driver_id": 3}))
    assert rows_of(base.raw(DRIVERS), "driver_id") == [(1,), (2,)]
    assert rows_of(branch.raw(DRIVERS), "driver_id") == [(1,), (2,), (3,)]


def test_path_is_superseded_only_when_no_table_references_it(warehouse, notes):
    table = warehouse.table(TableSpec("dwh/notes"))
    ids_table = warehouse.table(TableSpec("dwh/ids"))
    table.replace(notes((1, "old")))
    old_paths = table.paths()
    ids_table.project(table, ["race_id"])
    table.replace(notes((2, "new")))
    assert (rows_of(ids_table.read()), warehouse.superseded_paths()) == ([(1,)], [])
    ids_table.project(table, ["race_id"])
    assert (rows_of(ids_table.read()), warehouse.superseded_paths()) == (
        [(2,)],
        old_paths,
    )


def test_scratch_tables_use_checkpoint_directory_and_are_cleaned_up(spark, notes):
    with ScratchSpace(spark) as scratch:
        file = Path(urlparse(scratch.save(notes((1, "a"))).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_folder(spark).path).path
        )
    assert not file.exists()


def test_checkpoint_directory_is_required_on_a_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=mock_sc, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=mock_sc, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_checkpoint_folder(configured_spark).path == "hdfs:///work"
