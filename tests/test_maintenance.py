"""Maintenance jobs preserve query results and are idempotent."""

from datetime import timedelta

import pytest
from kerbstone.maintenance import compaction, lap_summary, retention, rollback
from kerbstone.monitoring import rollup
from kerbstone.schema import (
    ENTITIES,
    LAP_TIMES,
    LOAD_BATCHES,
    LOADER_STATS,
    LOADER_STATUS,
    RACES,
)
from kerbstone.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_final_plan, rows_of
from tests.samples import NOON, seconds_after_noon, make_df

MONTH = timedelta(days=30)


@pytest.fixture
def branch(spark, awkward_tables):
    return Warehouse(spark, awkward_tables).branch()


def test_compaction_preserves_current_rows_and_is_idempotent(branch):
    current_dfs = {entity: branch.current(entity) for entity in ENTITIES}
    assert (
        not compaction.compact_raw_tables(branch)
        .filter("rows_after < rows_before")
        .isEmpty()
    )
    for entity, expected_df in current_dfs.items():
        assert_same_rows(branch.current(entity), expected_df)
    compacted_paths = branch.table(LAP_TIMES.raw).paths()
    assert (
        compaction.compact_raw_tables(branch)
        .filter("rows_after != rows_before")
        .isEmpty()
    )
    assert branch.table(LAP_TIMES.raw).paths() == compacted_paths


def test_compaction_rewrites_only_the_changed_partition(spark, warehouse):
    laps_table = warehouse.table(LAP_TIMES.raw)
    laps_table.append(
        make_df(spark, "raw_lap_times", *({"race_id": 100 * n} for n in range(20)))
    )
    compaction.compact_raw_tables(warehouse, [LAP_TIMES])
    files_before = set(laps_table.read().inputFiles())
    superseded_before = warehouse.superseded_paths()
    laps_table.append(
        make_df(
            spark, "raw_lap_times", {"race_id": 700, "loaded_at": seconds_after_noon(1)}
        )
    )
    report_df = compaction.compact_raw_tables(warehouse, [LAP_TIMES])
    assert rows_of(report_df, "partition_value", "rows_before", "rows_after") == [
        (bucket, 1 + (bucket == 7), 1) for bucket in range(20)
    ]
    changed_files = files_before.symmetric_difference(laps_table.read().inputFiles())
    assert ["/race_bucket=7/" in file for file in changed_files] == [True, True]
    newly_superseded = sorted(
        set(warehouse.superseded_paths()).difference(superseded_before)
    )
    assert [path.endswith("/race_bucket=7") for path in newly_superseded] == [
        True,
        False,
    ]
    assert warehouse.branch().raw(LAP_TIMES).count() == 20


def test_compaction_keeps_one_row_per_partition_when_race_year_changes(
    spark, warehouse
):
    versions = [
        {"year": 2019},
        {"year": 2019},
        {"year": 2020, "loaded_at": seconds_after_noon(1)},
    ]
    warehouse.table(RACES.raw).append(make_df(spark, "raw_races", *versions))
    compaction.compact_raw_tables(warehouse, [RACES])
    assert rows_of(warehouse.raw(RACES), "year") == [(2019,), (2020,)]
    assert rows_of(warehouse.current(RACES), "year") == [(2020,)]


def test_rollup_compaction_preserves_totals(branch):
    batches_df = branch.read(LOAD_BATCHES)
    branch.table(LOADER_STATS).append(rollup.aggregate_batches(batches_df, "batch_id"))
    assert (
        compaction.compact_rollup(branch)
        .filter("partial_rows != batches_count")
        .isEmpty()
    )
    assert_same_rows(branch.read(LOADER_STATS), rollup.aggregate_batches(batches_df))


def test_retention_expires_rows_after_thirty_days_at_second_precision(spark, warehouse):
    rows = (
        {"status_time": seconds_after_noon(second)}
        for second in (-1, 0, 0.999, 1, 90 * 86_400)
    )
    warehouse.table(LOADER_STATUS).append(make_df(spark, "loader_status", *rows))
    latest_month_file = max(warehouse.read(LOADER_STATUS).inputFiles())
    for expired_count in (3, 0):
        report_df = retention.expire_log(warehouse, LOADER_STATUS, NOON + MONTH)
        assert rows_of(report_df, "log_month", "rows_expired", "rows_kept") == [
            (202503, expired_count, 1),
            (202505, 0, 1),
        ]
    assert warehouse.read(LOADER_STATUS).count() == 2
    assert latest_month_file in warehouse.read(LOADER_STATUS).inputFiles()
    assert warehouse.table(LOADER_STATUS).snapshot().version == 2


def test_time_range_filter_prunes_rollup_partitions(branch):
    rollup.backfill(branch)
    plan = get_final_plan(
        rollup.read_rollup_between(branch, NOON, NOON + timedelta(days=9))
    )
    assert ">= 202503" in plan.partition("PartitionFilters")[2]


def test_incremental_refresh_rewrites_only_races_with_new_laps(spark, warehouse):
    def append_and_refresh(second, *laps):
        rows = (
            {
                "race_id": race_id,
                "lap": lap,
                "milliseconds": ms,
                "loaded_at": seconds_after_noon(second),
            }
            for race_id, lap, ms in laps
        )
        warehouse.table(LAP_TIMES.raw).append(make_df(spark, "raw_lap_times", *rows))
        return rows_of(
            lap_summary.refresh(warehouse), "race_id", "laps_count", "best_lap_ms"
        )

    assert append_and_refresh(0, (1, 1, 80), (1, 2, 90), (2, 1, 70)) == [
        (1, 2, 80),
        (2, 1, 70),
    ]
    assert append_and_refresh(1, (1, 1, 95), (300, 1, 60)) == [
        (1, 2, 90),
        (2, 1, 70),
        (300, 1, 60),
    ]
    summary_table = warehouse.table(lap_summary.LAP_SUMMARY)
    assert rows_of(spark.read.parquet(summary_table.paths()[-1]), "race_id") == [
        (1,),
        (300,),
    ]
    snapshot_before = summary_table.snapshot()
    lap_summary.refresh(warehouse)
    assert summary_table.snapshot() == snapshot_before
    assert append_and_refresh(1, (2, 2, 65))[1] == (2, 2, 65)
    assert append_and_refresh(-5, (2, 3, 64), (2, 2, 1))[1] == (2, 3, 64)


def test_rollback_restores_versions_superseded_by_bad_load(spark, warehouse):
    versions = [
        *[(1, 0, 80), (1, 10, 1), (1, 10, 1)],
        *[(2, 0, 80), (2, 19, 80)],
        *[(3, 15, 1), (3, 20, 80)],
        *[(4, 15, 1), (500, 9, 80)],
    ]
    laps_table = warehouse.table(LAP_TIMES.raw)
    rows = (
        {"race_id": r, "loaded_at": seconds_after_noon(s), "milliseconds": ms}
        for r, s, ms in versions
    )
    laps_table.append(make_df(spark, "raw_lap_times", *rows))
    lap_summary.refresh(warehouse)
    before_df = laps_table.read()
    report_df = rollback.roll_back(
        warehouse, seconds_after_noon(10), seconds_after_noon(20), [LAP_TIMES]
    )
    assert rows_of(report_df.drop("table_name")) == [
        ("1/1/1", 2, 1, seconds_after_noon(0), "restored"),
        ("2/1/1", 1, 1, seconds_after_noon(0), "unchanged"),
        ("3/1/1", 1, 1, seconds_after_noon(20), "unchanged"),
        ("4/1/1", 1, 0, None, "dropped"),
    ]
    assert rollback.roll_back(
        warehouse, seconds_after_noon(10), seconds_after_noon(20), [LAP_TIMES]
    ).isEmpty()
    assert_same_rows(
        laps_table.read().union(rollback.read_rolled_back_rows(warehouse, LAP_TIMES)),
        before_df,
    )
    assert_same_rows(
        lap_summary.refresh(warehouse), lap_summary.summarise(laps_table.read())
    )
    assert max(before_df.inputFiles()) in laps_table.read().inputFiles()
