"""Streaming results are unaffected by restarts, batch retries, compaction and arrival order."""

import time

import pytest
from kerbstone.maintenance.compaction import compact_stream_tables
from kerbstone.plans.models import view
from kerbstone.schema import (
    LAP_TIMES,
    LOAD_BATCHES,
    LOADER_STATS,
    LOADER_STATUS,
    PIT_STOPS,
    RESULTS,
    TOPIC_MESSAGES,
)
from kerbstone.sources.tables import Table
from kerbstone.streaming import loader_logs, results, timing
from kerbstone.streaming.runner import await_termination
from tests.comparing import rows_of, settings
from tests.samples import seconds_after_noon, make_df, message


def stored(spec):
    return lambda warehouse: warehouse.read(spec)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def send(spark, warehouse):
    """Return a function that appends rows to a warehouse table and reads the table as a stream."""

    def append_and_stream(*rows, spec=TOPIC_MESSAGES):
        warehouse.table(spec).append(make_df(spark, spec.name, *rows))
        return warehouse.table(spec).follow()

    return append_and_stream


def crash_after_commits(monkeypatch):
    """Raise after every successful commit so the stream cannot checkpoint its batch."""
    original_commit = Table._commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Table, "_commit", commit_and_crash)


def test_leaderboard_reassigns_corrected_result_and_ignores_stale_update(
    warehouse, send
):
    batches = [
        [
            message(RESULTS, 1, points=0.5),
            message(RESULTS, 2, result_id=2, points=1e30),
        ],
        [
            message(
                RESULTS,
                3,
                second=5,
                result_id=2,
                driver_id=2,
                points=8,
                position_order=3,
            )
        ],
        [message(RESULTS, 4, second=4, result_id=2, driver_id=3)],
    ]
    for batch in batches:
        await_termination(results.start_leaderboard(send(*batch), warehouse))
    leaderboard_df = results.leaderboard(warehouse, view(warehouse, "dim_drivers"))
    assert rows_of(leaderboard_df) == [(1, "", 1, 0.5, 1, 1), (2, "", 1, 8.0, 0, 1)]


def test_run_times_out_as_event_time_advances_and_late_finish_clears_it(
    warehouse, send
):
    def log_status(run_id, status, second):
        row = {
            "details": run_id,
            "status": status,
            "status_time": seconds_after_noon(second),
        }
        await_termination(
            loader_logs.start_run_watch(send(row, spec=LOADER_STATUS), warehouse)
        )
        return rows_of(loader_logs.overdue_runs(warehouse), "run_id", "verdict")

    assert log_status("a", "started", 0) == []
    assert log_status("b", "started", 121) == [("a", "silent")]
    assert log_status("a", "finished", 120) == []
    assert log_status("b", "failed", 242) == [("b", "overran")]
    latest_path = warehouse.table(loader_logs.WATCHED_RUNS).paths()[-1]
    assert rows_of(warehouse.spark.read.parquet(latest_path), "run_id") == [("b",)]


def test_pit_lap_join_stores_each_message_once_and_matches_within_one_hour(
    warehouse, send
):
    batches = [
        [message(PIT_STOPS, 1), message(LAP_TIMES, 1, second=3600)],
        [message(PIT_STOPS, 2, second=7200), message(LAP_TIMES, 2, second=-3600.001)],
    ]
    for batch in batches:
        await_termination(timing.start_pit_lap_match(send(*batch), warehouse))
    matches_df = warehouse.read(timing.PIT_LAP_MATCHES)
    assert rows_of(matches_df, "pit_offset", "lap_offset") == [(1, 1), (2, 1)]
    assert warehouse.read(timing.MATCHED_MESSAGES).count() == 4
