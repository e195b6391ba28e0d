"""Tests for queries on small synthetic inputs, using hand-computed expected values."""

from uuid import UUID

import pytest

from kerbstone.catalog import QUERIES
from kerbstone.schema import LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS
from tests.comparing import rows_of
from tests.samples import RUN_ID, make_csv_lines, message, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: rows_of(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def results(*rows):
    rows_with_ids = ((result_id, *row) for result_id, row in enumerate(rows))
    return table("result_id race_id driver_id position_order points", *rows_with_ids)


def laps(*rows):
    return table("driver_id lap milliseconds position", *rows)


def test_standings_carry_forward_absent_drivers_and_break_ties_by_wins(answer):
    assert answer(
        "standings_progression",
        raw_races=table("race_id year round", (1, 2020, 1), (2, 2020, 2)),
        raw_results=results((1, 7, 1, 10), (1, 8, 2, 6), (2, 8, 2, 4), (2, 9, 1, 10)),
    ) == [
        (2020, 1, 7, 10, 10, 1, 1),
        (2020, 1, 8, 6, 6, 0, 2),
        (2020, 2, 7, 0, 10, 1, 1),
        (2020, 2, 8, 4, 10, 0, 3),
        (2020, 2, 9, 10, 10, 1, 1),
    ]


def test_season_trends_compare_only_with_previous_calendar_year(answer):
    assert answer(
        "season_trends",
        raw_races=table("race_id year", (1, 2020), (2, 2021), (3, 2023), (4, 2022)),
        raw_results=results((1, 7, 1, 10), (2, 7, 2, 6), (2, 8, 1, 10), (3, 7, 3, 4)),
    ) == [
        (2020, 1, 1, 1, 0, 1, 10, None),
        (2021, 1, 2, 1, 1, 1, 16, 10),
        (2023, 1, 1, 0, 0, 0, 4, None),
    ]


def test_tied_track_record_is_not_a_new_record(answer):
    lap_times = [(1, 1, 0), (1, 2, 80), (1, 3, 80), (2, 1, 80), (3, 1, 79)]
    assert answer(
        "circuit_best_laps",
        raw_races=table("race_id year", (1, 2020), (2, 2021), (3, 2022)),
        raw_lap_times=table("race_id lap milliseconds", *lap_times),
    ) == [
        (1, 2020, "", 1, 1, "", 2, 80, None, True),
        (1, 2021, "", 2, 1, "", 1, 80, 80, False),
        (1, 2022, "", 3, 1, "", 1, 79, 80, True),
    ]


def test_gap_is_null_for_driver_with_missing_lap(answer):
    rows = [(1, 1, 80_000, 1), (1, 2, 95_000, 2), (2, 1, 81_000, 2), (2, 2, 80_000, 1)]
    assert answer("lap_gaps_to_leader", raw_lap_times=laps(*rows, (3, 2, 1, 3))) == [
        (1, 1, 1, 80_000, 0, None, None),
        (1, 1, 2, 175_000, 14_000, 14_000, -1),
        (1, 2, 1, 81_000, 1000, 1000, None),
        (1, 2, 2, 161_000, 0, None, 1),
        (1, 3, 2, None, None, None, None),
    ]


def test_pit_stop_ends_stint_and_costs_time_and_positions(answer):
    rows = [(1, 1, 80, 1), (1, 2, 82, 1), (1, 3, 90, 2), (1, 4, 99, 5), (1, 5, 79, 4)]
    tables = {"raw_lap_times": laps(*rows), "raw_pit_stops": [{"lap": 3}]}
    assert answer("stint_pace", **tables) == [
        (1, 1, 1, 1, 3, 3, 80, 84, 2),
        (1, 1, 2, 4, 5, 2, 79, 89, -20),
    ]
    assert answer("pit_stop_time_loss", **tables) == [(1, 1, 1, 3, 90, 99, 80, 29, 4)]


def test_teammate_difference_is_attributed_to_drivers_not_team(answer):
    assert answer(
        "driver_team_effects", raw_results=results((1, 7, 1, 12), (1, 8, 2, 0))
    ) == [
        ("constructor", 1, 2, 0),
        ("driver", 7, 1, 1),
        ("driver", 8, 1, -1),
    ]


def test_race_summary_skips_laps_without_a_leader(answer):
    rows = [
        (7, 1, 85, 1),
        (8, 1, 0, 1),
        (7, 2, 80, 2),
        (7, 3, 85, 1),
        (8, 4, 80, 1),
        (7, 5, 85, 1),
    ]
    assert answer(
        "race_summary",
        raw_races=table("race_id year name", (1, 2020, "Run"), (2, 2020, "Cancelled")),
        raw_results=[
            *results((1, 7, 1, 10), (1, 8, 1, 6)),
            {"result_id": 5, "position": None},
        ],
        raw_qualifying=table(
            "qualify_id driver_id position", (1, 7, 2), (2, 8, 1), (3, 7, 1)
        ),
        raw_lap_times=laps(*rows),
        raw_pit_stops=[{}, {}, {"stop": 2}, {"race_id": 3}],
    ) == [
        (1, 2020, "Run", 3, 2, 7, 1, 8, 80, 7, 2, 3, 2),
        (2, 2020, "Cancelled", 0, 0, None, None, None, None, None, 0, 0, 0),
    ]


def test_equal_sized_batches_are_compared_to_geometric_mean_duration(answer):
    rows = [("a", 0, "success"), ("b", 99, "success"), ("c", 9999, "failed")]
    batches = table("batch_id duration_ms status", *rows)
    assert answer("detect_slow_batches", load_batches=batches) == [
        ("a", "x", 1, 0, pytest.approx(9), False),
        ("b", "x", 1, 99, pytest.approx(9), True),
    ]


def test_published_row_reconciliation_counts_stored_duplicates(answer):
    rows = [
        ("results", 2, "success"),
        ("lap_times", 1, "success"),
        ("pit_stops", 0, "failed"),
    ]
    assert answer(
        "reconcile_published",
        load_batches=table("target_table rows_loaded status", *rows),
        raw_results=[{}, {}],
        raw_lap_times=[{}, {}],
    ) == [("lap_times", 1, 2, False), ("results", 2, 2, True)]


def test_duplicate_messages_do_not_mask_missing_events(answer):
    published_events = [
        (RESULTS, 1),
        (RESULTS, 2),
        *[(LAP_TIMES, 1), (PIT_STOPS, 1)] * 2,
        (QUALIFYING, 1),
    ]
    audit_counts = [("results", 2), ("lap_times", 2), ("pit_stops", 1)]
    run_fields = {"run_id": RUN_ID, "status": "success"}
    assert answer(
        "reconcile_runs_to_topics",
        topic_messages=[
            message(entity, offset, event_id=str(UUID(int=event_id)))
            for offset, (entity, event_id) in enumerate(published_events)
        ],
        load_batches=[
            batch | run_fields
            for batch in table("target_table rows_loaded", *audit_counts)
        ],
    ) == [
        (RUN_ID, "lap_times", 2, 1, 2, "short"),
        (RUN_ID, "pit_stops", 2, 1, 1, "surplus"),
        (RUN_ID, "qualifying", 1, 1, None, "unaudited"),
        (RUN_ID, "results", 2, 2, 2, "match"),
    ]


def test_completeness_reports_missing_key_when_row_counts_match(answer):
    lines = enumerate(make_csv_lines(LAP_TIMES, {"lap": 1}, {"lap": 2}, {"lap": "bad"}))
    assert answer(
        "ingestion_completeness",
        csv_lines=table(
            "line_no line file_name", *((*line, "lap_times.csv") for line in lines)
        ),
        raw_lap_times=[{"lap": 1}] * 3,
    ) == [
        ("lap_times", 3, 3, True, 2, 1),
        *((name, 0, 0, True, 0, 0) for name in ("pit_stops", "qualifying", "results")),
    ]
