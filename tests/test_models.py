"""Tests for the models and their published views, using hand-computed expected values."""

import pytest
from kerbstone.analytics.queries import top_drivers
from kerbstone.maintenance.compaction import compact_raw_tables
from kerbstone.maintenance.rollback import roll_back
from kerbstone.plans import marts, queries
from kerbstone.plans.sql_access import register_views
from kerbstone.schema import DRIVERS, LAP_TIMES
from kerbstone.sources.warehouse import Warehouse
from tests.comparing import rows_of
from tests.samples import seconds_after_noon, make_df, write_tables


def test_position_zero_counts_as_podium_but_is_excluded_from_average_position(
    spark, tmp_path
):
    results = [
        {"result_id": position, "position_order": position, "points": points}
        for position, points in [(1, 25), (3, 15), (11, 0), (0, 0)]
    ]
    mart_df = queries.mart_driver_performance(
        spark, write_tables(tmp_path, raw_results=results)
    )
    assert rows_of(mart_df) == [(1, "", "", 4, 40.0, 10.0, 1, 3, 3, 5.0)]


def test_season_summary_counts_default_result_for_race_without_results(spark, tmp_path):
    races = [{"race_id": race_id, "year": 2020} for race_id in (1, 2)]
    data_dir = write_tables(tmp_path, raw_races=races, raw_results=[{"points": 25}])
    assert rows_of(queries.mart_season_summary(spark, data_dir)) == [
        (2020, 2, 2, 2, 25.0, 1, 2)
    ]
    input_dfs = queries.dim_races(spark, data_dir), queries.fact_race_results(
        spark, data_dir
    )
    no_defaults_df = marts.mart_season_summary(*input_dfs, fill_defaults=False)
    assert rows_of(no_defaults_df) == [(2020, 2, 1, 1, 25.0, 1, 1)]


def test_lap_mart_groups_drivers_with_the_same_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_drivers=[
            {"driver_id": n, "forename": "Kim", "surname": "Abel"} for n in (1, 2)
        ],
        raw_lap_times=[
            {"driver_id": n, "milliseconds": 78_000 + 2000 * n} for n in (1, 2)
        ],
    )
    assert rows_of(queries.mart_lap_time_analysis(spark, data_dir)) == [
        (0, "", "", "", "Kim Abel", 2, 80.0, 81.0, 82.0)
    ]


def test_top_drivers_are_ranked_by_rounded_points_then_id(spark, tmp_path):
    results = [
        {"result_id": n, "driver_id": n, "points": 0.125 - n % 2 / 1024}
        for n in range(11)
    ]
    top_drivers_df = top_drivers(spark, write_tables(tmp_path, raw_results=results))
    expected = [(n + 1, n, 0.12) for n in range(10)]
    assert rows_of(top_drivers_df, "place", "driver_id", "total_points") == expected


def test_registered_views_reflect_commits_from_other_jobs(spark, tmp_path):
    def append_laps(warehouse, second, *race_ids):
        rows = (
            {"race_id": n, "position": second, "loaded_at": seconds_after_noon(second)}
            for n in race_ids
        )
        warehouse.table(LAP_TIMES.raw).append(make_df(spark, "raw_lap_times", *rows))

    def read_view():
        return rows_of(spark.table("live_dwh.fact_lap_times"), "race_id", "position")

    register_views(
        Warehouse(spark, write_tables(tmp_path, raw_lap_times=[{}])), prefix="live_"
    )
    other_warehouse = Warehouse(spark, tmp_path)
    append_laps(other_warehouse, 2, 200, 300)
    assert read_view() == [(1, 1), (200, 2), (300, 2)]
    compact_raw_tables(other_warehouse, [LAP_TIMES])
    append_laps(other_warehouse, 3, 200)
    assert read_view() == [(1, 1), (200, 3), (300, 2)]
    roll_back(
        other_warehouse, seconds_after_noon(0), seconds_after_noon(1), [LAP_TIMES]
    )
    assert read_view() == [(200, 3), (300, 2)]
    assert spark.table("live_raw.raw_lap_times").count() == 3
