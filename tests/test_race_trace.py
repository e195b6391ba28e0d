"""The race trace splits only skewed races into blocks, and both paths return the same rows."""

import pytest

from kerbstone import crosscheck
from kerbstone.analytics.laps import race_trace
from kerbstone.analytics.queries import lap_gaps_to_leader
from kerbstone.plans.models import view
from kerbstone.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql, get_shuffle_row_counts
from tests.samples import write_tables


def make_laps(race_id, cars):
    return [
        {
            "race_id": race_id,
            "driver_id": car,
            "lap": lap,
            "milliseconds": 80_000 + car // 2 * 3000,
        }
        for car in range(cars)
        for lap in range(1, 31)
        if lap != 10 * car
    ]


def test_laps_of_non_skewed_race_are_shuffled_three_times(spark, tmp_path):
    laps = make_laps(1, cars=20)
    trace_df = lap_gaps_to_leader(spark, write_tables(tmp_path, raw_lap_times=laps))
    assert sum(get_shuffle_row_counts(trace_df)) == 3 * len(laps)


@pytest.mark.parametrize("crowded_race", [0, 300])
def test_skewed_race_trace_matches_reference_sql(spark, tmp_path, crowded_race):
    data_dir = write_tables(
        tmp_path, raw_lap_times=make_laps(1, cars=20) + make_laps(2, cars=5)
    )
    laps_df = view(Warehouse(spark, data_dir), "fact_lap_times")
    expected = run_sql(data_dir, crosscheck.load_statements()["lap_gaps_to_leader"])
    assert_same_rows(race_trace(laps_df, crowded_race=crowded_race), expected)
