"""Tests that ratings match their pairwise definitions and predictions are accurate without leakage."""

from datetime import date

import numpy as np
import pytest

from kerbstone import crosscheck
from kerbstone.analytics.queries import teammate_groups, teammate_head_to_head
from kerbstone.learning import dominance, queries
from kerbstone.schema import RESULTS
from kerbstone.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of, run_sql, settings
from tests.samples import write_tables


@pytest.fixture(scope="module")
def large_sample(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def mass_starts(tmp_path_factory):
    """Write three skewed seasons, each with a race of 300 cars from one team and a few small races."""
    races = [{"race_id": race, "year": 2000 + race % 3} for race in range(12)]
    entries = [(race, n + 40 * race) for race in range(3) for n in range(300)]
    entries += [(race, n * race) for race in range(3, 12) for n in range(5)]
    results = [
        {
            "result_id": n,
            "race_id": race,
            "driver_id": driver,
            "position_order": n * n % 251,
        }
        for n, (race, driver) in enumerate(entries)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mass"), raw_races=races, raw_results=results
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.driver_season_ratings,
        queries.driver_dominance_rank,
        teammate_groups,
        teammate_head_to_head,
    ],
)
def test_skewed_races_match_all_pairs_reference(spark, mass_starts, query):
    expected = run_sql(mass_starts, crosscheck.load_statements()[query.__name__])
    assert_same_rows(query(spark, mass_starts), expected)


def test_single_head_to_head_matches_hand_computed_values(spark, tmp_path):
    results = [{"result_id": n, "driver_id": n, "position_order": n} for n in (1, 2)]
    folder = write_tables(tmp_path, raw_results=results, raw_races=[{"year": 2020}])
    assert rows_of(queries.driver_season_ratings(spark, folder)) == [
        (2020, 1, 1, 1500, 1600),
        (2020, 2, 1, 1500, 1400),
    ]
    scores = dominance.dominance_rank(
        Warehouse(spark, folder).current(RESULTS), iterations=1
    )
    assert rows_of(scores) == [
        (1, pytest.approx(0.7125), 1, 0),
        (2, pytest.approx(0.2875), 0, 1),
    ]


def test_tier_clusters_are_compact_ordered_and_deterministic(spark, sample_tables):
    tiers = queries.cluster_driver_profiles(spark, sample_tables)
    drivers = tiers.toPandas().set_index("driver_id")
    features = drivers.drop(columns="tier")
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(drivers.tier).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    labels = drivers.tier.to_numpy() - 1
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_points.is_monotonic_decreasing
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.5 * (scaled**2).to_numpy().sum()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(queries.cluster_driver_profiles(spark, sample_tables), tiers)


@pytest.mark.parametrize(
    ("points", "tiers"),
    [
        ([], []),
        ([3, 3], [1, 1]),
        ([0, 9, 0], [2, 1, 2]),
        ([0, 0, 1, 2, 900], [4, 4, 3, 2, 1]),
    ],
)
def test_tier_count_is_limited_by_distinct_profiles(spark, tmp_path, points, tiers):
    results = [
        {"result_id": 5 * driver + n, "driver_id": driver, "points": driver_points}
        for driver, driver_points in enumerate(points)
        for n in range(5)
    ]
    rookie_result = {"result_id": 999, "driver_id": 999}
    folder = write_tables(tmp_path, raw_results=[*results, rookie_result])
    actual = queries.cluster_driver_profiles(spark, folder)
    assert rows_of(actual, "driver_id", "tier") == list(enumerate(tiers))


def test_podium_predictions_beat_base_rate_on_held_out_seasons(spark, large_sample):
    scored = queries.predict_podium(spark, large_sample).toPandas()
    statement = """
        SELECT avg((position_order IN (1, 2, 3))::INT) FILTER (year < 2023) AS base_rate,
               count(*) FILTER (year >= 2023) AS starters
        FROM season_results
    """
    (reference,) = run_sql(large_sample, crosscheck.prepend_ctes(statement)).to_pylist()
    assert (
        len(scored) == reference["starters"] and scored.probability.between(0, 1).all()
    )
    brier_score = ((scored.probability - scored.podium) ** 2).mean()
    assert brier_score <= 0.9 * ((reference["base_rate"] - scored.podium) ** 2).mean()


def test_podium_prediction_has_no_leakage_from_same_day_or_later_results(
    spark, tmp_path
):
    days = [date(year, 5, 1) for year in (2021, 2022, 2023, 2023, 2024)]
    races = [
        {"race_id": n, "year": day.year, "race_date": day} for n, day in enumerate(days)
    ]

    def predict_with_shift(shift):
        results = [
            {
                "result_id": 10 * race + driver,
                "race_id": race,
                "driver_id": driver,
                "grid": driver,
                "position_order": (driver + race + shift * (race >= 2)) % 8 + 1,
            }
            for race in range(5)
            for driver in range(8)
        ]
        folder = write_tables(
            tmp_path / str(shift), raw_races=races, raw_results=results
        )
        return queries.predict_podium(spark, folder).where("race_id < 4").drop("podium")

    assert_same_rows(predict_with_shift(0), predict_with_shift(3))


def test_lap_predictions_beat_previous_lap_baseline_on_held_out_seasons(
    spark, large_sample
):
    scored = queries.predict_lap_time(spark, large_sample).toPandas()
    model_error, baseline_error = (
        (scored[column] - scored.actual_ms).abs().clip(upper=30_000).mean()
        for column in ("predicted_ms", "previous_ms")
    )
    assert len(scored) >= 1000 and model_error <= 0.7 * baseline_error


def test_every_lap_with_a_predecessor_is_predicted(spark, awkward_tables):
    statement = """
        SELECT race_id, driver_id, l.lap, l.milliseconds AS actual_ms, p.milliseconds AS previous_ms
        FROM current_laps l JOIN current_laps p USING (race_id, driver_id)
        JOIN current_races USING (race_id)
        WHERE p.lap = l.lap - 1 AND year >= 2023
    """
    expected = run_sql(awkward_tables, crosscheck.prepend_ctes(statement))
    assert expected.num_rows > 0
    assert_same_rows(
        queries.predict_lap_time(spark, awkward_tables).drop("predicted_ms"), expected
    )


def test_lap_prediction_has_no_leakage_from_current_or_later_laps(spark, tmp_path):
    def predict_with_delay(delay):
        laps = [
            {
                "race_id": race,
                "lap": n,
                "milliseconds": 80_000 + n + delay * (race == 2 and n >= 6),
            }
            for race in (1, 2)
            for n in range(1, 10)
        ]
        folder = write_tables(
            tmp_path / str(delay),
            raw_races=[{"race_id": race, "year": 2021 + race} for race in (1, 2)],
            raw_lap_times=laps,
            raw_pit_stops=[
                {"race_id": 2, "lap": 6, "milliseconds": delay},
                {"race_id": 2, "stop": 2, "lap": 7 if delay else 9},
            ],
        )
        return (
            queries.predict_lap_time(spark, folder).where("lap <= 6").drop("actual_ms")
        )

    assert_same_rows(predict_with_delay(0), predict_with_delay(25_000))


def test_predicts_with_empty_training_set(spark, awkward_tables, empty_tables):
    for folder in (awkward_tables, empty_tables):
        podiums = queries.predict_podium(spark, folder, first_scored_year=0).toPandas()
        laps = queries.predict_lap_time(spark, folder, first_scored_year=0).toPandas()
        assert podiums.empty == laps.empty == (folder == empty_tables)
        assert (
            podiums.probability.between(0, 1).all()
            and np.isfinite(laps.predicted_ms).all()
        )
