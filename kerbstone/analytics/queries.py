"""Analytical queries over a folder of raw tables. The input folder is never modified."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.analytics import (
    dashboard,
    laps,
    leaderboards,
    pit_stops,
    seasons,
    teammates,
)
from kerbstone.analytics.races import summarise_races
from kerbstone.plans.models import MARTS, view
from kerbstone.schema import PIT_STOPS, QUALIFYING, RACES, RESULTS
from kerbstone.sources.warehouse import Warehouse


def _laps(warehouse: Warehouse) -> DataFrame:
    return view(warehouse, "fact_lap_times")


def top_drivers(
    spark: SparkSession, folder: str, count: int = leaderboards.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top drivers by all-time points."""
    mart = view(Warehouse.open(spark, folder), "mart_driver_performance")
    return leaderboards.top_drivers(mart, count)


def top_constructors(
    spark: SparkSession, folder: str, count: int = leaderboards.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top constructors by all-time points."""
    mart = view(Warehouse.open(spark, folder), "mart_constructor_performance")
    return leaderboards.top_constructors(mart, count)


def season_wins_and_podiums(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each season's podium finishers by wins, then second places, then third places."""
    warehouse = Warehouse.open(spark, folder)
    return seasons.medal_table(
        warehouse.current(RESULTS, through="position_order"),
        warehouse.current(RACES, through="year"),
        view(warehouse, "dim_drivers"),
    )


def season_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return season-over-season trends in races, drivers, winners and points."""
    read_current = Warehouse.open(spark, folder).current
    return seasons.trends(
        read_current(RESULTS, through="points"), read_current(RACES, through="year")
    )


def standings_progression(
    spark: SparkSession, folder: str, competitor: str = "driver_id"
) -> DataFrame:
    """Return the standings after every round of every season, for drivers by default."""
    read_current = Warehouse.open(spark, folder).current
    results = read_current(RESULTS, through="points")
    races = read_current(RACES, through="round")
    return seasons.standings(results, races, competitor)


def constructor_standings_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Return the constructor standings after every round of every season."""
    return standings_progression(spark, folder, "constructor_id")


def approx_season_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct drivers and teams per season, decade and overall from stored sketches."""
    read_current = Warehouse.open(spark, folder).current
    results = read_current(RESULTS, through="constructor_id")
    races = read_current(RACES, through="year")
    table = Warehouse.fresh(spark).table(seasons.SEASON_SKETCHES)
    return seasons.estimate_participant_counts(
        table.replace(seasons.season_sketches(results, races))
    )


def circuit_best_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best lap per circuit and season, and whether it set a track record."""
    warehouse = Warehouse.open(spark, folder)
    return laps.circuit_best_laps(
        _laps(warehouse),
        warehouse.current(RACES, through="race_date"),
        view(warehouse, "stg_circuits"),
        view(warehouse, "dim_drivers"),
    )


def approx_lap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lap time percentiles per circuit and season, a pace metric robust to stoppages."""
    warehouse = Warehouse.open(spark, folder)
    return laps.lap_percentiles(
        _laps(warehouse), warehouse.current(RACES, through="circuit_id")
    )


def lap_gaps_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each car's elapsed time, gaps and positions gained after every lap."""
    warehouse = Warehouse.open(spark, folder)
    return laps.race_trace(_laps(warehouse), view(warehouse, "raw_lap_times"))


def race_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each race's entries, winner, pole, best lap, lead changes and pit stops."""
    warehouse = Warehouse.open(spark, folder)
    return summarise_races(
        warehouse.current(RACES, through="name"),
        warehouse.current(RESULTS, through="position_order"),
        warehouse.current(QUALIFYING, through="position"),
        _laps(warehouse),
        warehouse.current(PIT_STOPS, through="stop"),
    )


def qualifying_to_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Return each qualifying entry's best time, gap to pole and race finishing position."""
    read_current = Warehouse.open(spark, folder).current
    results = read_current(RESULTS, through="position_order")
    return laps.qualifying_to_finish(read_current(QUALIFYING), results)


def team_pit_stop_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each season's teams by exact median pit stop time."""
    read_current = Warehouse.open(spark, folder).current
    results = read_current(RESULTS, through="constructor_id")
    races = read_current(RACES, through="year")
    return pit_stops.rank_teams_by_median_stop(read_current(PIT_STOPS), results, races)


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pace and lap time drift of each stint between pit stops."""
    warehouse = Warehouse.open(spark, folder)
    return pit_stops.stint_pace(
        _laps(warehouse), warehouse.current(PIT_STOPS, through="lap")
    )


def pit_stop_time_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the race time and positions lost at each pit stop."""
    warehouse = Warehouse.open(spark, folder)
    return pit_stops.time_loss(
        warehouse.current(PIT_STOPS, through="lap"), _laps(warehouse)
    )


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head-to-head finishing record and points for each pair of teammates."""
    results = Warehouse.open(spark, folder).current(RESULTS, through="points")
    return teammates.head_to_head(results)


def teammate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group drivers by connected component of the teammate graph."""
    results = Warehouse.open(spark, folder).current(RESULTS, through="constructor_id")
    return teammates.teammate_groups(results)
