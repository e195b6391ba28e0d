"""Read-only model queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from kerbstone.plans.models import view
from kerbstone.sources.scratch import resolve_work_folder
from kerbstone.sources.warehouse import Warehouse


def stg_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each driver, with a display name and load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_drivers")


def stg_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each team, with its load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_constructors")


def stg_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each circuit, with its load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_circuits")


def stg_races(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each race, with its load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_races")


def stg_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each result, with all columns and its load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_results")


def stg_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each qualifying entry. Session times remain strings."""
    return view(Warehouse.open(spark, folder), "stg_qualifying")


def stg_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each lap, with duration in seconds and load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_lap_times")


def stg_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each pit stop, with duration in seconds and load timestamp."""
    return view(Warehouse.open(spark, folder), "stg_pit_stops")


def dim_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver dimension: one row per driver, even when drivers share a name."""
    return view(Warehouse.open(spark, folder), "dim_drivers")


def dim_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the constructor dimension: one row per team, with its current name."""
    return view(Warehouse.open(spark, folder), "dim_constructors")


def dim_races(spark: SparkSession, folder: str) -> DataFrame:
    """Return the race dimension, with circuit name and location (empty for unknown circuits)."""
    return view(Warehouse.open(spark, folder), "dim_races")


def fact_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return one fact row per result, with grid and finishing position, points and fastest lap."""
    return view(Warehouse.open(spark, folder), "fact_race_results")


def fact_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return one fact row per race, driver and lap."""
    return view(Warehouse.open(spark, folder), "fact_lap_times")


def fact_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return one fact row per race, driver and pit stop."""
    return view(Warehouse.open(spark, folder), "fact_pit_stops")


def mart_driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return career entries, points, wins, podiums and mean finishing position per driver."""
    return view(Warehouse.open(spark, folder), "mart_driver_performance")


def mart_constructor_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time entries, points, wins and podiums per team."""
    return view(Warehouse.open(spark, folder), "mart_constructor_performance")


def mart_lap_time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best, mean and slowest lap time by season, race name and driver name."""
    return view(Warehouse.open(spark, folder), "mart_lap_time_analysis")


def mart_pit_stop_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fastest, mean and slowest pit stop by season, race name and driver name."""
    return view(Warehouse.open(spark, folder), "mart_pit_stop_efficiency")


def mart_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total races, drivers, teams, points, wins and podiums per season."""
    return view(Warehouse.open(spark, folder), "mart_season_summary")
