"""Star schema: three dimension tables and three fact tables built from the staging models."""

from pyspark.sql import DataFrame

from kerbstone.operators.joins import join_dimension, join_dimension_with_defaults

# Default values for races with no matching circuit.
UNKNOWN_CIRCUIT = {
    "circuit_name": "",
    "location": "",
    "country": "",
    "lat": 0.0,
    "lng": 0.0,
    "alt": None,
}


def dim_drivers(drivers: DataFrame) -> DataFrame:
    """Return all drivers, with or without results. Drivers with the same name are not merged."""
    return drivers.select(
        "driver_id",
        "driver_ref",
        "driver_name",
        "forename",
        "surname",
        "number",
        "code",
        "dob",
        "nationality",
        "url",
    )


def dim_constructors(constructors: DataFrame) -> DataFrame:
    """Return all constructors with their current names."""
    return constructors.drop("loaded_at")


def dim_races(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return all races, enriched with the circuit name and location."""
    return join_dimension_with_defaults(
        races, circuits, ["circuit_id"], UNKNOWN_CIRCUIT
    ).select(
        "race_id",
        "year",
        "round",
        "race_name",
        "race_date",
        "race_time",
        "circuit_id",
        *UNKNOWN_CIRCUIT,
    )


def fact_race_results(results: DataFrame) -> DataFrame:
    """Return one row per race result, including rows with unmatched dimension keys."""
    return results.drop("number", "time", "loaded_at")


def fact_lap_times(laps: DataFrame) -> DataFrame:
    """Return one row per race, driver and lap. Outliers are kept; missing laps are not imputed."""
    return laps.drop("loaded_at")


def fact_pit_stops(stops: DataFrame) -> DataFrame:
    """Return one row per race, driver and pit stop, regardless of duration."""
    return stops.drop("loaded_at")


def with_driver_name(df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add ``driver_name``, defaulting to an empty string for unmatched drivers."""
    return join_dimension_with_defaults(df, drivers, ["driver_id"], {"driver_name": ""})


def join_races(df: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    """Inner join to ``races`` on ``race_id``, adding the given race columns."""
    return join_dimension(df, races.select("race_id", *columns), ["race_id"])
