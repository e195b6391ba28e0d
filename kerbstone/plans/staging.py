"""Staging models: deduplicate raw rows to their latest version, then rename and derive columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone import schema
from kerbstone.operators.versions import get_latest_versions

# SQL expressions for the columns that staging derives or renames.
DERIVED = {
    "driver_name": "concat_ws(' ', forename, surname)",
    "constructor_name": "name",
    "circuit_name": "name",
    "race_name": "name",
    "lap_seconds": "milliseconds / 1000",
    "pit_stop_seconds": "milliseconds / 1000",
}


def stg_drivers(raw: DataFrame) -> DataFrame:
    """Return the latest row per driver, adding the ``driver_name`` used in reports."""
    return get_latest_versions(raw, schema.DRIVERS).select(
        "driver_id",
        "driver_ref",
        "number",
        "code",
        "forename",
        "surname",
        F.expr(DERIVED["driver_name"]).alias("driver_name"),
        "dob",
        "nationality",
        "url",
        "loaded_at",
    )


def stg_constructors(raw: DataFrame) -> DataFrame:
    """Return the latest row per constructor."""
    return get_latest_versions(raw, schema.CONSTRUCTORS).withColumnRenamed(
        "name", "constructor_name"
    )


def stg_circuits(raw: DataFrame) -> DataFrame:
    """Return the latest row per circuit."""
    return get_latest_versions(raw, schema.CIRCUITS).withColumnRenamed(
        "name", "circuit_name"
    )


def stg_races(raw: DataFrame) -> DataFrame:
    """Return the latest row per race, even if its versions span multiple year partitions."""
    return get_latest_versions(raw, schema.RACES).withColumnRenamed("name", "race_name")


def stg_results(raw: DataFrame) -> DataFrame:
    """Return the latest row per result. A driver may have multiple results in one race."""
    return get_latest_versions(raw, schema.RESULTS)


def stg_qualifying(raw: DataFrame) -> DataFrame:
    """Return the latest row per qualifying entry. Session times remain strings."""
    return get_latest_versions(raw, schema.QUALIFYING)


def stg_lap_times(raw: DataFrame) -> DataFrame:
    """Return the latest row per race, driver and lap, adding ``lap_seconds``."""
    return _stage_with_seconds(raw, schema.LAP_TIMES, "lap_seconds")


def stg_pit_stops(raw: DataFrame) -> DataFrame:
    """Return the latest row per race, driver and stop, adding ``pit_stop_seconds``."""
    return _stage_with_seconds(raw, schema.PIT_STOPS, "pit_stop_seconds")


def _stage_with_seconds(
    raw: DataFrame, entity: schema.Entity, column_name: str
) -> DataFrame:
    seconds = F.expr(DERIVED[column_name]).alias(column_name)
    return get_latest_versions(raw, entity).select(
        *entity.columns, seconds, "loaded_at"
    )
