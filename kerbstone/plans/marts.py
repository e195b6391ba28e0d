"""The five data marts. Facts are aggregated by id first to keep the dimension joins small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import join_dimension_with_defaults
from kerbstone.plans.star import join_races, with_driver_name
from kerbstone.schema import RACE_DRIVER_KEY

# Results with no finishing position (position_order 0) count as podiums and points finishes.
WIN = "position_order = 1"
PODIUM = "position_order <= 3"
POINTS_FINISH = "position_order <= 10"

PERFORMANCE_MEASURES = {
    "race_entries": "count(*)",
    "total_points": "sum(points)",
    "avg_points_per_race": "avg(points)",
    "wins": f"count_if({WIN})",
    "podiums": f"count_if({PODIUM})",
    "points_finishes": f"count_if({POINTS_FINISH})",
    "avg_finish_position": "avg(nullif(position_order, 0))",
}

# Default dimension values for laps and pit stops with no matching race.
UNKNOWN_RACE = {"year": 0, "race_name": "", "circuit_name": "", "country": ""}


def mart_driver_performance(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate career totals per driver."""
    return _aggregate_performance(results, drivers, "driver_id", "driver_name")


def mart_constructor_performance(
    results: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Aggregate all-time totals per team. Each car counts as an entry, so the mean is per car."""
    totals = _aggregate_performance(
        results, constructors, "constructor_id", "constructor_name"
    )
    return totals.drop("avg_finish_position")


def _aggregate_performance(
    results: DataFrame, dimension: DataFrame, key: str, name_col: str
) -> DataFrame:
    totals = results.groupBy(key).agg(
        *(F.expr(sql).alias(name) for name, sql in PERFORMANCE_MEASURES.items())
    )
    defaults = {name_col: "", "nationality": ""}
    return join_dimension_with_defaults(totals, dimension, [key], defaults).select(
        key, *defaults, *PERFORMANCE_MEASURES
    )


def mart_lap_time_analysis(
    laps: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute lap count and best, mean and slowest lap time per season, race and driver name."""
    return _aggregate_timings(laps, races, drivers).withColumnsRenamed(
        {
            "count": "laps_count",
            "least": "best_lap_seconds",
            "mean": "avg_lap_seconds",
            "greatest": "slowest_lap_seconds",
        }
    )


def mart_pit_stop_efficiency(
    stops: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute stop count and fastest, mean and slowest stop per season, race and driver name."""
    return _aggregate_timings(stops, races, drivers).withColumnsRenamed(
        {
            "count": "pit_stops_count",
            "least": "fastest_pit_stop_seconds",
            "mean": "avg_pit_stop_seconds",
            "greatest": "slowest_pit_stop_seconds",
        }
    )


def _aggregate_timings(
    timings: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Aggregate durations by name rather than id, so entities with the same name are merged.

    Integer milliseconds are summed before dividing, which makes the mean independent of row order.
    """
    race_driver_stats = timings.groupBy(*RACE_DRIVER_KEY).agg(
        F.count("*").alias("count"),
        F.min("milliseconds").alias("least"),
        F.sum("milliseconds").alias("total"),
        F.max("milliseconds").alias("greatest"),
    )
    enriched_df = with_driver_name(
        join_dimension_with_defaults(
            race_driver_stats, races, ["race_id"], UNKNOWN_RACE
        ),
        drivers,
    )
    return enriched_df.groupBy(*UNKNOWN_RACE, "driver_name").agg(
        F.sum("count").alias("count"),
        (F.min("least") / 1000).alias("least"),
        (F.sum("total") / F.sum("count") / 1000).alias("mean"),
        (F.max("greatest") / 1000).alias("greatest"),
    )


def mart_season_summary(
    races: DataFrame, results: DataFrame, fill_defaults: bool = True
) -> DataFrame:
    """Aggregate races, distinct drivers and teams, points, wins and podiums per season.

    With ``fill_defaults``, a race without results is treated as having one all-zero result, which
    adds driver 0, team 0 and a podium. The season totals are adjusted directly: an outer join from
    races to results would be equivalent, but Spark could not split its skewed partitions.
    """
    result_totals = (
        join_races(results, races, "year")
        .groupBy("year")
        .agg(
            F.expr("count(DISTINCT race_id) AS races_played"),
            F.expr("count(DISTINCT driver_id) AS drivers"),
            F.expr("count(DISTINCT constructor_id) AS teams"),
            F.expr("count_if(driver_id = 0) AS of_driver_0"),
            F.expr("count_if(constructor_id = 0) AS of_team_0"),
            F.expr("sum(points) AS points"),
            F.expr(f"count_if({WIN}) AS wins"),
            F.expr(f"count_if({PODIUM}) AS podiums"),
        )
    )
    race_counts = races.groupBy("year").agg(F.expr("count(*) AS races_count"))
    default_result_count = (
        F.expr("races_count - races_played") if fill_defaults else F.lit(0)
    )
    return (
        race_counts.join(result_totals, "year", "left")
        .fillna(0)
        .withColumn("blanks", default_result_count)
        .selectExpr(
            "year",
            "races_count",
            "drivers + int(blanks > 0 AND of_driver_0 = 0) AS drivers_count",
            "teams + int(blanks > 0 AND of_team_0 = 0) AS constructors_count",
            "points AS total_points_awarded",
            "wins AS wins_count",
            "podiums + blanks AS podiums_count",
        )
        .orderBy("year")
    )
