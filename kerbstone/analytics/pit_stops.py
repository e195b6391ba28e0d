"""Pit stop analytics: team rankings, time lost per stop, and stint pace.

Arrays are collected per car and race, so they are bounded by 256 stops and 65,536 laps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import exact_slope, median_of_sorted
from kerbstone.operators.ranking import INTEGER_BLOCK_WIDTH, order_statistics, with_rank
from kerbstone.plans.star import join_races
from kerbstone.schema import RACE_DRIVER_KEY
from kerbstone.sources.scratch import checkpoint_reliably


def stop_laps(stops: DataFrame) -> DataFrame:
    """Collect each car's distinct in-laps (laps that ended with a pit stop)."""
    return stops.groupBy(*RACE_DRIVER_KEY).agg(F.collect_set("lap").alias("stop_laps"))


def with_stop_laps(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the car's ``stop_laps`` to each lap, or an empty array if it never stopped."""
    joined = laps.join(stop_laps(stops), list(RACE_DRIVER_KEY), "left")
    return joined.withColumn("stop_laps", F.expr("coalesce(stop_laps, array())"))


def rank_teams_by_median_stop(
    stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Rank teams per season by median stop time, which is robust to outliers like long repairs."""
    teams = results.groupBy(*RACE_DRIVER_KEY).agg(
        F.min_by("constructor_id", "result_id").alias("constructor_id")
    )
    team_stops = join_races(stops.join(teams, list(RACE_DRIVER_KEY)), races, "year")
    medians = order_statistics(
        team_stops, ["year", "constructor_id"], "milliseconds"
    ).toDF("year", "constructor_id", "stops_count", "fastest_ms", "median_ms")
    return with_rank(
        checkpoint_reliably(medians),
        ["year"],
        [F.col("median_ms")],
        INTEGER_BLOCK_WIDTH,
    )


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Split each car's race into stints at its stops, and compute their pace and lap time drift.

    An in-lap ends its stint. It is excluded from the drift because it includes the pit stop time.
    """
    stint = F.expr("1 + size(filter(stop_laps, stopped -> stopped < lap))")
    drift = exact_slope(
        "milliseconds", "lap", where="NOT array_contains(stop_laps, lap)"
    )
    return (
        with_stop_laps(laps, stops)
        .withColumn("stint", stint)
        .groupBy(*RACE_DRIVER_KEY, "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count("*").alias("laps_count"),
            F.min("milliseconds").alias("best_lap_ms"),
            F.avg("milliseconds").alias("avg_lap_ms"),
            drift.alias("drift_ms_per_lap"),
        )
    )


def time_loss(stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Compute each stop's time loss (in-lap plus out-lap minus two normal laps) and positions lost.

    A normal lap is the car's median lap time, excluding in-laps and out-laps.
    """
    stops_per_car = stops.groupBy(*RACE_DRIVER_KEY).agg(
        F.expr("collect_list(struct(stop, lap)) AS stops")
    )
    laps_per_car = laps.groupBy(*RACE_DRIVER_KEY).agg(
        F.expr(
            "collect_list(struct(lap, milliseconds, int(position) AS position)) AS laps"
        )
    )
    is_normal_lap = "l -> NOT (array_contains(stopped, l.lap) OR array_contains(stopped, l.lap - 1))"
    return (
        stops_per_car.withColumn("stopped", F.col("stops.lap"))
        .join(laps_per_car, list(RACE_DRIVER_KEY), "left")
        .withColumn(
            "normal", F.expr(f"sort_array(filter(laps, {is_normal_lap}).milliseconds)")
        )
        .withColumn("normal_lap_ms", median_of_sorted("normal"))
        .withColumn("timing", F.expr("map_from_arrays(laps.lap, laps)"))
        .selectExpr(*RACE_DRIVER_KEY, "normal_lap_ms", "timing", "inline(stops)")
        .selectExpr(
            *RACE_DRIVER_KEY,
            "stop",
            "lap",
            "timing[lap].milliseconds AS in_lap_ms",
            "timing[lap + 1].milliseconds AS out_lap_ms",
            "normal_lap_ms",
            "in_lap_ms + out_lap_ms - 2 * normal_lap_ms AS loss_ms",
            "timing[lap + 1].position - timing[lap - 1].position AS places_lost",
        )
    )
