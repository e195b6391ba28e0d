"""Race summaries from all four fact tables, each aggregated to one row per race before joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarise_races(
    races: DataFrame,
    results: DataFrame,
    qualifying: DataFrame,
    laps: DataFrame,
    stops: DataFrame,
) -> DataFrame:
    """Summarise each race's entries, winner, pole, best lap, lead changes and pit stops.

    Races with no fact rows are included. Ties for first place go to the row with the lowest id.
    """
    result_struct = F.struct("result_id", "driver_id", "constructor_id")
    result_stats = results.groupBy("race_id").agg(
        F.expr("count(*) AS entries"),
        F.expr("count(position) AS classified"),
        F.min(F.when(F.col("position_order") == 1, result_struct)).alias("won"),
    )
    pole_driver = F.min_by("driver_id", "qualify_id").alias("pole_driver_id")
    poles = qualifying.filter("position = 1").groupBy("race_id").agg(pole_driver)
    summary = races.selectExpr("race_id", "year", "name AS race_name")
    for facts in (
        result_stats,
        poles,
        _summarise_laps(laps),
        stops.groupBy("race_id").count(),
    ):
        summary = summary.join(facts, "race_id", "left")
    lead_changes_expr = "filter(leaders, (leader, i) -> leader != get(leaders, i - 1))"
    return summary.selectExpr(
        "race_id",
        "year",
        "race_name",
        "zeroifnull(entries) AS entries",
        "zeroifnull(classified) AS classified",
        "won.driver_id AS winner_driver_id",
        "won.constructor_id AS winner_constructor_id",
        "pole_driver_id",
        "best.milliseconds AS best_lap_ms",
        "best.driver_id AS best_lap_driver_id",
        f"coalesce(array_size({lead_changes_expr}), 0L) AS lead_changes",
        "coalesce(array_size(filter(leaders, d -> d = won.driver_id)), 0L) AS winner_laps_led",
        "zeroifnull(count) AS pit_stops_count",
    )


def _summarise_laps(laps: DataFrame) -> DataFrame:
    """Return each race's ``best`` lap and its ``leaders`` in lap order, at most one per lap."""
    return (
        laps.groupBy("race_id", "lap")
        .agg(
            F.expr("min(driver_id) FILTER (WHERE position = 1) AS leader"),
            F.expr(
                "min((milliseconds, lap, driver_id)) FILTER (WHERE milliseconds > 0) AS best"
            ),
        )
        .groupBy("race_id")
        .agg(
            F.expr("min(best) AS best"),
            F.expr(
                "collect_list((lap, leader)) FILTER (WHERE leader IS NOT NULL) AS led"
            ),
        )
        .selectExpr("race_id", "best", "sort_array(led).leader AS leaders")
    )
