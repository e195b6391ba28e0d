"""Season standings and trends. Results with no matching race have no season and are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.joins import join_dimension
from kerbstone.operators.ranking import with_rank
from kerbstone.plans.marts import WIN
from kerbstone.plans.star import join_races, with_driver_name
from kerbstone.schema import TableSpec
from kerbstone.sources.scratch import checkpoint_reliably

SEASON_SKETCHES = TableSpec(
    "marts/season_sketches",
    "year int, entries bigint, drivers binary, constructors binary",
)

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def medal_table(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rank each season's podium finishers by wins, then second places, then third places."""
    podium_cols = ("wins", "second_places", "third_places")
    counts = (
        join_races(results.filter("position_order BETWEEN 1 AND 3"), races, "year")
        .groupBy("year", "driver_id")
        .agg(
            *(
                F.expr(f"count_if(position_order = {n}) AS {name}")
                for n, name in enumerate(podium_cols, 1)
            )
        )
    )
    ranked = with_rank(
        counts, ["year"], [-F.col(name) for name in podium_cols], block_width=1
    )
    return with_driver_name(ranked, drivers).selectExpr(
        "year",
        "driver_id",
        "driver_name",
        *podium_cols,
        f"{' + '.join(podium_cols)} AS podiums",
        "place",
    )


def trends(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute race count, driver count and turnover, distinct winners and points per season."""
    driver_window = Window.partitionBy("driver_id").orderBy("year")
    season_stats = (
        join_races(results, races, "year")
        .groupBy("year", "driver_id")
        .agg(F.sum("points").alias("points"), F.bool_or(F.expr(WIN)).alias("won"))
        .withColumn("last_seen", F.lag("year").over(driver_window))
        .groupBy("year")
        .agg(
            F.count("*").alias("drivers_count"),
            F.expr("count_if(last_seen IS NULL) AS debutants"),
            F.expr("count_if(last_seen = year - 1) AS retained_drivers"),
            F.count_if("won").alias("distinct_winners"),
            F.sum("points").alias("total_points"),
        )
    )
    races_with_results = join_races(results.select("race_id").distinct(), races, "year")
    race_counts = races_with_results.groupBy("year").agg(
        F.count("*").alias("races_run")
    )
    # An unpartitioned window is safe here because there is only one row per year.
    previous_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    return race_counts.join(season_stats, "year").withColumn(
        "previous_points", F.first("total_points").over(previous_year_window)
    )


def standings(
    results: DataFrame, races: DataFrame, competitor: str = "driver_id"
) -> DataFrame:
    """Compute driver or constructor standings after every round that has results.

    Running totals are computed only for the rounds a competitor entered, then forward-filled
    across missed rounds until the next entry.
    """
    season_window = Window.partitionBy("year", competitor).orderBy("round")
    running_totals = checkpoint_reliably(
        join_races(results, races, "year", "round")
        .groupBy("year", "round", competitor)
        .agg(F.sum("points").alias("points"), F.count_if(F.expr(WIN)).alias("wins"))
        .select(
            "year",
            competitor,
            "points",
            F.col("round").alias("entered"),
            F.lead("round").over(season_window).alias("next_entered"),
            F.sum("points").over(season_window).alias("season_points"),
            F.sum("wins").over(season_window).alias("season_wins"),
        )
    )
    # Round numbers are at most 255, which bounds the size of the collected set.
    calendar = running_totals.groupBy("year").agg(
        F.collect_set("entered").alias("calendar")
    )
    fill_rounds_expr = "filter(calendar, r -> r >= entered AND (next_entered IS NULL OR r < next_entered))"
    filled_totals = (
        join_dimension(running_totals, calendar, ["year"])
        .withColumn("round", F.explode(F.expr(fill_rounds_expr)))
        .selectExpr(
            "year",
            "round",
            competitor,
            "if(round = entered, points, 0) AS round_points",
            "season_points",
            "season_wins",
        )
    )
    sort_keys = [-F.col("season_points"), -F.col("season_wins")]
    return with_rank(filled_totals, ["year", "round"], sort_keys, block_width=1)


def season_sketches(results: DataFrame, races: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of drivers and teams, a few kilobytes per season."""
    return (
        join_races(results, races, "year")
        .groupBy("year")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("driver_id", _SKETCH_BITS).alias("drivers"),
            F.hll_sketch_agg("constructor_id", _SKETCH_BITS).alias("constructors"),
        )
    )


def estimate_participant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct driver and team counts per season, per decade and overall."""
    periods_expr = "stack(3, 'season', year, 'decade', year - pmod(year, 10), 'all', 0)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("constructors")).alias(
                "constructors_estimate"
            ),
        )
    )
