"""Elo ratings updated once per season from pairwise comparisons (duels) of all cars in a race."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.analytics.teammates import aggregate_placed_results, with_rival_counts
from kerbstone.operators.frames import create_literal_df
from kerbstone.operators.joins import (
    broadcast_if_small,
    join_dimension,
    join_dimension_with_defaults,
)
from kerbstone.plans.star import join_races
from kerbstone.sources.files import Location
from kerbstone.sources.scratch import ScratchSpace, new_work_folder

INITIAL_RATING = 1500.0
SEASON_K_FACTOR = 200

_RATINGS_SCHEMA = "year int, driver_id bigint, duels bigint, rating_before double, rating_after double"

# Caps a season's partition count by its size, so a small season runs in one task without shuffles.
_CARS_PER_TASK = 20_000

_BAND_WIDTH = 100
_CHEBYSHEV_NODES = [math.cos((2 * index + 1) * math.pi / 24) for index in range(12)]


def season_ratings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return each driver's rating before and after every year in which they had a duel.

    A season adds ``SEASON_K_FACTOR`` times the mean of actual minus expected score per duel.
    Seasons depend on each other, so they run sequentially, each as a distributed job. Duels are
    never materialised: actual scores come from position counts, expected ones from the field's
    ratings. A rating is written once, to the partition for the driver's next season, so each
    season reads only its own partition.
    """
    spark = results.sparkSession
    history_folder = new_work_folder(spark)
    with ScratchSpace(spark) as scratch:
        entries = scratch.save(
            _build_entries(results, races).hint("rebalance", "year"), split_by="year"
        )
        for year, num_entries in sorted(entries.groupBy("year").count().collect()):
            prior_ratings = _read_ratings(history_folder / f"next_year={year}")
            ratings = broadcast_if_small(
                prior_ratings.selectExpr("driver_id", "rating_after AS rating"),
                num_entries,
            )
            season_entries = entries.filter(f"year = {year}").coalesce(
                math.ceil(num_entries / _CARS_PER_TASK)
            )
            rated_entries = join_dimension_with_defaults(
                season_entries, ratings, ["driver_id"], {"rating": INITIAL_RATING}
            )
            rival_ratings = broadcast_if_small(
                _approximate_rival_ratings(rated_entries),
                num_entries * len(_CHEBYSHEV_NODES),
            )
            updated_ratings = _update_ratings(
                join_dimension(rated_entries, rival_ratings, ["race_id"])
            )
            updated_ratings.write.parquet(
                history_folder.path, mode="append", partitionBy="next_year"
            )
    return _read_ratings(history_folder)


def _read_ratings(folder: Location) -> DataFrame:
    if not folder.exists():
        return create_literal_df(folder.spark, [], _RATINGS_SCHEMA)
    return folder.spark.read.schema(_RATINGS_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )


def _build_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return every entry that has rivals, with its field ``size``, ``score`` and ``next_year``."""
    placed_results = with_rival_counts(
        aggregate_placed_results(results, ["race_id"]).drop("points"), ["race_id"]
    )
    entries = join_races(placed_results.filter("size > 1"), races, "year").selectExpr(
        "year",
        "race_id",
        "driver_id",
        "size",
        "(size - 1 + behind - ahead) / 2 AS score",
    )
    next_year = F.lead("year").over(Window.partitionBy("driver_id").orderBy("year"))
    driver_seasons = (
        entries.select("driver_id", "year")
        .distinct()
        .withColumn("next_year", next_year)
    )
    return join_dimension(entries, driver_seasons, ["driver_id", "year"])


def _approximate_rival_ratings(rated_entries: DataFrame) -> DataFrame:
    """Approximate a field of any size with twelve weighted ``rival`` ratings per 100-point band.

    Each car's weight is split over its band's Chebyshev nodes by Lagrange interpolation. The Elo
    curve is smooth enough that expected scores match those of the full field up to rounding error.
    """
    half_width = _BAND_WIDTH // 2
    nodes_sql = f"array({', '.join(f'{node}d' for node in _CHEBYSHEV_NODES)})"
    centre_sql = f"rint(rating / {_BAND_WIDTH}) * {_BAND_WIDTH}"
    distance_sql = f"(rating - {centre_sql}) / {half_width} AS distance"
    weight_sql = f"aggregate({nodes_sql}, 1d, (p, n) -> if(n = node, p, p * (distance - n) / (node - n)))"
    return (
        rated_entries.selectExpr(
            "race_id",
            f"{centre_sql} AS centre",
            distance_sql,
            f"explode({nodes_sql}) AS node",
        )
        .groupBy("race_id", F.expr(f"centre + node * {half_width} AS rival"))
        .agg(F.expr(f"sum({weight_sql}) AS cars"))
    )


def _update_ratings(matchups: DataFrame) -> DataFrame:
    """Update ratings from one row per car and rival rating, whose ``cars`` sum to ``size``.

    A field includes the car itself, which accounts for half a point of the expected score.
    """
    residual_sql = "(score + 0.5d) / size - 1 / (1 + pow(10, (rival - rating) / 400))"
    return (
        matchups.groupBy(
            "year", "driver_id", "next_year", F.col("rating").alias("rating_before")
        )
        .agg(
            F.expr("bigint(rint(sum(cars * (size - 1) / size))) AS duels"),
            F.expr(f"sum(cars * ({residual_sql})) AS surplus"),
        )
        .withColumn(
            "rating_after",
            F.expr(f"rating_before + {SEASON_K_FACTOR} * surplus / duels"),
        )
        .drop("surplus")
    )
