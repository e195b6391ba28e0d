"""Rating and prediction queries over a folder of raw tables. The input folder is never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.learning import dominance, effects, lap_time, podium, ratings, tiers
from kerbstone.schema import LAP_TIMES, PIT_STOPS, RACES, RESULTS
from kerbstone.sources.scratch import checkpoint_reliably
from kerbstone.sources.warehouse import Warehouse

FIRST_SCORED_YEAR = 2023


def _read_results(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.open(spark, folder).current(RESULTS, through="points")


def driver_dominance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a PageRank score that compares drivers across eras by the teammates they beat."""
    return dominance.dominance_rank(_read_results(spark, folder))


def driver_season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's Elo rating before and after every season in which they had a rival."""
    races = Warehouse.open(spark, folder).current(RACES, through="year")
    return ratings.season_ratings(_read_results(spark, folder), races)


def driver_team_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each driver's and each team's effect on points per result, relative to the mean."""
    return effects.driver_team_effects(_read_results(spark, folder))


def cluster_driver_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster drivers with five or more results into four tiers by their career statistics."""
    return tiers.performance_tiers(_read_results(spark, folder))


def predict_podium(
    spark: SparkSession, folder: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on the earlier seasons, save the model, and score the starters of the later ones."""
    races = Warehouse.open(spark, folder).current(RACES, through="race_date")
    starters = checkpoint_reliably(podium.starters(_read_results(spark, folder), races))
    is_scored_year = F.col("year") >= first_scored_year
    model_table = Warehouse.fresh(spark).table(podium.MODEL)
    model_table.replace(podium.train(starters.filter(~is_scored_year)))
    return podium.score(starters.filter(is_scored_year), model_table.read())


def predict_lap_time(
    spark: SparkSession, folder: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on the earlier seasons, save the model, and predict lap times for the later ones."""
    warehouse = Warehouse.open(spark, folder)
    races = warehouse.current(RACES, through="year")
    stops = warehouse.current(PIT_STOPS, through="lap")
    training_laps, scoring_laps = lap_time.split_at_year(
        warehouse.raw(LAP_TIMES), races, first_scored_year
    )
    model_table = Warehouse.fresh(spark).table(lap_time.MODEL_TABLE)
    model_table.replace(lap_time.train(lap_time.build_examples(training_laps, stops)))
    return lap_time.score(
        lap_time.build_examples(scoring_laps, stops), model_table.read()
    )
