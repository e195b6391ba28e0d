"""Estimates the separate effects of driver and team on points scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace, checkpoint_reliably

ITERATIONS = 10

# Ridge penalty: shrinks each effect toward 0, equivalent to adding this many average results.
SHRINKAGE = 5

_ITERATIONS_PER_SAVE = 2


def driver_team_effects(
    results: DataFrame, iterations: int = ITERATIONS, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Fit points = mean + driver effect + team effect by alternating ridge regression.

    The results are pre-aggregated to one row per driver and team, so the iterations never rescan
    them.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with ScratchSpace(results.sparkSession) as scratch:
        pair_totals = scratch.save(
            results.groupBy("driver_id", "constructor_id").agg(
                F.count("*").alias("results"), F.sum("points").alias("points")
            )
        )
        mean = pair_totals.agg(F.sum("points") / F.sum("results")).first()[0] or 0.0
        residual_sum = F.sum(
            F.col("points") - F.col("results") * (mean + F.col("effect"))
        )
        aggregations = [
            F.sum("results").alias("entries"),
            (residual_sum / (F.sum("results") + shrinkage)).alias("effect"),
        ]
        with_team_effects = pair_totals.withColumn("effect", F.lit(0.0))
        for remaining in reversed(range(iterations)):
            driver_effects = with_team_effects.groupBy("driver_id").agg(*aggregations)
            if remaining % _ITERATIONS_PER_SAVE == 0:
                driver_effects = scratch.save(driver_effects)
            team_effects = (
                join_dimension(pair_totals, driver_effects, ["driver_id"])
                .groupBy("constructor_id")
                .agg(*aggregations)
            )
            with_team_effects = join_dimension(
                pair_totals, team_effects, ["constructor_id"]
            )
        effects = driver_effects.select(F.lit("driver"), "*").union(
            team_effects.select(F.lit("constructor"), "*")
        )
        return checkpoint_reliably(
            effects.toDF("entity", "entity_id", "entries", "effect")
        )
