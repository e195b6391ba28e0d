"""PageRank over teammate head-to-head results: beating a strong teammate counts for more.

In each iteration a driver passes most of their score to the teammates who beat them, in proportion
to the losses. The rest, or all of it if they are unbeaten, is spread uniformly over all drivers.

This teleport score is the same for all drivers, so it is stored in one virtual node whose edges are
the sum of all drivers' edges. An iteration is then one join and one sum, with no total to collect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.analytics.teammates import (
    LINEUP_KEY,
    aggregate_placed_results,
    with_rival_counts,
)
from kerbstone.operators.frames import create_literal_df
from kerbstone.operators.joins import broadcast_if_small, join_dimension
from kerbstone.sources.scratch import ScratchSpace, checkpoint_reliably

ITERATIONS = 20
DAMPING = 0.85

# Line-ups up to this size are self-joined to enumerate their duels.
MAX_SMALL_LINEUP_SIZE = 16

# Virtual node that holds the teleport score. Real ids are never negative.
_ALL_DRIVERS_NODE = -1

# The iterations between two checkpoints reuse one shuffle of the edges.
_ITERATIONS_PER_CHECKPOINT = 5


def dominance_rank(
    results: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    max_small_lineup_size: int = MAX_SMALL_LINEUP_SIZE,
) -> DataFrame:
    """Compute a PageRank score for every placed driver; the scores sum to 1.

    Duels in small line-ups are aggregated into one edge per (loser, winner) pair. Larger line-ups
    get the same sums from running totals over finishing positions, which avoids the self-join.
    """
    spark = results.sparkSession
    with ScratchSpace(spark) as scratch:
        entries = scratch.save(
            with_rival_counts(
                aggregate_placed_results(results, LINEUP_KEY).drop("points"), LINEUP_KEY
            )
        )
        drivers = scratch.save(
            entries.groupBy("driver_id")
            .agg(F.sum("behind").alias("duels_won"), F.sum("ahead").alias("duels_lost"))
            .withColumn("per_defeat", F.try_divide(F.lit(damping), "duels_lost"))
        )
        num_drivers = max(drivers.count(), 1)
        entries = join_dimension(
            entries, drivers.select("driver_id", "per_defeat"), ["driver_id"]
        )
        large_lineups = entries.filter(f"size > {max_small_lineup_size}")
        large_lineups = None if large_lineups.isEmpty() else scratch.save(large_lineups)
        teleport_edges = drivers.selectExpr(
            "driver_id",
            f"{_ALL_DRIVERS_NODE}L AS winner",
            f"if(duels_lost = 0, 1, 1 - {damping}d) / {num_drivers} AS weight",
        )
        edges = scratch.save(
            _build_duel_edges(entries.filter(f"size <= {max_small_lineup_size}")).union(
                teleport_edges
            )
        )
        virtual_node_edges = _propagate_scores(
            drivers.selectExpr("driver_id", "1d AS score"), edges, large_lineups
        )
        virtual_node_edges = virtual_node_edges.selectExpr(
            f"{_ALL_DRIVERS_NODE}L", "*"
        ).toDF(*edges.columns)
        edges = edges.union(scratch.save(virtual_node_edges))

        initial_row = {"driver_id": _ALL_DRIVERS_NODE, "score": 1 / num_drivers}
        scores = create_literal_df(
            spark, [initial_row], "driver_id bigint, score double"
        )
        for remaining in reversed(range(iterations)):
            if large_lineups is not None:
                # Large line-ups read the scores twice; checkpoint so the plan doesn't double each iteration.
                scores = checkpoint_reliably(
                    _propagate_scores(
                        broadcast_if_small(scores, num_drivers), edges, large_lineups
                    )
                )
            elif remaining % _ITERATIONS_PER_CHECKPOINT:
                scores = _propagate_scores(scores, edges)
            else:
                scores = checkpoint_reliably(_propagate_scores(scores, edges))

        teleport_score = (
            scores.filter(f"driver_id = {_ALL_DRIVERS_NODE}").select("score").scalar()
        )
        score = (F.zeroifnull("score") + teleport_score).alias("score")
        ranked = drivers.join(scores, "driver_id", "left")
        return checkpoint_reliably(
            ranked.select("driver_id", score, "duels_won", "duels_lost")
        )


def _build_duel_edges(entries: DataFrame) -> DataFrame:
    """Build loser-to-``winner`` edges, whose ``weight`` is the fraction of score transferred."""
    winners = entries.selectExpr(
        *LINEUP_KEY, "driver_id AS winner", "position_order AS winning_place"
    )
    duels = entries.join(winners, list(LINEUP_KEY)).filter(
        "winning_place < position_order"
    )
    return duels.groupBy("driver_id", "winner").agg(F.sum("per_defeat").alias("weight"))


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, large_lineups: DataFrame | None = None
) -> DataFrame:
    """Run one PageRank iteration. A node with no incoming contributions may have no row."""
    contributions = join_dimension(edges, scores, ["driver_id"]).selectExpr(
        "winner AS driver_id", "weight * score AS score"
    )
    if large_lineups is not None:
        contributions = contributions.union(
            _large_lineup_contributions(large_lineups, scores)
        )
    return contributions.groupBy("driver_id").agg(F.expr("sum(score) AS score"))


def _large_lineup_contributions(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum the contributions to each entry from those that finished behind it in its line-up."""
    position_key = [*LINEUP_KEY, "position_order"]
    behind_window = (
        Window.partitionBy(*LINEUP_KEY)
        .orderBy(F.desc("position_order"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    contributions = (
        join_dimension(entries, scores, ["driver_id"], "left")
        .groupBy(*position_key)
        .agg(F.expr("sum(score * per_defeat) AS stake"))
        .select(*position_key, F.sum("stake").over(behind_window).alias("score"))
    )
    return join_dimension(entries, contributions, position_key).select(
        "driver_id", "score"
    )
