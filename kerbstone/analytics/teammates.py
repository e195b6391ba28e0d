"""Teammate analytics. Teammates are drivers who raced for the same team in the same race."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import TILE_SIDE, join_dimension, tiled_join
from kerbstone.session import run_concurrently
from kerbstone.sources.scratch import ScratchSpace, checkpoint_reliably

LINEUP_KEY = ("race_id", "constructor_id")


def aggregate_placed_results(
    results: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the best position and total points per group and driver, ignoring unplaced results."""
    return (
        results.filter("position_order > 0")
        .groupBy(*group_cols, "driver_id")
        .agg(
            F.min("position_order").alias("position_order"),
            F.sum("points").alias("points"),
        )
    )


def with_rival_counts(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each entry's group ``size`` and the number of entries ``ahead`` of and ``behind`` it.

    Counts are aggregated by position (at most 255 per group), which avoids a pairwise self-join.
    """
    group_window = Window.partitionBy(*group_cols)
    position_counts = (
        entries.groupBy(*group_cols, "position_order")
        .count()
        .withColumn(
            "through", F.sum("count").over(group_window.orderBy("position_order"))
        )
        .withColumn("size", F.sum("count").over(group_window))
        .selectExpr(
            *group_cols,
            "position_order",
            "size",
            "through - count AS ahead",
            "size - through AS behind"
        )
    )
    return join_dimension(entries, position_counts, [*group_cols, "position_order"])


def head_to_head(results: DataFrame) -> DataFrame:
    """Compute each teammate pair's head-to-head record over their shared races, per team."""
    entries = checkpoint_reliably(aggregate_placed_results(results, LINEUP_KEY))
    left = entries.toDF(*LINEUP_KEY, "driver_a", "a_place", "a_points")
    right = entries.toDF(*LINEUP_KEY, "driver_b", "b_place", "b_points")
    return (
        tiled_join(left, right, LINEUP_KEY, "driver_a", "driver_b")
        .filter("driver_a < driver_b")
        .groupBy("constructor_id", "driver_a", "driver_b")
        .agg(
            F.count("*").alias("shared_races"),
            F.expr("count_if(a_place < b_place) AS a_ahead"),
            F.expr("count_if(b_place < a_place) AS b_ahead"),
            F.sum("a_points").alias("a_points"),
            F.sum("b_points").alias("b_points"),
        )
    )


def teammate_groups(results: DataFrame) -> DataFrame:
    """Find connected components of the teammate graph and count each driver's direct teammates.

    Each line-up contributes one edge per member, linking that member to its lowest driver id.
    """
    spark = results.sparkSession
    with ScratchSpace(spark) as scratch:
        memberships = results.select(*LINEUP_KEY, "driver_id").distinct()
        lineups = memberships.groupBy(*LINEUP_KEY).agg(
            F.count("*").alias("size"), F.min("driver_id").alias("anchor")
        )
        memberships = scratch.save(join_dimension(memberships, lineups, LINEUP_KEY))
        components, counts = run_concurrently(
            spark,
            [
                lambda: connected_components(
                    memberships.select("driver_id", "anchor"), scratch
                ),
                lambda: scratch.save(_teammate_counts(memberships, scratch)),
            ],
        )
        driver_groups = counts.join(
            components.toDF("driver_id", "lowest"), "driver_id", "left"
        )
        driver_groups = driver_groups.withColumn(
            "group_id", F.coalesce("lowest", "driver_id")
        )
        group_sizes = driver_groups.groupBy("group_id").agg(
            F.count("*").alias("group_size")
        )
        enriched = join_dimension(driver_groups, group_sizes, ["group_id"])
        return checkpoint_reliably(
            enriched.select("driver_id", "group_id", "group_size", "teammates")
        )


def _teammate_counts(memberships: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Count each driver's distinct teammates without generating driver pairs for large line-ups.

    Drivers with the same set of large line-ups form a cohort. They share the same teammates in
    those line-ups, so the count is computed once per cohort by summing cohort sizes. Driver pairs
    are generated only for small line-ups, and are skipped if they also share a large one.
    """
    is_large = F.col("size") > TILE_SIDE
    # Fingerprint each driver's set of line-ups with two hash sums to avoid collecting the set.
    hashes = (
        F.xxhash64(F.lit(seed), *LINEUP_KEY).cast("decimal(20)") for seed in range(2)
    )
    cohort_id = F.concat_ws("/", *map(F.sum, hashes)).alias("cohort")
    cohorts = scratch.save(
        memberships.filter(is_large).groupBy("driver_id").agg(cohort_id)
    )
    lineup_cohorts = scratch.save(
        join_dimension(memberships.filter(is_large), cohorts, ["driver_id"])
        .groupBy(*LINEUP_KEY, "cohort")
        .count()
    )
    other_cohorts = lineup_cohorts.toDF(*LINEUP_KEY, "other", "members")
    cohort_pairs = scratch.save(
        tiled_join(lineup_cohorts, other_cohorts, LINEUP_KEY, "cohort", "other")
        .select("cohort", "other", "members")
        .distinct()
    )
    teammates_per_cohort = cohort_pairs.groupBy("cohort").agg(
        (F.sum("members") - 1).alias("teammates")
    )

    small_lineups = memberships.filter(~is_large).select(*LINEUP_KEY, "driver_id")
    pairs = (
        small_lineups.join(small_lineups.toDF(*LINEUP_KEY, "mate"), list(LINEUP_KEY))
        .drop(*LINEUP_KEY)
        .distinct()
    )
    pairs = join_dimension(pairs, cohorts, ["driver_id"], "left")
    pairs = join_dimension(pairs, cohorts.toDF("mate", "other"), ["mate"], "left")
    return (
        join_dimension(pairs, cohort_pairs, ["cohort", "other"], "left_anti")
        .selectExpr("driver_id", "bigint(driver_id != mate) AS teammates")
        .union(
            join_dimension(cohorts, teammates_per_cohort, ["cohort"]).select(
                "driver_id", "teammates"
            )
        )
        .groupBy("driver_id")
        .agg(F.sum("teammates").alias("teammates"))
    )
