"""Skew-safe operators return the same rows as their built-in Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbstone import crosscheck
from kerbstone.catalog import QUERIES
from kerbstone.operators import ordered
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import TILE_SIDE, join_dimension, tiled_join
from kerbstone.operators.ranking import order_statistics, with_rank
from kerbstone.operators.versions import get_latest_versions
from kerbstone.schema import RESULTS
from kerbstone.sources.scratch import ScratchSpace
from kerbstone.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_final_plan, rows_of, run_sql, settings
from tests.samples import seconds_after_noon, make_df, write_tables

NO_BROADCAST_AND_SMALL_TASKS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

SCANS = {
    "before": ordered.preceding_sum("value"),
    "total": ordered.group_sum("value"),
    "first": ordered.first("value"),
    "previous": ordered.previous("value"),
    "following": ordered.following("value"),
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, half of which share one key."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 101) AS key",
        "pmod(hash(id), 40) * 9000L AS value",
    )


def test_deduplication_keeps_latest_load_and_breaks_ties_by_content(spark):
    versions = [
        {"result_id": 1, "points": 18},
        {"result_id": 1, "points": 10, "loaded_at": seconds_after_noon(1)},
        {"result_id": 2, "points": 18},
        {"result_id": 2, "points": 25},
        {"result_id": 3, "points": 9, "number": None},
        {"result_id": 3, "points": 1, "number": 0},
    ]
    for input_rows in (versions, versions[::-1]):
        latest_df = get_latest_versions(
            make_df(spark, "raw_results", *input_rows), RESULTS
        )
        assert rows_of(latest_df, "result_id", "points") == [(1, 10), (2, 25), (3, 1)]


@pytest.mark.parametrize("last", ["result_id", "constructor_id", "position", "points"])
def test_pruning_trailing_columns_preserves_remaining_values(
    spark, crowded_tables, last
):
    warehouse = Warehouse(spark, crowded_tables)
    pruned_df = warehouse.current(RESULTS, through=last)
    assert_same_rows(pruned_df, warehouse.current(RESULTS).select(*pruned_df.columns))


def test_dimension_join_splits_skewed_key_unlike_plain_join(spark, lopsided):
    counts_df = lopsided.groupBy("key").count()
    with settings(spark, NO_BROADCAST_AND_SMALL_TASKS):
        plain_df = lopsided.join(counts_df, "key")
        skew_safe_df = join_dimension(lopsided, counts_df, ["key"])
        assert "skew=true" not in get_final_plan(plain_df)
        assert "skew=true" in get_final_plan(skew_safe_df.groupBy("key").sum())
    assert_same_rows(skew_safe_df, plain_df)


def test_dimension_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        join_dimension(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_tiled_join_emits_each_match_once(spark):
    df = spark.range(3 * TILE_SIDE + 50).selectExpr(
        "greatest(50 - id, 0) div 3 AS key", "id"
    )
    left_df = df.toDF("key", "a").filter("a % 5 > 0")
    right_df = df.toDF("key", "b")
    assert_same_rows(
        tiled_join(left_df, right_df, ["key"], "a", "b"), left_df.join(right_df, "key")
    )


def test_block_scans_match_window_functions(lopsided):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = lopsided.withColumns(
        {name: scan.over("value", window) for name, scan in SCANS.items()}
    )
    actual_df = ordered.scan_blocks(
        lopsided, ["key"], ["id"], F.expr("id div 70"), **SCANS
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "name",
    [
        "lap_gaps_to_leader",
        "driver_version_history",
        "result_corrections",
        "raw_duplicate_keys",
        "mart_lap_time_analysis",
        "pit_stop_time_loss",
        "refresh_lap_summary",
    ],
)
def test_queries_match_reference_sql_on_skewed_data(spark, crowded_tables, name):
    expected = run_sql(crowded_tables, crosscheck.load_statements()[name])
    assert_same_rows(QUERIES[name](spark, crowded_tables), expected)


def test_season_summary_uses_skew_join_for_skewed_race(spark, tmp_path):
    results = [
        {"result_id": n, "driver_id": n, "race_id": n % 2 * (n % 200)}
        for n in range(6000)
    ]
    races = [{"race_id": n} for n in range(200)]
    data_dir = write_tables(tmp_path, raw_results=results, raw_races=races)
    with settings(spark, NO_BROADCAST_AND_SMALL_TASKS):
        assert "skew=true" in get_final_plan(
            QUERIES["mart_season_summary"](spark, data_dir)
        )


def test_with_rank_matches_window_rank(lopsided):
    sort_keys = [-F.col("value"), F.col("id") % 3]
    expected_df = lopsided.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy(*sort_keys))
    )
    assert_same_rows(
        with_rank(lopsided, ["key"], sort_keys, block_width=20_000), expected_df
    )


def test_order_statistics_computes_exact_median(lopsided):
    expected_df = lopsided.groupBy("key").agg(
        F.count("*"), F.min("value"), F.median("value")
    )
    actual_df = order_statistics(lopsided, ["key"], "value")
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))


def test_connected_components_converges_on_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1400), 400)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *[(5001, 5002), (5002, 5003), (5003, 5001), (5003, 5002), (6000, 6000)],
    ]
    components = [
        range(301),
        range(1000, 1400),
        [*range(2000, 2200), 2999],
        [5001, 5002, 5003],
    ]
    with ScratchSpace(spark) as scratch:
        actual_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        assert rows_of(actual_df) == [
            (node, nodes[0]) for nodes in components for node in nodes[1:]
        ]
