"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from kerbstone.catalog import QUERIES
from kerbstone.plans.models import view
from kerbstone.schema import LAP_TIMES
from tests.comparing import get_final_plan, settings

# Queries that run as a single plan, with no intermediate materialisation.
SINGLE_PLAN_QUERIES = [
    "dim_races",
    "mart_driver_performance",
    "mart_lap_time_analysis",
    "mart_season_summary",
    "season_wins_and_podiums",
    "circuit_best_laps",
    "lap_gaps_to_leader",
    "qualifying_to_finish",
    "stint_pace",
    "pit_stop_time_loss",
    "encode_lap_events",
    "detect_slow_batches",
    "run_history",
    "ingestion_completeness",
    "raw_duplicate_keys",
    "orphan_references",
]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_avoids_forced_broadcast_cartesian_single_partition_and_python_udfs(
    spark, sample_tables, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(QUERIES[name](spark, sample_tables))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan)


def test_versions_are_partially_deduplicated_before_single_shuffle(
    spark, sample_tables
):
    after_shuffle, before_shuffle = get_final_plan(
        QUERIES["fact_lap_times"](spark, sample_tables)
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert re.search("WindowGroupLimit.*Final", after_shuffle)


def test_filter_is_pushed_down_only_if_it_cannot_expose_superseded_versions(
    spark, sample_tables
):
    laps_df = QUERIES["fact_lap_times"](spark, sample_tables).where(
        "race_id = 80 AND position = 1"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)\]", get_final_plan(laps_df)
        )[1]
    assert "EqualTo(race_id,80)" in pushed_filters and "position" not in pushed_filters


def test_top_drivers_avoids_global_sort(spark, sample_tables):
    plan = get_final_plan(QUERIES["top_drivers"](spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.fixture
def scans(spark, sample_tables):
    """Return a function that extracts scan metadata, such as ``ReadSchema``, from a query plan."""

    def get_scan_metadata(query_name, field):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_final_plan(QUERIES[query_name](spark, sample_tables))
        return " ".join(re.findall(rf"{field}: (\[.*?\]|struct<.*>)", plan))

    return get_scan_metadata


def test_counts_read_no_columns_and_estimates_read_only_key_columns(scans):
    def get_scanned_columns(query_name):
        return set(re.findall(r"(\w+):", scans(query_name, "ReadSchema")))

    assert get_scanned_columns("raw_row_counts") == set()
    assert {
        name
        for name in get_scanned_columns("approx_superseded_rows")
        if "_id" not in name
    } == {
        "lap",
        "stop",
    }


@pytest.mark.parametrize("name", ["top_drivers", "season_trends", "result_corrections"])
def test_points_queries_prune_columns_after_points(scans, name):
    assert "points" in scans(name, "ReadSchema") and "fastest" not in scans(
        name, "ReadSchema"
    )


def test_time_range_filter_is_pushed_down_to_log_scan(scans):
    pushed_filters = scans("loader_throughput_per_minute", "PushedFilters")
    assert (
        "GreaterThanOrEqual(started_at" in pushed_filters
        and "LessThanOrEqual(started_at" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["mart_lap_time_analysis", "lap_gaps_to_leader", "raw_duplicate_keys"]
)
def test_building_query_triggers_no_spark_jobs(spark, sample_tables, name):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    QUERIES[name](spark, sample_tables)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(name) == []
