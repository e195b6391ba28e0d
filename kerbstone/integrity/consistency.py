"""Checks for duplicate keys, orphaned foreign keys and mismatches between laps and results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.frames import union_all
from kerbstone.operators.joins import join_dimension
from kerbstone.operators.versions import (
    get_latest_versions,
    drop_columns_after,
    first_per_key,
)
from kerbstone.schema import RACE_DRIVER_KEY, DIMENSIONS, Entity
from kerbstone.sources.scratch import checkpoint_reliably


def duplicate_keys(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate business keys, with the number of distinct payloads in ``contents``.

    ``tied`` flags keys with multiple payloads at the latest load time, where column values break
    the tie for the current version. Each payload is first reduced to its latest load time. Every
    step aggregates before shuffling, so duplicate rows cannot cause task skew.
    """
    payloads = versions.groupBy(*entity.columns).agg(
        F.count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")
    )
    load_counts = payloads.groupBy(*entity.key, "loaded_at").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("contents")
    )
    measures = {
        "rows_count": F.sum("rows"),
        "contents": F.sum("contents"),
        "last_loaded_at": F.max("loaded_at"),
        "tied": F.max_by("contents", "loaded_at") > 1,
    }
    return (
        load_counts.groupBy(*entity.key)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter("rows_count > 1")
        .select(
            F.lit(entity.raw.name).alias("table_name"),
            F.concat_ws("/", *entity.key).alias("business_key"),
            *measures,
        )
    )


def orphan_references(raw: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return foreign keys in current rows that have no dimension match, with their row counts."""
    dimension_ids = union_all(
        raw[dimension]
        .select(F.lit(dimension.key[0]), *dimension.key)
        .toDF("column_name", "id")
        for dimension in DIMENSIONS
    )
    referenced_ids = union_all(
        _count_referenced_ids(versions, entity)
        for entity, versions in raw.items()
        if _foreign_keys(entity)
    )
    return referenced_ids.join(
        dimension_ids.distinct(), ["column_name", "id"], "left_anti"
    ).selectExpr("table_name", "column_name", "id AS missing_id", "count AS rows_count")


def _foreign_keys(entity: Entity) -> list[str]:
    dimension_keys = {
        dimension.key[0] for dimension in DIMENSIONS if dimension != entity
    }
    return [name for name in entity.columns if name in dimension_keys]


def _count_referenced_ids(versions: DataFrame, entity: Entity) -> DataFrame:
    foreign_keys = _foreign_keys(entity)
    if set(foreign_keys) <= set(entity.key):
        # All versions of a business key share these foreign keys, so skip finding the latest one.
        current = versions.select(*entity.key).distinct()
    else:
        current = get_latest_versions(
            drop_columns_after(versions, entity, foreign_keys[-1]), entity
        )
    counts = (
        current.unpivot([], foreign_keys, "column_name", "id")
        .groupBy("column_name", "id")
        .count()
    )
    return counts.withColumn("table_name", F.lit(entity.raw.name))


def classification_conflicts(results: DataFrame) -> DataFrame:
    """Return races whose finishing positions are not unique and consecutive from 1.

    These races can inflate a season's win and podium counts in the marts.
    """
    return (
        results.groupBy("race_id", "position_order")
        .agg(F.count("*").alias("cars"))
        .groupBy("race_id")
        .agg(
            F.expr("sum(cars) AS entries"),
            F.expr("sum(if(position_order = 1, cars, 0)) AS winners"),
            F.expr("sum(if(position_order = 0, cars, 0)) AS unplaced_cars"),
            F.expr("count_if(position_order > 0 AND cars > 1) AS shared_places"),
            F.expr(
                "max(position_order) - count_if(position_order > 0) AS vacant_places"
            ),
        )
        .filter("unplaced_cars + shared_places + vacant_places > 0")
    )


def reconcile_laps_with_results(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile each driver's lap totals with their first result in each race with lap records."""
    lap_totals = checkpoint_reliably(
        laps.groupBy(*RACE_DRIVER_KEY).agg(
            F.count("*").alias("laps_recorded"),
            F.sum("milliseconds").alias("lap_total_ms"),
        )
    )
    timed_race_results = join_dimension(
        results, lap_totals.select("race_id").distinct(), ["race_id"], "left_semi"
    )
    official_results = first_per_key(
        timed_race_results, RACE_DRIVER_KEY, ["result_id"]
    ).selectExpr(*RACE_DRIVER_KEY, "laps AS result_laps", "milliseconds AS result_ms")
    status = (
        F.when(F.col("result_laps").isNull(), "no_result")
        .when(F.expr("laps_recorded < result_laps"), "laps_missing")
        .when(F.expr("laps_recorded > result_laps"), "laps_extra")
        .when(F.expr("lap_total_ms != result_ms"), "time_differs")
        .otherwise("ok")
    )
    return (
        lap_totals.join(official_results, list(RACE_DRIVER_KEY), "full")
        .fillna(0, ["laps_recorded", "lap_total_ms"])
        .withColumn("verdict", status)
    )
