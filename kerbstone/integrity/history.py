"""Change history and point-in-time queries over versioned raw tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import sum_or_zero
from kerbstone.functions.times import HOUR, floor_time, timestamp_literal
from kerbstone.operators.ordered import (
    BlockScan,
    following,
    previous,
    scan_blocks,
    preceding_sum,
)
from kerbstone.operators.versions import get_latest_versions, drop_columns_after
from kerbstone.schema import RESULTS, Entity

_OUTCOME_COLUMNS = ("race_id", "position_order", "points")


def _scan_by_hour(
    df: DataFrame, keys: Sequence[str], time_column: str, **scans: BlockScan
) -> DataFrame:
    """Scan each key's rows in hourly blocks to spread long histories across tasks."""
    return scan_blocks(df, keys, [time_column], floor_time(time_column, HOUR), **scans)


def _detect_changes(
    versions: DataFrame, entity: Entity, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's first load and loads that changed a tracked column, with ``old`` values."""
    loads = get_latest_versions(versions, entity, ["loaded_at"]).withColumn(
        "new", F.struct(*tracked_columns)
    )
    with_previous = _scan_by_hour(loads, entity.key, "loaded_at", old=previous("new"))
    return with_previous.filter("NOT (new <=> old)").drop("new")


def version_history(versions: DataFrame, entity: Entity) -> DataFrame:
    """Build SCD Type 2 history with contiguous validity intervals, ignoring unchanged reloads."""
    changes = _detect_changes(versions, entity, entity.attributes)
    return _scan_by_hour(
        changes.drop("old").withColumn("one", F.lit(1)),
        entity.key,
        "loaded_at",
        earlier=preceding_sum("one"),
        valid_to=following("loaded_at"),
    ).selectExpr(
        *entity.columns,
        "int(earlier + 1) AS version_no",
        "loaded_at AS valid_from",
        "valid_to",
    )


def result_corrections(versions: DataFrame) -> DataFrame:
    """Return every change to a result's race, position or points.

    ``reverted`` flags changes that restore earlier values, which indicates that an old file was
    replayed over a correction.
    """
    pruned_versions = drop_columns_after(versions, RESULTS, "points")
    changes = _detect_changes(pruned_versions, RESULTS, _OUTCOME_COLUMNS).selectExpr(
        "result_id", "loaded_at AS changed_at", "driver_id", *_OUTCOME_COLUMNS, "old"
    )
    outcome_key = ["result_id", *_OUTCOME_COLUMNS]
    return (
        _scan_by_hour(changes, outcome_key, "changed_at", seen=previous("changed_at"))
        .filter("old IS NOT NULL")
        .selectExpr(
            "result_id",
            "changed_at",
            "driver_id",
            *_OUTCOME_COLUMNS,
            *(f"old.{name} AS old_{name}" for name in _OUTCOME_COLUMNS),
            "seen IS NOT NULL AS reverted",
        )
    )


def points_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each driver's totals at load time ``as_of`` alongside their current totals.

    ``points_restated`` sums the current points of results that existed at ``as_of``, which
    separates corrections from new results.
    """
    version = F.struct("loaded_at", *RESULTS.columns_through("points"))
    snapshots = versions.groupBy("result_id").agg(
        F.max(F.when(F.col("loaded_at") <= timestamp_literal(as_of), version)).alias(
            "past"
        ),
        F.max(version).alias("present"),
    )
    unpivoted = snapshots.selectExpr(
        "past IS NOT NULL AS existed",
        "stack(2, false, past.driver_id, past.points, true, present.driver_id, present.points)"
        " AS (is_now, driver_id, points)",
    ).filter("driver_id IS NOT NULL")
    is_current = F.col("is_now")
    points = F.col("points")
    return unpivoted.groupBy("driver_id").agg(
        F.count_if(~is_current).alias("entries_then"),
        sum_or_zero(F.when(~is_current, points)).alias("points_then"),
        sum_or_zero(F.when(is_current & F.col("existed"), points)).alias(
            "points_restated"
        ),
        F.count_if(is_current).alias("entries_now"),
        sum_or_zero(F.when(is_current, points)).alias("points_now"),
    )
