"""Data refresh for the ten panels of the loader dashboard."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import timestamp_literal
from kerbstone.monitoring import panels, rollup
from kerbstone.operators.frames import count_rows, union_all
from kerbstone.schema import LOAD_BATCHES, LOADER_STATUS, TableSpec
from kerbstone.session import run_concurrently
from kerbstone.sources.warehouse import Warehouse

DEFAULT_TIME_RANGE = timedelta(days=30)

PANEL_VALUES = TableSpec(
    "dashboards/monitoring_values",
    "panel string, minute timestamp, series string, value double",
    sort_by=("panel", "minute"),
)
LATEST_BATCHES = TableSpec("dashboards/latest_batches")
LATEST_STATUS = TableSpec("dashboards/latest_status")


def refresh(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Write all panel values and the latest batch and status tables; return the panel values.

    The four charts cover the minutes from ``start`` to ``end`` and read only the stored rollup.
    The other six panels ignore the range and use ``end`` as their timestamp.
    """
    batches = warehouse.read(LOAD_BATCHES)
    status = warehouse.read(LOADER_STATUS)
    latest_batches, latest_status, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.table(LATEST_BATCHES).replace, panels.latest_batches(batches)
            ),
            partial(
                warehouse.table(LATEST_STATUS).replace, panels.latest_status(status)
            ),
            partial(rollup.backfill, warehouse),
        ],
    )
    table_panels = {"latest_batches": latest_batches, "latest_status": latest_status}
    summary_stats = (
        panels.headline_stats(batches)
        .unpivot([], None, "panel", "value")
        .unionByName(count_rows(table_panels, "panel", "value"))
        .withColumns({"minute": timestamp_literal(end), "series": F.lit("")})
    )
    rollup_df = rollup.read_rollup_between(warehouse, start, end)
    target_table = F.col("target_table")
    throughput = _unpivot_to_points(
        panels.throughput_per_minute(rollup_df),
        ("rows_per_minute", target_table, "rows_published"),
        ("batches_per_minute", target_table, "batches_count"),
        ("duration_per_minute", target_table, "avg_duration_ms"),
    )
    outcomes = _unpivot_to_points(
        panels.outcomes_per_minute(rollup_df),
        ("outcomes_per_minute", F.lit("success"), "successful_batches"),
        ("outcomes_per_minute", F.lit("failed"), "failed_batches"),
    )
    return warehouse.table(PANEL_VALUES).replace(
        union_all([summary_stats, throughput, outcomes])
    )


def _unpivot_to_points(
    metrics: DataFrame, *series_specs: tuple[str, Column, str]
) -> DataFrame:
    """Unpivot each row into one point per (panel, series, value column)."""
    points = (
        F.struct(
            F.lit(panel).alias("panel"),
            series.alias("series"),
            F.col(value_col).cast("double").alias("value"),
        )
        for panel, series, value_col in series_specs
    )
    return metrics.select("minute", F.inline(F.array(*points)))
