"""Per-minute rollup of the batch log.

The rollup table stores partial aggregates: new audit records append rows, which are re-aggregated
on read. Late-arriving records are therefore always counted, and the rollup is preserved beyond the
log's retention period.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import MINUTE, floor_time, timestamp_literal, utc_month
from kerbstone.schema import LOAD_BATCHES, LOADER_STATS, TableSpec
from kerbstone.sources.warehouse import Warehouse

SUCCEEDED = "status = 'success'"
FAILED = "status = 'failed'"

ROLLUP_KEY = ("minute", "source_name", "target_table")
MEASURES = {
    "rows_loaded": "sum(rows_loaded)",
    "batches_count": "count(*)",
    "success_count": f"count_if({SUCCEEDED})",
    "failed_count": f"count_if({FAILED})",
    "total_duration_ms": "sum(duration_ms)",
}


def aggregate_batches(batches: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate batches by start minute, source, target table and any ``extra_keys``."""
    return (
        batches.withColumn("minute", floor_time("started_at", MINUTE))
        .groupBy(*ROLLUP_KEY, *extra_keys)
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in MEASURES.items()))
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per rollup key, counting them in ``partial_rows``."""
    return partials.groupBy(*ROLLUP_KEY).agg(
        *(F.sum(name).alias(name) for name in MEASURES),
        F.count("*").alias("partial_rows"),
    )


def read_rollup_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Read the rollup table for the minutes from ``start`` to ``end``, inclusive."""
    return _read_between(warehouse, LOADER_STATS, "minute", start, end)


def compute_rollup_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Recompute the rollup from the batch log, with the same bounds as ``read_rollup_between``."""
    batches = _read_between(warehouse, LOAD_BATCHES, "started_at", start, end + MINUTE)
    return aggregate_batches(batches).filter(
        F.col("minute").between(timestamp_literal(start), timestamp_literal(end))
    )


def _read_between(
    warehouse: Warehouse, spec: TableSpec, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Read an inclusive time range from a table, pruning partitions by month."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    partition_filter = F.col("month").between(utc_month(start_ts), utc_month(end_ts))
    return (
        warehouse.table(spec)
        .read(partition_filter)
        .filter(F.col(time_col).between(start_ts, end_ts))
    )


def backfill(warehouse: Warehouse) -> None:
    """Backfill the rollup table if the warehouse has a batch log but no rollup yet.

    An existing rollup is never rebuilt, since retention may have deleted rows from the log.
    """
    rollup_table = warehouse.table(LOADER_STATS)
    log_table = warehouse.table(LOAD_BATCHES)
    if log_table.exists() and not rollup_table.exists():
        rollup_table.append(aggregate_batches(log_table.read()))
