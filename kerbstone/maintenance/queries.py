"""Maintenance jobs that run on a warehouse branch, leaving the source folder unchanged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbstone.maintenance import compaction, lap_summary, retention, rollback
from kerbstone.operators.versions import with_change_type
from kerbstone.schema import RACE_DRIVER_KEY, ENTITIES, LOAD_BATCHES, LOADER_STATUS
from kerbstone.sources.warehouse import Warehouse

# The default timestamps are fixed so that results do not depend on the run date.
DEFAULT_CLOCK = datetime(2025, 3, 10, tzinfo=UTC)
DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_FAULT_START = datetime(2025, 2, 10, tzinfo=UTC)
DEFAULT_FAULT_END = datetime(2025, 2, 17, tzinfo=UTC)


def compact_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the eight raw tables and return per-partition row counts before and after."""
    return compaction.compact_raw_tables(Warehouse.open(spark, folder).branch())


def approx_superseded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cheaply estimate duplicate and superseded rows per raw table, to decide when to compact."""
    warehouse = Warehouse.open(spark, folder)
    return compaction.estimate_superseded_rows(
        {entity: warehouse.raw(entity) for entity in ENTITIES}
    )


def expire_audit_logs(
    spark: SparkSession,
    folder: str,
    clock: datetime = DEFAULT_CLOCK,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to the batch and status logs; count expired and retained rows per month."""
    branch = Warehouse.open(spark, folder).branch()
    return retention.expire_logs(branch, clock, days, [LOAD_BATCHES, LOADER_STATUS])


def refresh_lap_summary(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise the laps loaded before ``cutoff``, refresh with the rest, and show the changes."""
    branch = Warehouse.open(spark, folder).branch()
    before = lap_summary.refresh(branch, until=cutoff)
    after = lap_summary.refresh(branch)
    return with_change_type(
        after, before, RACE_DRIVER_KEY, lap_summary.MEASURES, ("new", "changed", "same")
    )


def rollback_faulty_load(
    spark: SparkSession,
    folder: str,
    start: datetime = DEFAULT_FAULT_START,
    end: datetime = DEFAULT_FAULT_END,
) -> DataFrame:
    """Roll back the raw rows loaded in a time range and return the effect on each key."""
    return rollback.roll_back(Warehouse.open(spark, folder).branch(), start, end)
