"""Read-only monitoring queries over a folder of audit logs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbstone.monitoring import dashboard, durations, panels, report, rollup, runs
from kerbstone.schema import LOAD_BATCHES, LOADER_STATUS
from kerbstone.sources.scratch import resolve_work_folder
from kerbstone.sources.warehouse import Warehouse

# The default time range is fixed so that results do not depend on the current date.
RANGE_END = datetime(2025, 3, 10, tzinfo=UTC)
RANGE_START = RANGE_END - dashboard.DEFAULT_TIME_RANGE


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.open(spark, folder).read(LOAD_BATCHES)


def loader_headline_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows published, batch counts by outcome and mean duration of successful batches."""
    return panels.headline_stats(_read_batches(spark, folder))


def producer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return batch, row and duration metrics for the full log, including failed batches."""
    return panels.producer_summary(_read_batches(spark, folder))


def loader_stats_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-minute rollup from the full log, as used to backfill the rollup table."""
    return rollup.aggregate_batches(_read_batches(spark, folder))


def loader_throughput_per_minute(
    spark: SparkSession,
    folder: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return row count, batch count and mean duration per minute and table in a time range."""
    minute_rollup = rollup.compute_rollup_between(
        Warehouse.open(spark, folder), start, end
    )
    return panels.throughput_per_minute(minute_rollup)


def batch_outcomes_per_minute(
    spark: SparkSession,
    folder: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Count successful and failed batches per minute in a time range."""
    minute_rollup = rollup.compute_rollup_between(
        Warehouse.open(spark, folder), start, end
    )
    return panels.outcomes_per_minute(minute_rollup)


def latest_batches(
    spark: SparkSession, folder: str, count: int = panels.LATEST_ROWS_LIMIT
) -> DataFrame:
    """Return the most recently started batches, newest first."""
    return panels.latest_batches(_read_batches(spark, folder), count)


def latest_loader_status(
    spark: SparkSession, folder: str, count: int = panels.LATEST_ROWS_LIMIT
) -> DataFrame:
    """Return the latest status messages across all loaders."""
    return panels.latest_status(
        Warehouse.open(spark, folder).read(LOADER_STATUS), count
    )


def approx_batch_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail durations of successful batches per table, by day and overall."""
    return durations.compute_percentiles(_read_batches(spark, folder))


def detect_slow_batches(
    spark: SparkSession, folder: str, factor: float = durations.SLOW_FACTOR
) -> DataFrame:
    """Estimate each successful batch's duration from its table and size, and flag slow batches."""
    return durations.flag_slow_batches(_read_batches(spark, folder), factor)


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loader run with its start and end times, outcome, error and load volume."""
    warehouse = Warehouse.open(spark, folder)
    return runs.run_history(warehouse.read(LOADER_STATUS), warehouse.read(LOAD_BATCHES))


def load_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed batches by table and cause, with the first and last occurrence of each."""
    return runs.count_failure_causes(_read_batches(spark, folder))


def refresh_monitoring_dashboard(
    spark: SparkSession,
    folder: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Refresh the loader dashboard on a warehouse branch and return every plotted value."""
    return dashboard.refresh(Warehouse.open(spark, folder).branch(), start, end)


def operations_report(
    spark: SparkSession, folder: str, destination: str = ""
) -> DataFrame:
    """Write the post-load report to the ``destination`` folder and return one row per line."""
    report_path = (
        resolve_work_folder(spark, destination, "the report's text")
        / "operations_report.txt"
    )
    return report.write_report(Warehouse.open(spark, folder), report_path).drop(
        "remark"
    )
