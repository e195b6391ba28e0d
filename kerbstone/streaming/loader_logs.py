"""Streaming jobs over the audit logs: the per-minute rollup, failure alerts and overdue runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbstone.functions.times import add_duration
from kerbstone.monitoring.rollup import FAILED, aggregate_batches
from kerbstone.monitoring.runs import END_TIME, START_TIME, with_run_id
from kerbstone.schema import LOADER_STATS, TableSpec
from kerbstone.sources.tables import WriterProgress
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.runner import (
    Stream,
    cached,
    open_stream,
    start_stream,
    start_table_stream,
)

MIN_FAILURES = 3
MIN_FAILURE_SHARE = 0.1
RUN_DEADLINE = timedelta(minutes=2)

FAILURE_WINDOWS = TableSpec(
    "live/failure_windows",
    "window_start timestamp, target_table string, batches_count bigint, failed_count bigint, "
    "last_failure timestamp, alert boolean",
    upsert_key=("window_start", "target_table"),
)

_RUN_KEY = ["component", "run_id"]
_LATEST_STATUS_TIME = "newest_status_time"

# Overdue runs have a verdict. It is null for runs still within their deadline or finished on time.
WATCHED_RUNS = TableSpec(
    "live/watched_runs",
    "component string, run_id string, started_at timestamp, ended_at timestamp, verdict string",
    upsert_key=tuple(_RUN_KEY),
)


def start_loader_stats(
    batches: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append per-minute aggregates of newly logged batches to the rollup table.

    Intended for externally written logs: this package's loaders update the rollup as they log.
    """
    rollup_table = warehouse.table(LOADER_STATS)

    def append_aggregates(batch_df: DataFrame, progress: WriterProgress) -> None:
        rollup_table.append(aggregate_batches(batch_df), progress)

    # Select explicitly, because Spark cannot prune columns through foreachBatch.
    metrics_df = open_stream(batches, warehouse, LOADER_STATS.name).select(
        "started_at",
        "source_name",
        "target_table",
        "rows_loaded",
        "duration_ms",
        "status",
    )
    return start_stream(
        metrics_df, warehouse, LOADER_STATS.name, append_aggregates, every=every
    )


def start_failure_alerts(
    batches: Stream,
    warehouse: Warehouse,
    min_failures: int = MIN_FAILURES,
    min_share: float = MIN_FAILURE_SHARE,
    every: str | None = None,
) -> StreamingQuery:
    """Track load failures per table over sliding ten-minute windows.

    A window is flagged as an alert when its failure count reaches ``min_failures`` and its failure
    rate reaches ``min_share``. Late-arriving successes can therefore clear an alert.
    """
    is_failed = F.expr(FAILED)
    high_failure_rate = F.col("failed_count") / F.col("batches_count") >= min_share
    windows_df = (
        open_stream(batches, warehouse, FAILURE_WINDOWS.name)
        .groupBy(F.window("started_at", "10 minutes", "5 minutes"), "target_table")
        .agg(
            F.count("*").alias("batches_count"),
            F.count_if(is_failed).alias("failed_count"),
            F.max(F.when(is_failed, F.col("started_at"))).alias("last_failure"),
        )
        .filter("failed_count > 0")
        .withColumn("window_start", F.col("window.start"))
        .withColumn(
            "alert", high_failure_rate & (F.col("failed_count") >= min_failures)
        )
    )
    return start_table_stream(windows_df, warehouse, FAILURE_WINDOWS, every)


def start_run_watch(
    status: Stream,
    warehouse: Warehouse,
    deadline: timedelta = RUN_DEADLINE,
    every: str | None = None,
) -> StreamingQuery:
    """Track runs that ended past their deadline (``overran``) or timed out unfinished (``silent``).

    Timeouts use the latest event time across the whole log, so a run times out once other runs log
    past its deadline. A late-arriving end event timestamped within the deadline clears the run. Each
    batch upserts only the runs it updates and those that have just timed out.
    """
    runs_table = warehouse.table(WATCHED_RUNS)
    runs_df = (
        with_run_id(open_stream(status, warehouse, WATCHED_RUNS.name))
        .groupBy(*_RUN_KEY)
        .agg(
            F.min(F.expr(START_TIME)).alias("started_at"),
            F.min(F.expr(END_TIME)).alias("ended_at"),
            F.max(F.unix_micros("status_time")).alias("heard_at"),
        )
    )

    @cached
    def update_verdicts(updates_df: DataFrame, progress: WriterProgress) -> None:
        prev_event_time = F.lit(runs_table.position(_LATEST_STATUS_TIME))
        max_event_time = updates_df.agg(
            F.greatest(F.max("heard_at"), prev_event_time)
        ).first()[0]
        if max_event_time is None:
            return
        due_at = add_duration("started_at", deadline)
        ended_at = F.col("ended_at")
        is_timed_out = ended_at.isNull() & (F.unix_micros(due_at) < max_event_time)
        timed_out_df = (
            runs_table.read()
            .filter(F.col("verdict").isNull() & is_timed_out)
            .drop("verdict")
        )
        changed_df = timed_out_df.join(updates_df, _RUN_KEY, "left_anti").unionByName(
            updates_df.drop("heard_at")
        )
        verdict = F.when(ended_at > due_at, "overran").when(is_timed_out, "silent")
        classified_df = changed_df.filter(due_at.isNotNull()).withColumn(
            "verdict", verdict
        )
        runs_table.append(
            classified_df, progress, WriterProgress(_LATEST_STATUS_TIME, max_event_time)
        )

    return start_stream(
        runs_df, warehouse, WATCHED_RUNS.name, update_verdicts, "update", every
    )


def still_watched(runs: DataFrame) -> DataFrame:
    """Filter out runs that finished on time."""
    return runs.filter("verdict IS NOT NULL OR ended_at IS NULL")


def overdue_runs(warehouse: Warehouse) -> DataFrame:
    """Return the runs currently flagged as overdue by ``start_run_watch``."""
    return warehouse.read(WATCHED_RUNS).filter("verdict IS NOT NULL")
