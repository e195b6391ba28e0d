"""Audit log retention. The per-minute rollup has no retention limit and is not modified."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import SECOND, as_utc, timestamp_literal, utc_month
from kerbstone.operators.frames import union_all
from kerbstone.schema import LOAD_BATCHES, LOAD_ERRORS, LOADER_STATUS, TableSpec
from kerbstone.session import run_concurrently
from kerbstone.sources.warehouse import Warehouse

RETENTION_DAYS = 30

# Maps each audit log to its timestamp column.
AUDIT_LOGS = {
    LOAD_BATCHES: "started_at",
    LOADER_STATUS: "status_time",
    LOAD_ERRORS: "occurred_at",
}


def expire_log(
    warehouse: Warehouse, log: TableSpec, clock: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete rows at least ``days`` old and return statistics for each month that had rows.

    Age uses timestamps truncated to the second. Only months with expired rows are rewritten. They
    are committed in one snapshot, so an interrupted run changes nothing and can be retried.
    """
    if days < 0:
        raise ValueError("the retention must not be negative")
    event_time = F.col(AUDIT_LOGS[log])
    cutoff = (as_utc(clock) - timedelta(days=days)).replace(microsecond=0) + SECOND
    is_retained = event_time >= timestamp_literal(cutoff)
    table = warehouse.table(log)
    month = utc_month(event_time).alias("log_month")
    candidates = table.read(F.col("month") <= utc_month(timestamp_literal(cutoff)))
    affected_months = {
        value
        for (value,) in candidates.filter(~is_retained)
        .select(month)
        .distinct()
        .collect()
    }
    before, _ = table.rewrite(lambda df: df.filter(is_retained), affected_months)
    return before.groupBy(F.lit(log.name).alias("log_name"), month).agg(
        F.count_if(~is_retained).alias("rows_expired"),
        F.count_if(is_retained).alias("rows_kept"),
        F.min(F.when(is_retained, event_time)).alias("oldest_kept"),
    )


def expire_logs(
    warehouse: Warehouse,
    clock: datetime,
    days: int = RETENTION_DAYS,
    logs: Sequence[TableSpec] = tuple(AUDIT_LOGS),
) -> DataFrame:
    """Apply ``expire_log`` to several logs."""
    jobs = (partial(expire_log, warehouse, log, clock, days) for log in logs)
    return union_all(run_concurrently(warehouse.spark, jobs))
