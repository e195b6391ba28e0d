"""Monitoring dashboard panels: summary metrics, per-minute series and the latest log records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import round_hundredths, sum_or_zero
from kerbstone.functions.times import format_utc
from kerbstone.monitoring.rollup import FAILED, SUCCEEDED
from kerbstone.operators.ranking import top_n

LATEST_ROWS_LIMIT = 50


def headline_stats(batches: DataFrame) -> DataFrame:
    """Return one row of metrics. The row total and mean duration cover successful batches only."""
    is_successful = F.expr(SUCCEEDED)
    return batches.agg(
        sum_or_zero(F.when(is_successful, F.col("rows_loaded"))).alias(
            "rows_published"
        ),
        F.count_if(is_successful).alias("successful_batches"),
        F.count_if(F.expr(FAILED)).alias("failed_batches"),
        F.avg(F.when(is_successful, F.col("duration_ms"))).alias("avg_duration_ms"),
    )


def producer_summary(batches: DataFrame) -> DataFrame:
    """Return a single-row summary of all batches, regardless of status."""
    return batches.agg(
        F.count("*").alias("total_batches"),
        sum_or_zero("rows_loaded").alias("total_rows_published"),
        F.count_if(F.expr(SUCCEEDED)).alias("successful_batches"),
        F.count_if(F.expr(FAILED)).alias("failed_batches"),
        round_hundredths(F.avg("duration_ms")).alias("avg_duration_ms"),
    )


def throughput_per_minute(rollup: DataFrame) -> DataFrame:
    """Aggregate the rollup into row count, batch count and mean duration per minute and table."""
    mean_duration = F.sum("total_duration_ms") / F.sum("batches_count")
    return rollup.groupBy("minute", "target_table").agg(
        F.sum("rows_loaded").alias("rows_published"),
        F.sum("batches_count").alias("batches_count"),
        round_hundredths(mean_duration).alias("avg_duration_ms"),
    )


def outcomes_per_minute(rollup: DataFrame) -> DataFrame:
    """Aggregate the rollup into successful and failed batch counts per minute."""
    return rollup.groupBy("minute").agg(
        F.sum("success_count").alias("successful_batches"),
        F.sum("failed_count").alias("failed_batches"),
    )


def latest_batches(batches: DataFrame, limit: int = LATEST_ROWS_LIMIT) -> DataFrame:
    """Return the most recently started batches, newest first, breaking ties by lowest batch id."""
    return top_n(batches, limit, F.desc("started_at"), "batch_id").select(
        "place",
        "started_at",
        format_utc("started_at").alias("started_text"),
        "source_name",
        "target_table",
        "rows_loaded",
        "duration_ms",
        "status",
        "error_message",
    )


def latest_status(status_log: DataFrame, limit: int = LATEST_ROWS_LIMIT) -> DataFrame:
    """Return the latest status records across all loaders, breaking ties by the text columns."""
    return top_n(
        status_log,
        limit,
        F.desc("status_time"),
        "component",
        "status",
        "message",
        "details",
    )
