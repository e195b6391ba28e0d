"""Loader run history and failure causes, derived from the status and batch logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.monitoring.rollup import FAILED, SUCCEEDED

START_TIME = "if(status = 'started', status_time, NULL)"
END_TIME = "if(status IN ('finished', 'failed'), status_time, NULL)"

# Capture groups: run id, error text. The error text may itself contain the separator or newlines.
_FAILURE_DETAILS = r"(?s)\Arun_id=(.*?); error=(.*)\z"


def with_run_id(status_log: DataFrame) -> DataFrame:
    """Parse ``run_id`` and ``error_text`` from ``details``, a bare run id except on failure."""
    has_error = F.col("details").rlike(_FAILURE_DETAILS)
    run_id, error_text = (
        F.regexp_extract("details", _FAILURE_DETAILS, group) for group in (1, 2)
    )
    return status_log.withColumns(
        {
            "run_id": F.when(has_error, run_id).otherwise(F.col("details")),
            "error_text": F.when(has_error, error_text),
        }
    )


def run_history(status_log: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row per run found in either log. Runs without a terminal status are ``open``."""
    lifecycle = (
        with_run_id(status_log)
        .groupBy("run_id")
        .agg(
            F.min("component").alias("component"),
            F.min(F.expr(START_TIME)).alias("started_at"),
            F.max(F.expr(END_TIME)).alias("ended_at"),
            F.bool_or(F.expr(FAILED)).alias("failed"),
            F.min(F.when(F.expr(FAILED), F.col("error_text"))).alias("error_text"),
        )
    )
    batch_stats = batches.groupBy("run_id").agg(
        F.count("*").alias("batches_count"),
        F.count_if(F.expr(FAILED)).alias("failed_batches"),
        F.sum(F.when(F.expr(SUCCEEDED), F.col("rows_loaded"))).alias("rows_loaded"),
    )
    count_cols = batch_stats.columns[1:]
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(F.col("ended_at").isNotNull(), "finished")
        .otherwise("open")
    )
    return (
        lifecycle.join(batch_stats, "run_id", "full")
        .withColumn("outcome", outcome)
        .select(
            "run_id",
            "component",
            "started_at",
            "ended_at",
            "outcome",
            "error_text",
            *count_cols
        )
        .fillna(0, count_cols)
    )


def count_failure_causes(batches: DataFrame) -> DataFrame:
    """Count failed batches by table and normalized error message.

    Messages that differ only in whitespace or numbers, such as offsets and host numbers, are
    grouped under the same ``cause``.
    """
    masked_message = F.regexp_replace("error_message", "[0-9]+", "#")
    cause = F.trim(F.regexp_replace(masked_message, r"[ \t\r\n]+", " ")).alias("cause")
    return (
        batches.filter(FAILED)
        .groupBy("target_table", cause)
        .agg(
            F.count("*").alias("failed_batches"),
            F.count_distinct("run_id").alias("runs_affected"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )
