"""Queries that run the streaming jobs over all available data in a directory's topics and logs.

Each job writes to a new warehouse in the shared directory and returns its output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import schema
from kerbstone.monitoring.rollup import merge_partials
from kerbstone.operators.frames import repartition_if_needed
from kerbstone.operators.versions import with_change_type
from kerbstone.plans.models import view
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import events, loader_logs, messages, results, timing
from kerbstone.streaming.runner import await_termination

DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000001"


def _read_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(
        Warehouse.open(spark, folder).read(schema.TOPIC_MESSAGES)
    )


def _stream_log(spark: SparkSession, folder: str, log: schema.TableSpec) -> DataFrame:
    return Warehouse.open(spark, folder).table(log).follow()


def encode_lap_events(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID
) -> DataFrame:
    """Encode every stored lap row as a keyed JSON message for republishing."""
    laps_df = repartition_if_needed(Warehouse.open(spark, folder).raw(schema.LAP_TIMES))
    encoded_df = messages.encode_events(
        laps_df, schema.LAP_TIMES, F.lit(run_id), F.col("loaded_at")
    )
    return encoded_df.drop(*schema.LAP_TIMES.attributes)


def rejected_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that consumers would reject, with the reason and the failing field."""
    return messages.get_rejected_messages(
        messages.validate_messages(_read_topic_messages(spark, folder))
    )


def event_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and value types observed in each topic, whether declared or not."""
    return messages.detect_schema_drift(_read_topic_messages(spark, folder))


def stream_loader_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the batch log and return the per-minute rollup."""
    target = Warehouse.fresh(spark)
    await_termination(
        loader_logs.start_loader_stats(
            _stream_log(spark, folder, schema.LOAD_BATCHES), target
        )
    )
    return merge_partials(target.read(schema.LOADER_STATS)).drop("partial_rows")


def stream_failure_alerts(
    spark: SparkSession,
    folder: str,
    min_failures: int = loader_logs.MIN_FAILURES,
    min_share: float = loader_logs.MIN_FAILURE_SHARE,
) -> DataFrame:
    """Return each table's ten-minute failure windows, flagging those that meet both thresholds."""
    target = Warehouse.fresh(spark)
    batch_log = _stream_log(spark, folder, schema.LOAD_BATCHES)
    await_termination(
        loader_logs.start_failure_alerts(batch_log, target, min_failures, min_share)
    )
    return target.read(loader_logs.FAILURE_WINDOWS)


def stream_unfinished_runs(
    spark: SparkSession, folder: str, deadline: timedelta = loader_logs.RUN_DEADLINE
) -> DataFrame:
    """Return loader runs with no end event within the deadline, such as killed or hung runs."""
    target = Warehouse.fresh(spark)
    status_log = _stream_log(spark, folder, schema.LOADER_STATUS)
    await_termination(loader_logs.start_run_watch(status_log, target, deadline))
    return loader_logs.overdue_runs(target)
