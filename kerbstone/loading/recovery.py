"""Recovery of killed replays from their audit logs.

A run's first status row records the tables to publish, the batch size, and which killed run it
resumed. A file's batches are logged together once all are published, so a run's progress is the
last table with logged batches. A run may have been killed between publishing a file and logging
it, so the log is first backfilled from the topic of that one in-doubt file.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC
from uuid import UUID

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbstone.functions.times import HOUR, timestamp_literal
from kerbstone.loading.audit import AuditTrail
from kerbstone.loading.loaders import EventLoader, Publication, Resumption
from kerbstone.monitoring.rollup import FAILED
from kerbstone.monitoring.runs import with_run_id
from kerbstone.operators.frames import create_local_df, union_all
from kerbstone.schema import EVENTS, LOAD_BATCHES, LOAD_ERRORS, LOADER_STATUS, Entity
from kerbstone.sources.deliveries import Deliveries
from kerbstone.sources.topics import Topics
from kerbstone.sources.warehouse import Warehouse

# Capture groups: delivery id, tables, batch size, resumed run id, job id.
_TASK_PATTERN = r"\Adelivery (\d+) started: (\S*) in batches of (\d+)(?: after (\S+))?(?: in job (\S+))?\z"

# Maximum time that message timestamps may lag the clock that records the start of their run.
_CLOCK_SKEW = HOUR


def resume_killed_runs(
    warehouse: Warehouse, deliveries: Deliveries, topics: Topics
) -> DataFrame:
    """Start a new run to finish each killed run not yet resumed; return the new runs' batches.

    Runs are resumed in one job to preserve delivery order in the topics. Only runs with another
    batch size, or additional killed runs of the same delivery, are deferred to a later job.
    """
    killed_runs = _find_killed_runs(warehouse)
    if unlogged := _unlogged_files(killed_runs, warehouse, topics):
        for (job_id, batch_size, entity), publications in unlogged.items():
            loader = EventLoader(warehouse, deliveries, EVENTS, topics, batch_size)
            loader.trail = AuditTrail(warehouse, loader.component, UUID(job_id))
            loader.audit_published(entity, publications)
        killed_runs = _find_killed_runs(warehouse)
    jobs = defaultdict(dict)
    for run in killed_runs:
        jobs[run.turn, run.batch_size][run.delivery_id] = Resumption(
            run.run_id, _remaining_entities(run)
        )
    batch_logs = [warehouse.read(LOAD_BATCHES).limit(0)]
    for (_, batch_size), resumptions in jobs.items():
        loader = EventLoader(
            warehouse, deliveries.only(resumptions), EVENTS, topics, batch_size
        )
        loader.resumed = resumptions
        batch_logs.append(loader.run())
    return union_all(batch_logs)


def replay_attempts(warehouse: Warehouse, topics: Topics) -> DataFrame:
    """Return each delivery's numbered replays with their outcome, audited rows and messages."""
    message_counts = (
        topics.read([entity.topic for entity in EVENTS])
        .groupBy(F.get_json_object("msg_value", "$.run_id").alias("run_id"))
        .agg(F.count("*").alias("messages"))
    )
    errors = (
        warehouse.read(LOAD_ERRORS)
        .groupBy("run_id")
        .agg(F.min("error_details").alias("why"))
    )
    return (
        _logged_runs(warehouse)
        .join(message_counts, "run_id", "left")
        .join(errors, "run_id", "left")
        .selectExpr(
            "delivery_id",
            "attempt",
            "outcome",
            "zeroifnull(rows_published) AS rows_published",
            "zeroifnull(messages) AS messages",
            "failed_table",
            "why AS error_details",
        )
    )


def _find_killed_runs(warehouse: Warehouse) -> list[Row]:
    """Return runs that never ended and were not resumed, numbered per delivery in ``turn``."""
    runs = _logged_runs(warehouse)
    resumed_ids = runs.selectExpr("resumed AS run_id")
    killed_runs = runs.filter("outcome = 'killed'").join(
        resumed_ids, "run_id", "left_anti"
    )
    resume_order = F.row_number().over(
        Window.partitionBy("delivery_id").orderBy("attempt")
    )
    return (
        killed_runs.withColumn("turn", resume_order)
        .orderBy("turn", "started_at")
        .collect()
    )


def _remaining_entities(run: Row) -> list[Entity]:
    tables = run.tables.split(",")
    num_completed = max(
        (tables.index(table) + 1 for table in run.audited_tables or ()), default=0
    )
    return [entity for entity in EVENTS if entity.name in tables[num_completed:]]


def _unlogged_files(
    killed_runs: Sequence[Row], warehouse: Warehouse, topics: Topics
) -> dict[tuple[str, int, Entity], dict[int, Publication]]:
    """Find what each delivery published of its first unlogged file, by (job, batch size, entity)."""
    in_doubt = {
        run.run_id: (run, remaining[0])
        for run in killed_runs
        if run.job and (remaining := _remaining_entities(run))
    }
    if not in_doubt:
        return {}
    run_topics = [(run_id, entity.topic) for run_id, (_, entity) in in_doubt.items()]
    run_topics_df = create_local_df(
        warehouse.spark, run_topics, "run_id string, topic string"
    )
    since = min(run.started_at.astimezone(UTC) for run in killed_runs) - _CLOCK_SKEW
    message_stats = (
        topics.read(sorted({topic for _, topic in run_topics}))
        .filter(F.col("broker_time") >= timestamp_literal(since))
        .groupBy(F.get_json_object("msg_value", "$.run_id").alias("run_id"), "topic")
        .agg(F.count("*"), F.min("broker_time"), F.max("broker_time"))
        .join(run_topics_df, run_topics_df.columns)
    )
    publications = defaultdict(dict)
    for run_id, _, message_count, *timestamps in message_stats.collect():
        run, entity = in_doubt[run_id]
        publication = Publication(
            message_count, *(ts.astimezone(UTC) for ts in timestamps)
        )
        publications[run.job, run.batch_size, entity][run.delivery_id] = publication
    return publications


def _logged_runs(warehouse: Warehouse) -> DataFrame:
    """Return one row per replay started by this package. A failed batch counts as terminal."""
    status = warehouse.read(LOADER_STATUS).filter(
        F.col("component") == EventLoader.component
    )
    status = with_run_id(status)
    batches = warehouse.read(LOAD_BATCHES)
    lifecycle = status.groupBy("run_id").agg(
        F.min("status_time").alias("started_at"),
        F.expr("min(message) FILTER (WHERE status = 'started') AS task"),
        F.expr("min(status) FILTER (WHERE status IN ('finished', 'failed')) AS ending"),
    )
    progress = batches.groupBy("run_id").agg(
        F.sum("rows_loaded").alias("rows_published"),
        F.collect_set("target_table").alias("audited_tables"),
        F.expr(f"min(target_table) FILTER (WHERE {FAILED}) AS failed_table"),
    )
    delivery_id, tables, batch_size, resumed_id, job_id = (
        F.regexp_extract("task", _TASK_PATTERN, n) for n in range(1, 6)
    )
    attempt_window = Window.partitionBy(delivery_id).orderBy("started_at", "run_id")
    return (
        lifecycle.filter(F.col("task").rlike(_TASK_PATTERN))
        .join(progress, "run_id", "left")
        .withColumns(
            {
                "delivery_id": delivery_id.cast("bigint"),
                "tables": tables,
                "batch_size": batch_size.cast("bigint"),
                "resumed": resumed_id,
                "job": job_id,
                "attempt": F.row_number().over(attempt_window),
                "outcome": F.expr(
                    "coalesce(ending, if(failed_table IS NULL, 'killed', 'failed'))"
                ),
            }
        )
    )
