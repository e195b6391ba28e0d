"""Rollback of a faulty load from the raw tables, restoring the versions it superseded."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import timestamp_literal
from kerbstone.maintenance import lap_summary
from kerbstone.operators.frames import union_all
from kerbstone.operators.joins import join_dimension
from kerbstone.schema import ENTITIES, LAP_TIMES, Entity, TableSpec
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import WriterProgress
from kerbstone.sources.warehouse import Warehouse

_ROLLBACK_COUNT_KEY = "rollbacks"


def roll_back(
    warehouse: Warehouse,
    start: datetime,
    end: datetime,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Roll back the rows loaded in ``[start, end)`` and return the effect on each of their keys.

    A key is ``dropped`` if it has no rows left, ``restored`` if its current values change, and
    ``unchanged`` otherwise. Rows are quarantined before their partitions are rewritten, so an
    interrupted run loses no data and can be retried.
    """
    faulty = (F.col("loaded_at") >= timestamp_literal(start)) & (
        F.col("loaded_at") < timestamp_literal(end)
    )
    jobs = (partial(_roll_back_table, warehouse, entity, faulty) for entity in entities)
    return union_all(run_concurrently(warehouse.spark, jobs))


def read_rolled_back_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read all rows rolled back from a raw table. Re-appending them undoes the rollbacks."""
    rollback_count = warehouse.table(entity.raw).position(_ROLLBACK_COUNT_KEY) or 0
    return union_all(
        warehouse.read(_quarantine_spec(entity, rollback_id))
        for rollback_id in range(rollback_count + 1)
    )


def _quarantine_spec(entity: Entity, rollback_id: int) -> TableSpec:
    """Return the spec of one rollback's quarantine table, which a retry overwrites."""
    name = f"withdrawn/{entity.raw.name}_{rollback_id}"
    return replace(entity.raw, name=name, partitioning=None, sort_by=())


def _roll_back_table(warehouse: Warehouse, entity: Entity, faulty: Column) -> DataFrame:
    table = warehouse.table(entity.raw)
    progress = WriterProgress(
        _ROLLBACK_COUNT_KEY, (table.position(_ROLLBACK_COUNT_KEY) or 0) + 1
    )
    quarantine = warehouse.table(_quarantine_spec(entity, progress.position))

    def quarantine_faulty_rows(df: DataFrame) -> DataFrame:
        quarantined = quarantine.replace(df.filter(faulty))
        if entity is LAP_TIMES:
            lap_summary.retract_laps(warehouse, quarantined, remains=~faulty)
        return df.filter(~faulty)

    affected_partitions = (
        table.read()
        .filter(faulty)
        .select(entity.partition_value())
        .distinct()
        .collect()
    )
    _, retained = table.rewrite(
        quarantine_faulty_rows,
        {value for (value,) in affected_partitions},
        marks=[progress],
    )
    return _summarize_rollback(
        quarantine.read() if affected_partitions else retained.limit(0),
        retained,
        entity,
    )


def _summarize_rollback(
    quarantined: DataFrame, retained: DataFrame, entity: Entity
) -> DataFrame:
    def aggregate_by_key(df: DataFrame, count_col: str, latest_col: str) -> DataFrame:
        version = F.struct("loaded_at", F.struct(*entity.attributes).alias("content"))
        aggregations = F.count("*").alias(count_col), F.max(version).alias(latest_col)
        return df.groupBy(*entity.key).agg(*aggregations)

    remaining_versions = join_dimension(
        retained, quarantined.select(*entity.key).distinct(), entity.key, "left_semi"
    )
    effect_sql = """
        CASE WHEN now IS NULL THEN 'dropped'
             WHEN lost.loaded_at > now.loaded_at AND lost.content != now.content THEN 'restored'
             ELSE 'unchanged'
        END
    """
    return (
        aggregate_by_key(quarantined, "rows_withdrawn", "lost")
        .join(
            aggregate_by_key(remaining_versions, "rows_kept", "now"),
            list(entity.key),
            "left",
        )
        .select(
            F.lit(entity.raw.name).alias("table_name"),
            F.concat_ws("/", *entity.key).alias("business_key"),
            "rows_withdrawn",
            F.zeroifnull("rows_kept").alias("rows_kept"),
            F.col("now.loaded_at").alias("current_loaded_at"),
            F.expr(effect_sql).alias("effect"),
        )
    )
