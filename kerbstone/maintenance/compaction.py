"""Table compaction: rewrites tables to remove redundant rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.maintenance.lap_summary import LAP_SUMMARY
from kerbstone.monitoring.rollup import ROLLUP_KEY, merge_partials
from kerbstone.operators.frames import union_all
from kerbstone.operators.versions import get_latest_versions
from kerbstone.schema import ENTITIES, EVENTS, LOADER_STATS, Entity
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import Table
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import events, ingest, loader_logs, progress, results, timing

STREAM_TABLES = (
    *map(ingest.dead_letter_table, EVENTS),
    *map(progress.progress_table, EVENTS),
    progress.LAG_LOG,
    events.DISTINCT_EVENTS,
    events.DELIVERY_LAG,
    results.CURRENT_RESULTS,
    results.COUNTED_RESULTS,
    results.LEADERBOARD_TOTALS,
    timing.TIMED_LAPS,
    timing.TIMING_BOARD,
    timing.MATCHED_MESSAGES,
    timing.PIT_LAP_MATCHES,
    loader_logs.FAILURE_WINDOWS,
    loader_logs.WATCHED_RUNS,
    LAP_SUMMARY,
)

# Reducers for the tables that shrink further when rows are combined across batches.
_TABLE_REDUCERS = {
    **dict.fromkeys(map(progress.progress_table, EVENTS), progress.summarise),
    results.LEADERBOARD_TOTALS: results.balance,
    timing.TIMED_LAPS: timing.latest_laps,
    loader_logs.WATCHED_RUNS: loader_logs.still_watched,
}

_COMPACTED = "compacted"

# 2^16 registers give a standard error of about 0.4%.
_SKETCH_LG_CONFIG_K = 16


def compact_raw_tables(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Drop superseded versions from raw tables and return per-partition statistics.

    The latest row per key is retained in each partition, so current rows are unaffected.
    Readers switch to a table's new snapshot only when it is complete. Partitions with no new
    data since their last compaction are not rewritten.
    """
    jobs = (partial(_compact_raw_table, warehouse, entity) for entity in entities)
    retained_loaded_at = F.when(F.col("kept"), F.col("loaded_at"))
    return (
        union_all(run_concurrently(warehouse.spark, jobs))
        .groupBy("table_name", "partition_value")
        .agg(
            F.count_if(~F.col("kept")).alias("rows_before"),
            F.count_if("kept").alias("rows_after"),
            F.min(retained_loaded_at).alias("oldest_kept"),
            F.max(retained_loaded_at).alias("newest_kept"),
        )
    )


def _compact_raw_table(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Compact one table and return a narrow projection of its rows before and after."""

    def with_partition_value(df: DataFrame) -> DataFrame:
        return df.withColumn("partition_value", entity.partition_value())

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_versions(
            with_partition_value(df), entity, ["partition_value"]
        )

    before, after = _rewrite_changed_partitions(
        warehouse.table(entity.raw), deduplicate
    )
    combined = before.withColumn("kept", F.lit(False)).union(
        after.withColumn("kept", F.lit(True))
    )
    return with_partition_value(combined).select(
        F.lit(entity.raw.name).alias("table_name"),
        "partition_value",
        "loaded_at",
        "kept",
    )


def compact_rollup(warehouse: Warehouse) -> DataFrame:
    """Merge the rollup's partial sums; return the new rows with their ``partial_rows``."""
    before, after = _rewrite_changed_partitions(
        warehouse.table(LOADER_STATS), merge_partials
    )
    return after.join(
        merge_partials(before).select(*ROLLUP_KEY, "partial_rows"), list(ROLLUP_KEY)
    )


def compact_stream_tables(warehouse: Warehouse) -> None:
    """Compact the micro-batch appends of streaming sink tables. The streams can keep running."""
    tables = (warehouse.table(spec) for spec in STREAM_TABLES)
    fragmented = (table for table in tables if len(table.paths()) > 1)
    jobs = (
        partial(_rewrite_changed_partitions, table, _TABLE_REDUCERS.get(table.spec))
        for table in fragmented
    )
    run_concurrently(warehouse.spark, jobs)


def _rewrite_changed_partitions(
    table: Table, change: Callable[[DataFrame], DataFrame] | None
) -> tuple[DataFrame, DataFrame]:
    """Rewrite the partitions that have changed since the last compaction.

    Upsert tables are rewritten in full, because reads are fastest with one large base part.
    """
    changed_partitions = (
        None if table.spec.upsert_key else table.partitions(except_kind=_COMPACTED)
    )
    return table.rewrite(change, changed_partitions, _COMPACTED)


def estimate_superseded_rows(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Estimate how many rows compaction would drop, from key columns only and without a shuffle."""
    counts = union_all(
        versions.agg(
            F.lit(entity.raw.name).alias("table_name"),
            F.count("*").alias("rows_count"),
            F.hll_sketch_agg(F.xxhash64(*entity.key), _SKETCH_LG_CONFIG_K).alias(
                "keys"
            ),
        )
        for entity, versions in raw_tables.items()
    )
    return counts.selectExpr(
        "table_name",
        "rows_count",
        "least(hll_sketch_estimate(keys), rows_count) AS keys_estimate",
    ).withColumn("superseded_estimate", F.expr("rows_count - keys_estimate"))
