"""Reconciliation across source files, the audit log, topics and raw tables."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.expressions import map_lookup
from kerbstone.functions.numbers import sum_or_zero
from kerbstone.functions.times import add_duration
from kerbstone.loading.records import IS_GOOD, parse_lines
from kerbstone.monitoring.rollup import SUCCEEDED
from kerbstone.operators.frames import count_rows, create_literal_df, union_all
from kerbstone.operators.joins import join_dimension
from kerbstone.schema import ENTITIES, EVENTS, Entity
from kerbstone.sources.scratch import checkpoint_reliably
from kerbstone.sources.tables import Table
from kerbstone.streaming.messages import (
    ARRIVAL_ORDER,
    target_table,
    get_valid_events,
    get_valid_messages,
)

STALE_AFTER = timedelta(minutes=15)

RawTables = Mapping[Entity, DataFrame]


def load_order() -> Column:
    """Return the 1-based position of ``target_table`` in the load order."""
    table_names = F.lit([entity.name for entity in ENTITIES])
    return F.array_position(table_names, F.col("target_table")).cast("int")


def raw_row_counts(raw: RawTables) -> DataFrame:
    """Count the rows in each raw table, including superseded versions."""
    counts = count_rows(
        {entity.name: df for entity, df in raw.items()}, "target_table", "rows"
    )
    return counts.select(
        load_order().alias("sort_order"),
        F.concat(F.lit("raw."), "target_table").alias("table_name"),
        F.col("rows").alias("rows_count"),
    )


def _published_counts(batches: DataFrame, *keys: str) -> DataFrame:
    return (
        batches.filter(SUCCEEDED)
        .groupBy(*keys)
        .agg(F.sum("rows_loaded").alias("rows_published"))
    )


def reconcile_published_with_raw(batches: DataFrame, raw: RawTables) -> DataFrame:
    """Compare published and stored row counts for each event table with a successful batch.

    Physical rows are compared, so compaction or log retention can also cause a mismatch.
    """
    event_tables = {entity.name: raw[entity] for entity in EVENTS}
    return (
        _published_counts(batches, "target_table")
        .join(count_rows(event_tables, "target_table", "rows_in_raw"), "target_table")
        .withColumn("rows_match", F.expr("rows_published = rows_in_raw"))
        .orderBy(load_order())
    )


def check_freshness(
    batches: DataFrame, raw: RawTables, grace_period: timedelta = STALE_AFTER
) -> DataFrame:
    """Compare each raw table's latest load time with its latest successful, non-empty batch.

    A table is ``stale`` if its latest row predates the batch start by more than ``grace_period``.
    Unlike row counts, these timestamps remain comparable after compaction and log retention.
    """
    last_loaded = union_all(
        df.agg(
            F.lit(entity.name).alias("target_table"),
            F.max("loaded_at").alias("last_loaded"),
        )
        for entity, df in raw.items()
    )
    last_sent = (
        batches.filter(f"{SUCCEEDED} AND rows_loaded > 0")
        .groupBy("target_table")
        .agg(F.max("started_at").alias("last_sent"))
    )
    is_lagging = F.col("last_sent") > add_duration("last_loaded", grace_period)
    is_stale = F.coalesce(is_lagging, F.col("last_sent").isNotNull())
    return last_loaded.join(last_sent, "target_table", "left").withColumn(
        "stale", is_stale
    )


def unstored_events(messages: DataFrame, raw: Table, entity: Entity) -> DataFrame:
    """Return valid messages from an entity's topic that match no row version in its raw table.

    These messages are either unconsumed or lost. Topics retain only the last few days, so the raw
    table scan is limited to the races referenced by the messages.
    """
    events = checkpoint_reliably(get_valid_events(messages, entity))
    payload = F.struct(*entity.columns).alias("content")
    stored_payloads = raw.matching(events, ["race_id"]).select(payload).distinct()
    return join_dimension(
        events.select("*", payload), stored_payloads, ["content"], "left_anti"
    ).select(
        F.lit(entity.name).alias("target_table"),
        *ARRIVAL_ORDER,
        F.concat_ws("/", *entity.key).alias("business_key"),
    )


def reconcile_runs_with_topics(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Compare message counts with the audit log for each run and table retained in the topics."""
    message_counts = (
        get_valid_messages(messages)
        .groupBy("run_id", target_table().alias("target_table"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )
    rows_published = F.col("rows_published")
    status = (
        F.when(rows_published.isNull(), "unaudited")
        .when(F.col("distinct_events") < rows_published, "short")
        .when(F.col("messages") > rows_published, "surplus")
        .otherwise("match")
    )
    join_keys = ["run_id", "target_table"]
    return message_counts.join(
        _published_counts(batches, *join_keys), join_keys, "left"
    ).withColumn("verdict", status)


def reconcile_sources_with_raw(lines: DataFrame, raw: RawTables) -> DataFrame:
    """Check each raw event table for completeness against the source files.

    Duplicates can satisfy the expected row count early, so business keys are compared as well.
    Both sides are unioned and aggregated to avoid a join. Keys that differ only in the low six bits
    of their last column, such as a driver's laps, share a bitmap with one bit per key.
    """
    max_key_length = max(len(entity.key) for entity in EVENTS)
    key_columns = [f"key{index}" for index in range(max_key_length)]
    positions_by_file = {
        e.file_name: [e.columns.index(name) for name in e.key[::-1]] for e in EVENTS
    }
    key_positions = map_lookup("file_name", positions_by_file, "array<int>")
    valid_values = F.when(F.expr(IS_GOOD), F.col("values"))
    source_keys = (
        parse_lines(lines, EVENTS)
        .filter("NOT is_header")
        .select(
            F.substring_index("file_name", ".", 1).alias("target_table"),
            *(
                F.get(valid_values, F.get(key_positions, index))
                .cast("bigint")
                .alias(name)
                for index, name in enumerate(key_columns)
            ),
            F.lit(True).alias("delivered"),
        )
    )
    raw_keys = (
        raw[entity].select(
            F.lit(entity.name).alias("target_table"),
            *(
                F.col(column).alias(name)
                for column, name in zip(entity.key[::-1], key_columns)
            ),
            F.lit(False).alias("delivered"),
        )
        for entity in EVENTS
    )
    bit_mask = "shiftleft(1L, int(key0 & 63))"
    bucket_counts = (
        union_all([source_keys, *raw_keys], fill_missing=True)
        .groupBy(
            "target_table", F.shiftright("key0", 6).alias("key0"), *key_columns[1:]
        )
        .agg(
            F.expr("count_if(delivered) AS records"),
            F.expr("count_if(NOT delivered) AS stored"),
            F.expr(f"bit_or(if(delivered, {bit_mask}, 0L)) AS delivered_keys"),
            F.expr(f"bit_or(if(delivered, 0L, {bit_mask})) AS stored_keys"),
        )
        .selectExpr(
            "target_table",
            "records",
            "stored",
            "bit_count(delivered_keys) AS keys",
            "bit_count(delivered_keys & ~stored_keys) AS missing",
        )
    )
    table_names = create_literal_df(
        lines.sparkSession,
        ({"target_table": e.name} for e in EVENTS),
        "target_table string",
    )
    return (
        bucket_counts.unionByName(table_names, allowMissingColumns=True)
        .groupBy("target_table")
        .agg(
            sum_or_zero("records").alias("rows_expected"),
            sum_or_zero("stored").alias("rows_in_raw"),
            (sum_or_zero("stored") >= sum_or_zero("records")).alias("count_reached"),
            sum_or_zero("keys").alias("source_keys"),
            sum_or_zero("missing").alias("missing_keys"),
        )
    )
