"""Streaming queries on the lap and pit-stop topics: live timing board and pit-stop-to-lap join."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbstone.functions.times import HOUR, add_duration
from kerbstone.operators.frames import union_all
from kerbstone.operators.joins import tiled_join
from kerbstone.operators.versions import max_row_per_key
from kerbstone.schema import (
    RACE_DRIVER_KEY,
    LAP_TIMES,
    PIT_STOPS,
    TableSpec,
    by_id_range,
)
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import WriterProgress
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.messages import ARRIVAL_ORDER, get_valid_events
from kerbstone.streaming.runner import Stream, cached, open_stream, start_stream

TIMED_LAPS = TableSpec(
    "live/timing_laps",
    "race_id bigint, driver_id bigint, lap int, position smallint, milliseconds bigint, "
    "broker_time timestamp, partition_no int, msg_offset bigint",
    by_id_range("race_id", 10_000),
    sort_by=LAP_TIMES.key,
)

TIMING_BOARD = TableSpec(
    "live/timing_board",
    "race_id bigint, driver_id bigint, laps_count bigint, best_lap_ms bigint, avg_lap_ms double, "
    "last_lap int, last_position smallint, last_lap_ms bigint",
    upsert_key=RACE_DRIVER_KEY,
)

MATCHED_MESSAGES = TableSpec(
    "live/pit_lap_messages",
    f"{TIMED_LAPS.columns}, stop smallint",
    TIMED_LAPS.partitioning,
    sort_by=LAP_TIMES.key,
)

PIT_LAP_MATCHES = TableSpec(
    "live/pit_lap_matches",
    "pit_partition int, pit_offset bigint, lap_partition int, lap_offset bigint, race_id bigint, "
    "driver_id bigint, lap int, stop smallint, pit_ms bigint, position smallint, lap_ms bigint",
)


def start_live_timing(
    messages: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each driver's latest lap, position, and best and mean lap times.

    A correction must fully replace the original lap in the aggregates, so laps are stored and the
    aggregates are recomputed from them for the drivers in each micro-batch.
    """
    laps_table = warehouse.table(TIMED_LAPS)
    board_table = warehouse.table(TIMING_BOARD)

    @cached
    def process_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        board_df = _aggregate_timing_board(
            latest_laps(
                batch_df.unionByName(laps_table.matching(batch_df, RACE_DRIVER_KEY))
            )
        )
        outputs = {board_table: board_df, laps_table: latest_laps(batch_df)}
        append_tasks = (
            partial(table.append, df, progress) for table, df in outputs.items()
        )
        run_concurrently(warehouse.spark, append_tasks)

    events_df = get_valid_events(
        open_stream(messages, warehouse, TIMING_BOARD.name), LAP_TIMES
    )
    events_df = events_df.select(*laps_table.read().columns)
    return start_stream(
        events_df, warehouse, TIMING_BOARD.name, process_batch, every=every
    )


def latest_laps(messages: DataFrame) -> DataFrame:
    """Return the latest message for each lap, by arrival order."""
    return max_row_per_key(messages, LAP_TIMES.key, ARRIVAL_ORDER)


def _aggregate_timing_board(laps_df: DataFrame) -> DataFrame:
    return laps_df.groupBy(*RACE_DRIVER_KEY).agg(
        F.count("*").alias("laps_count"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("avg_lap_ms"),
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("last_position"),
        F.max_by("milliseconds", "lap").alias("last_lap_ms"),
    )


def start_pit_lap_match(
    messages: Stream,
    warehouse: Warehouse,
    within: timedelta = HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins pit-stop and lap messages on the lap key, at most ``within`` apart.

    The topics may be consumed in any order, so every message is stored once in a state table
    partitioned by race. Each micro-batch is joined to itself and to the stored messages with the
    same lap keys.
    """
    state_table = warehouse.table(MATCHED_MESSAGES)
    matches_table = warehouse.table(PIT_LAP_MATCHES)

    def join_stops_to_laps(stops_df: DataFrame, laps_df: DataFrame) -> DataFrame:
        join_sides = _side(stops_df, "pit", "stop"), _side(laps_df, "lap", "position")
        joined_df = tiled_join(*join_sides, LAP_TIMES.key, "pit_offset", "lap_offset")
        earliest = add_duration("pit_at", -within)
        latest = add_duration("pit_at", within)
        return joined_df.filter(F.col("lap_at").between(earliest, latest))

    @cached
    def process_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        state_df = state_table.matching(batch_df, LAP_TIMES.key)
        # Write the matches first: a retried batch must not read its own messages back as state.
        matches_table.append(
            join_stops_to_laps(batch_df, batch_df.unionByName(state_df)).union(
                join_stops_to_laps(state_df, batch_df)
            ),
            progress,
        )
        state_table.append(batch_df, progress)

    source_df = open_stream(messages, warehouse, PIT_LAP_MATCHES.name)
    events_df = union_all(
        (get_valid_events(source_df, spec) for spec in (PIT_STOPS, LAP_TIMES)), True
    )
    projected_df = events_df.select(*state_table.read().columns)
    return start_stream(
        projected_df, warehouse, PIT_LAP_MATCHES.name, process_batch, every=every
    )


def _side(messages: DataFrame, prefix: str, discriminator_col: str) -> DataFrame:
    """Select one topic as a join side; only its messages have a non-null ``discriminator_col``."""
    return messages.filter(f"{discriminator_col} IS NOT NULL").selectExpr(
        *LAP_TIMES.key,
        discriminator_col,
        f"partition_no AS {prefix}_partition",
        f"msg_offset AS {prefix}_offset",
        f"broker_time AS {prefix}_at",
        f"milliseconds AS {prefix}_ms",
    )
