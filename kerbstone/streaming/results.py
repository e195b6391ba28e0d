"""Streaming jobs over the result topic: the current results table and the live leaderboard.

Corrections can arrive arbitrarily late, so both jobs persist their state in a results table.
Each batch looks up and upserts only the result keys it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbstone.operators.versions import get_latest_versions, max_row_per_key
from kerbstone.plans.marts import PODIUM, WIN
from kerbstone.plans.star import with_driver_name
from kerbstone.schema import RESULTS, TableSpec, by_id_range
from kerbstone.sources.tables import WriterProgress
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.messages import ARRIVAL_ORDER, get_valid_events
from kerbstone.streaming.runner import Stream, cached, open_stream, start_stream

_BY_RESULT_ID = by_id_range("result_id", 1_000_000)

CURRENT_RESULTS = TableSpec(
    "live/current_results", RESULTS.versioned, _BY_RESULT_ID, upsert_key=RESULTS.key
)

COUNTED_RESULTS = TableSpec(
    "live/leaderboard_results",
    "result_id bigint, driver_id bigint, position_order smallint, points float, "
    "broker_time timestamp, partition_no int, msg_offset bigint",
    _BY_RESULT_ID,
    upsert_key=RESULTS.key,
)

# Signed count deltas per driver and points value. Integer counts cancel exactly, so retracting a
# result leaves no floating-point error, however far off its points were.
LEADERBOARD_TOTALS = TableSpec(
    "live/leaderboard_totals",
    "driver_id bigint, points float, entries bigint, wins bigint, podiums bigint",
)


def seed_current_results(warehouse: Warehouse) -> DataFrame:
    """Return the current results table, seeding it from the raw table if it does not exist."""
    table = warehouse.table(CURRENT_RESULTS)
    return table.read() if table.exists() else table.replace(warehouse.current(RESULTS))


def start_result_merge(
    messages: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert result messages, versioned by broker time so stale ones cannot overwrite newer rows."""
    seed_current_results(warehouse)
    table = warehouse.table(CURRENT_RESULTS)

    @cached
    def upsert(batch_df: DataFrame, progress: WriterProgress) -> None:
        versions_df = batch_df.unionByName(table.matching(batch_df, RESULTS.key))
        table.append(get_latest_versions(versions_df, RESULTS), progress)

    events_df = get_valid_events(
        open_stream(messages, warehouse, CURRENT_RESULTS.name), RESULTS
    )
    events_df = events_df.select(
        *RESULTS.columns, F.col("broker_time").alias("loaded_at")
    )
    return start_stream(events_df, warehouse, CURRENT_RESULTS.name, upsert, every=every)


def start_leaderboard(
    messages: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain driver totals by adding each result's latest version and retracting the previous one."""
    results_table = warehouse.table(COUNTED_RESULTS)
    totals_table = warehouse.table(LEADERBOARD_TOTALS)

    @cached
    def update_totals(batch_df: DataFrame, progress: WriterProgress) -> None:
        previous_df = results_table.matching(batch_df, RESULTS.key)
        latest_df = max_row_per_key(
            batch_df.unionByName(previous_df), RESULTS.key, ARRIVAL_ORDER
        )
        # Commit the deltas first: a retry must still find the previous results to retract them.
        totals_table.append(
            balance(
                _to_leaderboard_deltas(latest_df, 1).union(
                    _to_leaderboard_deltas(previous_df, -1)
                )
            ),
            progress,
        )
        results_table.append(latest_df, progress)

    events_df = get_valid_events(
        open_stream(messages, warehouse, LEADERBOARD_TOTALS.name), RESULTS
    )
    events_df = events_df.select(*results_table.read().columns)
    return start_stream(
        events_df, warehouse, LEADERBOARD_TOTALS.name, update_totals, every=every
    )


def leaderboard(warehouse: Warehouse, drivers_df: DataFrame) -> DataFrame:
    """Return the current totals per driver, joined with driver names."""
    measures = {
        "race_entries": "sum(entries)",
        "total_points": "sum(double(points) * entries)",
        "wins": "sum(wins)",
        "podiums": "sum(podiums)",
    }
    totals_df = (
        balance(warehouse.read(LEADERBOARD_TOTALS))
        .groupBy("driver_id")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in measures.items()))
    )
    return with_driver_name(totals_df, drivers_df).select(
        "driver_id", "driver_name", *measures
    )


def _to_leaderboard_deltas(results_df: DataFrame, sign: int) -> DataFrame:
    return results_df.selectExpr(
        "driver_id",
        "points",
        f"{sign} AS entries",
        f"if({WIN}, {sign}, 0) AS wins",
        f"if({PODIUM}, {sign}, 0) AS podiums",
    )


def balance(bookings: DataFrame) -> DataFrame:
    """Sum the deltas by driver and points value, dropping groups that net to zero."""
    return (
        bookings.groupBy("driver_id", "points")
        .agg(*(F.sum(name).alias(name) for name in ("entries", "wins", "podiums")))
        .filter("entries != 0 OR wins != 0 OR podiums != 0")
    )
