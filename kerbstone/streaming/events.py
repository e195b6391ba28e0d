"""Streaming jobs over the envelopes of all event topics: deduplication and delivery lag."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbstone.functions.times import HOUR, MINUTE, floor_time
from kerbstone.schema import TableSpec
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.messages import ARRIVAL_ORDER, get_valid_messages
from kerbstone.streaming.runner import Stream, open_stream, start_table_stream

DISTINCT_EVENTS = TableSpec(
    "live/distinct_events",
    "topic string, event_id string, partition_no int, msg_offset bigint, run_id string, "
    "first_seen timestamp, last_seen timestamp, deliveries bigint",
    upsert_key=("event_id", "topic"),
)

DELIVERY_LAG = TableSpec(
    "live/delivery_lag",
    "topic string, published_hour timestamp, messages bigint, min_lag_ms bigint, "
    "avg_lag_ms double, max_lag_ms bigint, late_messages bigint",
    upsert_key=("topic", "published_hour"),
)


def start_distinct_events(
    messages: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, recording each event's first message and its delivery count."""
    events_df = (
        get_valid_messages(open_stream(messages, warehouse, DISTINCT_EVENTS.name))
        .groupBy(*DISTINCT_EVENTS.upsert_key)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "run_id")).alias("first"),
            F.max("broker_time").alias("last_seen"),
            F.count("*").alias("deliveries"),
        )
        .selectExpr("*", "first.*", "first.broker_time AS first_seen")
    )
    return start_table_stream(events_df, warehouse, DISTINCT_EVENTS, every)


def start_delivery_lag(
    messages: Stream,
    warehouse: Warehouse,
    late_after: timedelta = MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate publish-to-broker lag by topic and publish hour."""
    lag_ms = F.unix_millis("broker_time") - F.unix_millis("published_at")
    hourly_lag_df = (
        get_valid_messages(open_stream(messages, warehouse, DELIVERY_LAG.name))
        .groupBy("topic", floor_time("published_at", HOUR).alias("published_hour"))
        .agg(
            F.count("*").alias("messages"),
            F.min(lag_ms).alias("min_lag_ms"),
            F.avg(lag_ms).alias("avg_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
            F.count_if(lag_ms > late_after // timedelta(milliseconds=1)).alias(
                "late_messages"
            ),
        )
    )
    return start_table_stream(hourly_lag_df, warehouse, DELIVERY_LAG, every)
