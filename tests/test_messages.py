"""Tests for the event format. All messages are synthetic, and many are deliberately malformed."""

import json
from uuid import uuid5

import pytest
from pyspark.sql import functions as F

from kerbstone.schema import EVENTS, LAP_TIMES, RESULTS, TOPIC_MESSAGES
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.messages import EVENT_NAMESPACE, decode_events, encode_events
from kerbstone.streaming.queries import DEFAULT_RUN_ID, encode_lap_events
from tests.comparing import assert_same_rows, rows_of
from tests.samples import NOON, RUN_ID, event, make_df

VALID_MESSAGE = json.dumps(event(RESULTS))


def changed(**overrides):
    return json.dumps(event(RESULTS, **overrides))


VALIDATION_CASES = {
    f" {VALID_MESSAGE}\n": None,
    changed(points=25, number=None, grid=-1, time=""): None,
    VALID_MESSAGE.replace('"rank": 1, ', ""): None,
    VALID_MESSAGE[:-1] + ', "extra": {"twice": 1, "twice": [2]}}': None,
    VALID_MESSAGE[:-1] + ', "laps": 1}': None,
    VALID_MESSAGE.replace('"laps"', '"l\\u0061ps"'): None,
    VALID_MESSAGE + VALID_MESSAGE: ("not_a_json_object", None),
    VALID_MESSAGE + "]": ("not_a_json_object", None),
    f"{VALID_MESSAGE},{VALID_MESSAGE}": ("not_a_json_object", None),
    VALID_MESSAGE.replace('"', "'"): ("not_a_json_object", None),
    changed(points=float("nan")): ("not_a_json_object", None),
    VALID_MESSAGE.replace('"laps"', '"Laps"'): ("null_required", "laps"),
    changed(laps=None): ("null_required", "laps"),
    changed(source_file=None): ("null_required", "source_file"),
    changed(source_file=7): ("wrong_type", "source_file"),
    f"{VALID_MESSAGE},null] junk": ("not_a_json_object", None),
    f'{VALID_MESSAGE},{{"_seal":"0"}}] junk': ("not_a_json_object", None),
    changed(_seal=[1]): None,
    changed(laps=3.0): ("wrong_type", "laps"),
    changed(rank=3.0): ("wrong_type", "rank"),
    VALID_MESSAGE.replace('"rank": 1', '"rank": 1e0'): ("wrong_type", "rank"),
    changed(points="25"): ("wrong_type", "points"),
    changed(fastest_lap_speed="201.5"): ("wrong_type", "fastest_lap_speed"),
    changed(position_text=1): ("wrong_type", "position_text"),
    changed(position=256): ("out_of_range", "position"),
    changed(race_id=-1): ("out_of_range", "race_id"),
    changed(points=1e39): ("out_of_range", "points"),
    changed(run_id=RUN_ID + "\n"): ("wrong_format", "run_id"),
    changed(published_at="2025-03-01 12:00:00.000"): ("wrong_format", "published_at"),
    changed(published_at="2025-03-01 24:00:00.000000"): (
        "wrong_format",
        "published_at",
    ),
}


def test_decode_validates_messages_against_schema(spark):
    rows = ({"topic": RESULTS.topic, "msg_value": text} for text in VALIDATION_CASES)
    decoded_df = decode_events(make_df(spark, "topic_messages", *rows), RESULTS)
    assert dict(decoded_df.select("msg_value", "fault").collect()) == VALIDATION_CASES


@pytest.mark.parametrize("entity", EVENTS, ids=lambda entity: entity.name)
def test_encode_decode_round_trip_preserves_rows(spark, awkward_tables, entity):
    raw_df = Warehouse(spark, awkward_tables).raw(entity)
    messages_df = encode_events(raw_df, entity, F.lit(RUN_ID), F.col("loaded_at"))
    decoded_df = decode_events(messages_df.select("topic", "msg_value"), entity).filter(
        "fault IS NULL"
    )
    assert_same_rows(
        decoded_df.selectExpr(*entity.columns, "published_at AS loaded_at"), raw_df
    )


def test_message_key_is_uuid5_of_payload(spark, awkward_tables):
    messages = encode_lap_events(spark, awkward_tables).toArrow().to_pylist()
    assert len(messages) == Warehouse(spark, awkward_tables).raw(LAP_TIMES).count()
    for message in messages:
        body = json.loads(message["msg_value"])
        payload = {name: body.pop(name) for name in LAP_TIMES.columns}
        canonical_json = json.dumps(
            payload, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert message["msg_key"] == str(
            uuid5(EVENT_NAMESPACE, f"lap_times:{canonical_json}")
        )
        assert body == {
            "event_id": message["msg_key"],
            "run_id": DEFAULT_RUN_ID,
            "source_file": "lap_times.csv",
            "published_at": f"{message['loaded_at'].astimezone(NOON.tzinfo):%F %T.%f}",
        }
