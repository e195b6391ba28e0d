"""Event serialization and validation for batch and streaming DataFrames.

Each event is one flat JSON object containing both envelope and payload fields.
"""

from uuid import UUID

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.expressions import map_lookup, expand_struct_once, fault, let
from kerbstone.functions.ids import digest_as_uuid, name_digest
from kerbstone.functions.json_text import (
    json_type,
    parse_single_object,
    strict_variant_cast,
)
from kerbstone.schema import ENVELOPE, EVENTS, FLOAT, TEXT, Entity, Field

# UUID namespace for event IDs. Changing it would give every event a new ID.
EVENT_NAMESPACE = UUID("f2a0bf7c-0b1d-42ca-8ca6-7d9678ba8685")

# Sort key that orders a topic's messages by arrival, without ties.
ARRIVAL_ORDER = ("broker_time", "partition_no", "msg_offset")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_UUID_PATTERN = (
    r"r'\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z'"
)
_TIMESTAMP_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\z'"

# Extract the fixed-format envelope fields from the parsed ``body``; malformed values become null.
_FORMATTED_FIELD_EXPRS = {
    "event_id": f"if(body.event_id RLIKE {_UUID_PATTERN}, body.event_id, NULL)",
    "run_id": f"if(body.run_id RLIKE {_UUID_PATTERN}, body.run_id, NULL)",
    "published_at": f"""
        if(body.published_at RLIKE {_TIMESTAMP_PATTERN}, try_cast(body.published_at || 'Z' AS timestamp), NULL)
    """,
}


def encode_events(
    df: DataFrame, entity: Entity, run_id: Column, published_at: Column
) -> DataFrame:
    """Serialize each row as an event, adding ``topic``, ``msg_key`` and ``msg_value``.

    The key is the event ID. It is derived only from the table name and the row's content, so
    republished rows can be deduplicated.
    """
    payload_json = F.to_json(F.struct(*sorted(entity.columns)), _JSON_OPTIONS)
    digest = name_digest(
        EVENT_NAMESPACE, F.concat(F.lit(f"{entity.name}:"), payload_json)
    )
    message = F.struct(
        F.col("msg_key").alias("event_id"),
        run_id.alias("run_id"),
        F.lit(entity.file_name).alias("source_file"),
        published_at.alias("published_at"),
        *entity.columns,
    )
    return (
        df.withColumns({"topic": F.lit(entity.topic), "_digest": digest})
        .withColumn("msg_key", digest_as_uuid("_digest"))
        .withColumn("msg_value", F.to_json(message, _JSON_OPTIONS))
        .drop("_digest")
    )


def decode_events(messages_df: DataFrame, entity: Entity) -> DataFrame:
    """Filter to an entity's topic and add the envelope, typed payload and ``fault`` columns.

    ``fault`` is null for valid messages; otherwise it holds the ``reason`` and failing ``column_name``.
    """
    decoded = expand_struct_once(_decode_sql(entity, entity.fields))
    return messages_df.filter(F.col("topic") == entity.topic).select("*", decoded)


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Validate all four event topics in one pass, like ``decode_events`` without payload columns."""
    topic_cases = " ".join(
        f"WHEN '{entity.topic}' THEN {_decode_sql(entity, ())}" for entity in EVENTS
    )
    events_df = messages_df.filter(
        F.col("topic").isin([entity.topic for entity in EVENTS])
    )
    return events_df.select("*", expand_struct_once(f"CASE topic {topic_cases} END"))


def get_valid_events(messages_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the broker metadata and typed payload of one topic's valid messages."""
    return (
        decode_events(messages_df, entity)
        .filter("fault IS NULL")
        .select(*ARRIVAL_ORDER, *entity.columns)
    )


def get_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Return the broker metadata and envelope of valid messages across all four event topics."""
    return (
        validate_messages(messages_df)
        .filter("fault IS NULL")
        .select("topic", *ARRIVAL_ORDER, *_FORMATTED_FIELD_EXPRS)
    )


def get_rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with the rejection reason."""
    invalid_df = validated_df.filter("fault IS NOT NULL")
    return invalid_df.select(
        "topic", "partition_no", "msg_offset", "broker_time", "msg_value", "fault.*"
    )


def target_table() -> Column:
    """Map a message's topic to its target table name."""
    return map_lookup(
        "topic", {entity.topic: entity.name for entity in EVENTS}, "string"
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Count the fields and JSON types observed in each topic, and flag the declared fields."""
    fields_by_topic = {
        entity.topic: [field.name for field in ENVELOPE + entity.fields]
        for entity in EVENTS
    }
    is_declared = F.array_contains(
        map_lookup("topic", fields_by_topic, "array<string>"), F.col("field_name")
    )
    parsed_fields = parse_single_object("msg_value", "map<string, variant>")
    return (
        messages_df.selectExpr(
            "topic", "broker_time", f"explode({parsed_fields}) AS (field_name, value)"
        )
        .groupBy("topic", "field_name", F.expr(json_type("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared", is_declared.eqNullSafe(True))
    )


def _decode_sql(entity: Entity, payload_fields: tuple[Field, ...]) -> str:
    """Build SQL that parses a message into ``body``, casts it to ``event`` and validates it."""
    fields = ENVELOPE + entity.fields
    schema = ", ".join(f"{field.name}: {_get_parser_type(field)}" for field in fields)
    typed_fields = ", ".join(
        f"{_typed_field_sql(field)} AS {field.name}" for field in fields
    )
    checks = [("body IS NULL", fault("'not_a_json_object'"))] + [
        (condition, fault(f"'{reason}'", f"'{field.name}'"))
        for field in fields
        for reason, condition in _build_validation_checks(field).items()
    ]
    output_exprs = [
        *(f"event.{name} AS {name}" for name in _FORMATTED_FIELD_EXPRS),
        *(
            f"try_cast(event.{f.name} AS {f.domain.sql_type}) AS {f.name}"
            for f in payload_fields
        ),
        "CASE "
        + " ".join(f"WHEN {condition} THEN {error}" for condition, error in checks)
        + " END AS fault",
    ]
    return let(
        f"struct({', '.join(output_exprs)})",
        body=parse_single_object("msg_value", f"struct<{schema}>"),
        event=f"struct({typed_fields})",
    )


def _get_parser_type(field: Field) -> str:
    """Return the cheapest type to parse that still allows type mismatches to be detected.

    The parser accepts any value as a string, and returns null for non-numbers in numeric fields.
    """
    if field.name in _FORMATTED_FIELD_EXPRS:
        return "string"
    if field.domain == TEXT or not field.required:
        return "variant"
    return "float" if field.domain == FLOAT else "bigint"


def _typed_field_sql(field: Field) -> str:
    if _get_parser_type(field) == "variant":
        return strict_variant_cast(f"body.{field.name}", field.domain)
    return _FORMATTED_FIELD_EXPRS.get(field.name, f"body.{field.name}")


def _build_validation_checks(field: Field) -> dict[str, str]:
    """Map each rejection reason for a field to its SQL condition, in evaluation order."""
    parsed = f"body.{field.name}"
    value = f"event.{field.name}"
    if _get_parser_type(field) == "variant":
        is_present = f"{parsed} IS NOT NULL AND NOT is_variant_null({parsed})"
    else:
        is_present = f"get_json_object(msg_value, '$.{field.name}') IS NOT NULL"
    parse_error = (
        "wrong_format" if field.name in _FORMATTED_FIELD_EXPRS else "wrong_type"
    )
    checks = {parse_error: f"{value} IS NULL AND {is_present}"}
    if field.required:
        checks["null_required"] = f"{value} IS NULL"
    if field.domain == FLOAT:
        checks["out_of_range"] = f"abs({value}) = float('inf')"
    elif field.domain != TEXT:
        checks["out_of_range"] = (
            f"{value} < {field.domain.low} OR {value} > {field.domain.high}"
        )
    return checks
