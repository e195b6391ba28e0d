"""Explicit schemas for the source entities and stored tables. No schema inference is used."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.times import utc_month


@dataclass(frozen=True)
class FieldType:
    """A Spark SQL type and, for integers, the valid range."""

    sql_type: str
    low: int | None = None
    high: int | None = None


ID = FieldType("bigint", 0, 2**63 - 1)
UINT8 = FieldType("smallint", 0, 2**8 - 1)
UINT16 = FieldType("int", 0, 2**16 - 1)
UINT32 = FieldType("bigint", 0, 2**32 - 1)
INT16 = FieldType("smallint", -(2**15), 2**15 - 1)
INT32 = FieldType("int", -(2**31), 2**31 - 1)
FLOAT = FieldType("float")
DOUBLE = FieldType("double")
TEXT = FieldType("string")
DATE = FieldType("date")


@dataclass(frozen=True)
class Field:
    """A column of a source entity. ``header`` is an optional alias for it in CSV files."""

    name: str
    domain: FieldType
    required: bool = True
    header: str | None = None

    @property
    def spellings(self) -> list[str]:
        """All CSV header names that map to this column."""
        aliases = [self.name]
        if self.name.endswith(("_id", "_ref")) or self.name.startswith(
            ("position_", "fastest_")
        ):
            first, *rest = self.name.split("_")
            aliases.append(first + "".join(word.title() for word in rest))
        if self.header:
            aliases.append(self.header)
        return aliases


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by an integer derived from its columns."""

    name: str
    value: Callable[[], Column]

    def in_place(self) -> Column:
        """Return an always-true predicate equating the partition column with its expression.

        This lets Spark prune partitions from a filter such as ``race_id = 7``.
        """
        return F.col(self.name).eqNullSafe(self.value())


BY_RACE_BUCKET = Partitioning("race_bucket", lambda: F.expr("race_id div 100"))
BY_YEAR = Partitioning("race_year", lambda: F.col("year"))


def by_month(time_column: str) -> Partitioning:
    """Partition a table by the UTC month of a timestamp column."""
    return Partitioning("month", lambda: utc_month(time_column))


def by_id_range(column: str, width: int) -> Partitioning:
    """Partition by ID range. Ranges wrap around to cap the partition count for sparse IDs."""
    return Partitioning("id_range", lambda: F.expr(f"pmod({column} div {width}, 128)"))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Without ``columns`` (DDL), the table uses the schema of the DataFrame written to it. With an
    ``upsert_key``, an appended row replaces the existing row with the same key. Writers may omit
    the ``optional`` columns, which default to null.
    """

    name: str
    columns: str | None = None
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    upsert_key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entity:
    """One of the eight source record types. Entities with a topic are ingested as events."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None
    topic: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The columns outside the business key, in schema order."""
        return [name for name in self.columns if name not in self.key]

    def partition_value(self) -> Column:
        """Return a row's partition value in the raw table, or 0 if the table is unpartitioned."""
        return (self.partitioning.value() if self.partitioning else F.lit(0)).cast(
            "bigint"
        )

    def columns_through(self, last_column: str | None) -> list[str]:
        """Return the columns in schema order, up to and including ``last_column`` if given."""
        return (
            self.columns[: self.columns.index(last_column) + 1]
            if last_column
            else self.columns
        )

    @property
    def versioned(self) -> str:
        """The DDL schema of a row version: the entity's columns plus ``loaded_at``."""
        column_defs = [f"{field.name} {field.domain.sql_type}" for field in self.fields]
        return ", ".join([*column_defs, "loaded_at timestamp"])

    @property
    def raw(self) -> TableSpec:
        """The append-only table of row versions. Events include their topic partition and offset."""
        offset_ddl = ", partition_no int, msg_offset bigint" if self.topic else ""
        return TableSpec(
            f"raw_{self.name}",
            self.versioned + offset_ddl,
            self.partitioning,
            sort_by=self.key,
            optional=("partition_no", "msg_offset"),
        )


DRIVERS = Entity(
    "drivers",
    key=("driver_id",),
    fields=(
        Field("driver_id", ID),
        Field("driver_ref", TEXT),
        Field("number", UINT16, required=False),
        Field("code", TEXT, required=False),
        Field("forename", TEXT),
        Field("surname", TEXT),
        Field("dob", DATE, required=False),
        Field("nationality", TEXT),
        Field("url", TEXT),
    ),
)

CONSTRUCTORS = Entity(
    "constructors",
    key=("constructor_id",),
    fields=(
        Field("constructor_id", ID),
        Field("constructor_ref", TEXT),
        Field("name", TEXT),
        Field("nationality", TEXT),
        Field("url", TEXT),
    ),
)

CIRCUITS = Entity(
    "circuits",
    key=("circuit_id",),
    fields=(
        Field("circuit_id", ID),
        Field("circuit_ref", TEXT),
        Field("name", TEXT),
        Field("location", TEXT),
        Field("country", TEXT),
        Field("lat", DOUBLE),
        Field("lng", DOUBLE),
        Field("alt", INT32, required=False),
        Field("url", TEXT),
    ),
)

RACES = Entity(
    "races",
    key=("race_id",),
    fields=(
        Field("race_id", ID),
        Field("year", UINT16),
        Field("round", UINT8),
        Field("circuit_id", ID),
        Field("name", TEXT),
        Field("race_date", DATE, header="date"),
        Field("race_time", TEXT, required=False, header="time"),
        Field("url", TEXT),
    ),
    partitioning=BY_YEAR,
)

RESULTS = Entity(
    "results",
    key=("result_id",),
    fields=(
        Field("result_id", ID),
        Field("race_id", ID),
        Field("driver_id", ID),
        Field("constructor_id", ID),
        Field("number", UINT16, required=False),
        Field("grid", INT16),
        Field("position", UINT8, required=False),
        Field("position_text", TEXT, required=False),
        Field("position_order", UINT8),
        Field("points", FLOAT),
        Field("laps", UINT16),
        Field("time", TEXT, required=False),
        Field("milliseconds", UINT32, required=False),
        Field("fastest_lap", UINT16, required=False),
        Field("rank", UINT8, required=False),
        Field("fastest_lap_time", TEXT, required=False),
        Field("fastest_lap_speed", FLOAT, required=False),
        Field("status_id", ID),
    ),
    partitioning=BY_RACE_BUCKET,
    topic="raw.results.v1",
)

QUALIFYING = Entity(
    "qualifying",
    key=("qualify_id",),
    fields=(
        Field("qualify_id", ID),
        Field("race_id", ID),
        Field("driver_id", ID),
        Field("constructor_id", ID),
        Field("number", UINT16),
        Field("position", UINT8),
        Field("q1", TEXT, required=False),
        Field("q2", TEXT, required=False),
        Field("q3", TEXT, required=False),
    ),
    partitioning=BY_RACE_BUCKET,
    topic="raw.qualifying.v1",
)

LAP_TIMES = Entity(
    "lap_times",
    key=("race_id", "driver_id", "lap"),
    fields=(
        Field("race_id", ID),
        Field("driver_id", ID),
        Field("lap", UINT16),
        Field("position", UINT8),
        Field("lap_time", TEXT, header="time"),
        Field("milliseconds", UINT32),
    ),
    partitioning=BY_RACE_BUCKET,
    topic="raw.lap-times.v1",
)

PIT_STOPS = Entity(
    "pit_stops",
    key=("race_id", "driver_id", "stop"),
    fields=(
        Field("race_id", ID),
        Field("driver_id", ID),
        Field("stop", UINT8),
        Field("lap", UINT16),
        Field("pit_time", TEXT, header="time"),
        Field("duration", TEXT),
        Field("milliseconds", UINT32),
    ),
    partitioning=BY_RACE_BUCKET,
    topic="raw.pit-stops.v1",
)

# Listed in load order within a delivery.
DIMENSIONS = (DRIVERS, CONSTRUCTORS, CIRCUITS, RACES)
EVENTS = (RESULTS, QUALIFYING, LAP_TIMES, PIT_STOPS)
ENTITIES = DIMENSIONS + EVENTS

# Identifies a driver in a race. The ranges above cap each key at 65,536 laps and 256 pit stops.
RACE_DRIVER_KEY = ("race_id", "driver_id")

# Metadata fields included in every event alongside its payload.
ENVELOPE = (
    Field("event_id", TEXT),
    Field("run_id", TEXT),
    Field("source_file", TEXT),
    Field("published_at", TEXT),
)

CSV_LINES = TableSpec(
    "csv_lines", "delivery_id bigint, file_name string, line_no bigint, line string"
)

QUARANTINE = TableSpec(
    "quarantine",
    f"{CSV_LINES.columns}, reason string, column_name string",
    sort_by=("delivery_id", "file_name", "line_no"),
)

# The outcome of each delivery in the most recent full load.
LOAD_OUTCOMES = TableSpec(
    "load_outcomes",
    "delivery_id bigint, outcome string, failed_table string, dimension_rows bigint, "
    "event_rows bigint, event_rows_expected bigint, rows_audited bigint",
    sort_by=("delivery_id",),
)

# The table partition value for each event topic. All other topics map to 0.
TOPIC_NUMBERS = {entity.topic: number for number, entity in enumerate(EVENTS, start=1)}

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    "topic string, partition_no int, msg_offset bigint, broker_time timestamp, "
    "msg_key string, msg_value string",
    Partitioning(
        "topic_no", lambda: F.array_position(F.lit(list(TOPIC_NUMBERS)), F.col("topic"))
    ),
)

# delivery_id and batch_number are null in logs written by other loaders.
LOAD_BATCHES = TableSpec(
    "load_batches",
    "batch_id string, run_id string, source_name string, target_database string, "
    "target_table string, rows_loaded bigint, started_at timestamp, finished_at timestamp, "
    "duration_ms bigint, status string, error_message string, created_at timestamp, "
    "delivery_id bigint, batch_number bigint",
    by_month("started_at"),
    sort_by=("source_name", "target_table", "started_at"),
    optional=("delivery_id", "batch_number"),
)

LOAD_ERRORS = TableSpec(
    "load_errors",
    "error_id string, run_id string, batch_id string, source_name string, "
    "target_database string, target_table string, error_message string, error_details string, "
    "occurred_at timestamp",
    by_month("occurred_at"),
    sort_by=("source_name", "target_table", "occurred_at"),
)

LOADER_STATUS = TableSpec(
    "loader_status",
    "status_time timestamp, component string, status string, message string, details string",
    by_month("status_time"),
    sort_by=("component", "status_time"),
)

LOADER_STATS = TableSpec(
    "loader_stats",
    "minute timestamp, source_name string, target_table string, rows_loaded bigint, "
    "batches_count bigint, success_count bigint, failed_count bigint, total_duration_ms bigint",
    by_month("minute"),
    sort_by=("source_name", "target_table", "minute"),
)


def get_event_entities(table: str = "all") -> tuple[Entity, ...]:
    """Return the event entity named ``table``, or all four if ``table`` is ``"all"``."""
    entities = tuple(entity for entity in EVENTS if table in ("all", entity.name))
    if not entities:
        valid_names = ", ".join(entity.name for entity in EVENTS)
        raise ValueError(
            f"unknown event table {table!r}; choose all or one of {valid_names}"
        )
    return entities
