"""Builders for small test tables. All names, ids and malformed text are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq

from kerbstone import schema

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
RUN_ID = str(UUID(int=1))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULTS = {"string": "x", "date": date(2020, 7, 5), "timestamp": NOON}

TABLES = {
    **{entity.raw.name: entity.versioned for entity in schema.ENTITIES},
    "csv_lines": schema.CSV_LINES.columns,
    "topic_messages": schema.TOPIC_MESSAGES.columns,
    "load_batches": schema.LOAD_BATCHES.columns.partition(", delivery_id")[0],
    "loader_status": schema.LOADER_STATUS.columns,
}


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema, using defaults for omitted columns."""
    columns = dict(column.split() for column in TABLES[name].split(", "))
    defaults = {
        column: _DEFAULTS.get(sql_type, 1) for column, sql_type in columns.items()
    }
    arrow_schema = pa.schema(
        (column, _ARROW_TYPES[sql_type]) for column, sql_type in columns.items()
    )
    return pa.Table.from_pylist([defaults | row for row in rows], arrow_schema)


def make_df(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write every known table as a Parquet file, empty unless rows are given for it."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def record(entity, **overrides):
    return {
        field.name: _DEFAULTS.get(field.domain.sql_type, 1) for field in entity.fields
    } | overrides


def event(entity, **overrides):
    """Build a valid message payload and apply the given field overrides."""
    envelope = {
        "event_id": str(UUID(int=7)),
        "run_id": RUN_ID,
        "source_file": entity.file_name,
        "published_at": "2025-03-01 12:00:00.000000",
    }
    return envelope | record(entity, **overrides)


def message(entity, offset, second=0, **overrides):
    return {
        "topic": entity.topic,
        "msg_offset": offset,
        "broker_time": seconds_after_noon(second),
        "msg_value": json.dumps(event(entity, **overrides)),
    }


def make_csv_lines(entity, *records):
    """Return a CSV header and data lines. Each record is a raw line or a dict of field overrides."""
    body = (
        (
            row
            if isinstance(row, str)
            else ",".join(map(str, record(entity, **row).values()))
        )
        for row in records
    )
    return [",".join(entity.columns), *body]


def write_delivery(folder, **files):
    """Write one CSV per entity with a default record. Pass lines to override it or None to skip it."""
    Path(folder).mkdir(parents=True)
    for entity in schema.ENTITIES:
        lines = files.get(entity.name, make_csv_lines(entity, {}))
        if lines is not None:
            (Path(folder) / entity.file_name).write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )


class EdgeCaseTables:
    """Generate random low-cardinality tables with frequent ties, nulls and orphaned foreign keys."""

    TEXTS = ["", " ", "Ada", "ada", "Adá", "Adá", "\U0001f3c1", "￮", 'a,"b"', "a\\"]
    LAP_TIMES = [
        "1:26.572",
        "01:26.571",
        "1:60.000",
        "1:26.57",
        " 1:26.572",
        "1:26.572\n",
        "x",
    ]
    ODD_FIELDS = [
        *(
            "",
            "\\N",
            "N",
            '"NA"',
            "n/a",
            "x",
            " ",
            "-1",
            "256",
            "65536",
            "4294967296",
            "3.6",
        ),
        *(
            "+2",
            "-0.5",
            "1e2",
            "25E-1",
            "1e999",
            "0x10",
            "1_0",
            "inf",
            "٣",
            '"open',
            '"a"b',
        ),
        *(
            'a"b',
            "1,2",
            "9223372036854775807",
            "9223372036854775808",
            "2021-02-30",
            "2021-2-3",
        ),
        " 7 ",
    ]
    ODD_VALUES = [
        None,
        "7",
        "",
        2.5,
        3.0,
        -1,
        256,
        2**40,
        2**70,
        1e300,
        True,
        [1],
        {"a": None},
    ]
    EDGES = [
        datetime(2025, month, day, tzinfo=UTC)
        for month, day in [(2, 8), (2, 15), (3, 1), (3, 10)]
    ]
    NEAR_EDGE_MS = [
        0,
        0,
        -1,
        1,
        999,
        1000,
        60_000,
        120_000,
        300_000,
        3_600_000,
        -3_600_001,
    ]

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.runs = [str(UUID(int=number)) for number in range(25)]

    def write(self, folder):
        sizes = dict(zip(schema.ENTITIES, (40, 12, 8, 40, 400, 80, 1500, 150)))
        raw = {
            entity.raw.name: self.versions(entity, size)
            for entity, size in sizes.items()
        }
        return write_tables(
            folder,
            **raw,
            csv_lines=self.lines(),
            topic_messages=[self.message(offset) for offset in range(900)],
            load_batches=[self.batch(number) for number in range(300)],
            loader_status=[self.status() for _ in range(90)],
        )

    def chance(self, probability):
        return self.random.random() < probability

    def time(self):
        offset_ms = self.pick(self.NEAR_EDGE_MS)
        return self.pick(self.EDGES) + timedelta(milliseconds=offset_ms)

    def value(self, field):
        if not field.required and self.chance(0.3):
            return None
        by_name = {
            "result_id": range(250),
            "qualify_id": range(50),
            "race_id": [*range(8), 100, 2**63 - 1],
            "driver_id": [*range(14), 2**63 - 1],
            "year": [1959, 1960, 1961, 2021, 2022, 2023, 2024],
            "lap": range(6),
            "position_order": [0, 1, 2, 3, 4, 11, 255],
            "milliseconds": [0, 80_000, 80_000, 80_001, 95_500, 2**32 - 1],
            "q1": self.LAP_TIMES,
            "q2": self.LAP_TIMES,
        }
        by_type = {
            "string": self.TEXTS,
            "date": [date(1896, 12, 28), date(2020, 2, 29), date(2023, 6, 4)],
            "float": [0.0, 0.125, 0.33, 25.0],
            "double": [-34.5, 0.0, 52.0786],
        }
        return self.pick(
            by_name.get(field.name) or by_type.get(field.domain.sql_type, range(4))
        )

    def record(self, entity):
        return {field.name: self.value(field) for field in entity.fields}

    def versions(self, entity, count):
        rows = [self.record(entity) | {"loaded_at": self.time()} for _ in range(count)]
        reloads = [
            self.pick(rows) | {"loaded_at": self.time()} for _ in range(count // 2)
        ]
        return rows + reloads + self.random.sample(rows, count // 10)

    def lines(self):
        files = {
            (delivery * 40_000, entity.file_name): self.file(
                entity, dirt=delivery % 3 * 0.02
            )
            for delivery in range(24)
            for entity in schema.ENTITIES
            if self.chance(0.98)
        }
        files[7, "notes.txt"] = ["a delivery without any known file"]
        return [
            {
                "delivery_id": delivery,
                "file_name": name,
                "line_no": 9000 * number,
                "line": line,
            }
            for (delivery, name), lines in files.items()
            for number, line in enumerate(lines, start=1)
        ]

    def file(self, entity, dirt):
        fields = [field for field in entity.fields if not self.chance(dirt / 4)]
        fields += [self.pick(entity.fields), schema.Field("remark", schema.TEXT)]
        self.random.shuffle(fields)
        header = ",".join(self.pick(field.spellings) for field in fields)
        records = [
            ",".join(self.csv_field(field, dirt) for field in fields)
            for _ in range(self.pick([0, 1, 3, 9]))
        ]
        if records and self.chance(dirt * 5):
            records.append(records[0][: self.pick(range(30))])
        return ["", header, *records, ""]

    def csv_field(self, field, dirt):
        if self.chance(dirt):
            return self.pick(self.ODD_FIELDS)
        value = self.value(field)
        text = "\\N" if value is None else str(value).replace("\n", "") or "text"
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.chance(0.2)
            else text
        )

    def message(self, offset):
        entity = self.pick(schema.EVENTS)
        published_at = self.time() + timedelta(microseconds=self.pick([0, 999]))
        event_id = str(UUID(int=self.pick(range(160, 260))))
        payload = event(entity, **self.record(entity)) | {
            "event_id": self.pick([event_id, event_id.upper()]),
            "run_id": self.pick(self.runs),
            "published_at": f"{published_at:%Y-%m-%d %H:%M:%S.%f}",
            "race_id": self.pick([1, 100]),
        }
        if self.chance(0.25):
            payload[self.pick([*payload, "extra", "Lap"])] = self.pick(self.ODD_VALUES)
        if self.chance(0.05):
            del payload[self.pick(list(payload))]
        text = json.dumps(payload, ensure_ascii=self.chance(0.5))
        if self.chance(0.08):
            malformed = [
                None,
                "",
                "null",
                text[:-9],
                f"[{text}]",
                f"{text} x",
                f"{text[:-1]},}}",
            ]
            text = self.pick(
                [*malformed, f" {text}\n", text.replace("-03-01 ", "-02-30 ")]
            )
        return {
            "topic": entity.topic if self.chance(0.95) else entity.topic.upper(),
            "partition_no": self.pick([0, 1]),
            "msg_offset": 2 * offset,
            "broker_time": self.time(),
            "msg_value": text,
        }

    def batch(self, number):
        return {
            "batch_id": str(UUID(int=number)),
            "run_id": self.pick(self.runs[3:]),
            "source_name": self.pick(["a.csv", "A.csv"]),
            "target_table": self.pick(
                ["results", "lap_times", "pit_stops", "drivers", "Results"]
            ),
            "rows_loaded": self.pick([0, 3, 6, 1000]),
            "started_at": self.time(),
            "duration_ms": self.pick([0, 1, 20, 9000]),
            "status": self.pick(["success", "success", "success", "failed", "Failed"]),
            "error_message": self.pick(["", "two\nlines", "100%s"]),
            "created_at": self.time(),
        }

    def status(self):
        run_id = self.pick(self.runs[:20])
        failure_details = f"run_id={run_id}; error=a; error=\nb\n"
        return {
            "status_time": self.time(),
            "component": self.pick(["load_static", "replay_loader"]),
            "status": self.pick(["started", "started", "finished", "failed", "paused"]),
            "details": self.pick([run_id, run_id, f"run_id={run_id}", failure_details]),
        }


class SkewedTables(EdgeCaseTables):
    """Generate edge-case tables where versions of one hot key make up a third of each raw table."""

    def versions(self, entity, count):
        rows = super().versions(entity, count)
        hot_key = dict.fromkeys(entity.key, 1)
        hot_rows = (self.record(entity) | hot_key for _ in range(len(rows) // 2))
        return rows + [
            row | {"loaded_at": seconds_after_noon(self.pick(range(40)))}
            for row in hot_rows
        ]
