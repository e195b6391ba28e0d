"""Command-line interface. Commands exit with status 1 when a check or operation fails."""

import inspect
import logging
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbstone.analytics import dashboard as analytics_dashboard
from kerbstone.catalog import QUERIES, Query
from kerbstone.functions.times import utc_now
from kerbstone.loading import pipeline
from kerbstone.loading.loaders import DEFAULT_BATCH_SIZE
from kerbstone.maintenance import compaction, lap_summary, retention
from kerbstone.maintenance.rollback import roll_back
from kerbstone.monitoring import dashboard as monitoring_dashboard
from kerbstone.monitoring.report import render, build_report_lines
from kerbstone.monitoring.rollup import FAILED
from kerbstone.plans.build import ChecksFailed, build_models, model_sizes
from kerbstone.plans.sql_access import create_session_views, register_views
from kerbstone.schema import (
    EVENTS,
    LOAD_BATCHES,
    LOAD_OUTCOMES,
    LOADER_STATUS,
    get_event_entities,
)
from kerbstone.session import build_session, local_session
from kerbstone.sources.deliveries import MisplacedFiles
from kerbstone.sources.topics import KafkaTopics, TableTopics, Topics
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import events, ingest, loader_logs, progress, results, timing
from kerbstone.streaming.runner import await_termination

_MAX_DISPLAY_ROWS = 50
_INCOMPLETE_FILTER = "outcome != 'complete'"

# Parsers for ``--set`` values whose types cannot be constructed directly from a string.
_TYPE_PARSERS = {
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(seconds=int(text)),
}

# Streaming job name -> (start function, source log table). None means the job reads the topics.
_STREAMS = {
    "current-results": (results.start_result_merge, None),
    "leaderboard": (results.start_leaderboard, None),
    "live-timing": (timing.start_live_timing, None),
    "pit-lap-match": (timing.start_pit_lap_match, None),
    "distinct-events": (events.start_distinct_events, None),
    "delivery-lag": (events.start_delivery_lag, None),
    "failure-alerts": (loader_logs.start_failure_alerts, LOAD_BATCHES),
    "overdue-runs": (loader_logs.start_run_watch, LOADER_STATUS),
}


def check(spark: SparkSession, args: Namespace) -> bool:
    """Check that each delivery contains all eight files with the expected columns."""
    return _show_rows(
        pipeline.check_deliveries(spark, args.source), trouble="NOT ready"
    )


def quarantine(spark: SparkSession, args: Namespace) -> bool:
    """Quarantine source records that would fail a load, with the rejection reason."""
    return _show_rows(
        pipeline.quarantine(spark, args.source, args.warehouse), trouble="true"
    )


def preview(spark: SparkSession, args: Namespace) -> bool:
    """Preview a load's inserts and updates, and fail if any record would revert a correction."""
    return _show_rows(
        pipeline.preview(spark, args.source, args.warehouse),
        trouble="change = 'reverts'",
    )


def load_dimensions(spark: SparkSession, args: Namespace) -> bool:
    """Load the dimension files into the raw tables."""
    return _show_rows(
        pipeline.load_dimensions(spark, args.source, args.warehouse), trouble=FAILED
    )


def replay(spark: SparkSession, args: Namespace) -> bool:
    """Publish the event files to their topics."""
    batches = pipeline.replay_events(
        spark,
        args.source,
        args.warehouse,
        args.table,
        args.batch_size,
        _open_topics(spark, args),
    )
    return _show_rows(batches, trouble=FAILED)


def recover(spark: SparkSession, args: Namespace) -> bool:
    """Publish the remaining events from interrupted replays. Do not run during a replay."""
    batches = pipeline.recover(
        spark, args.source, args.warehouse, _open_topics(spark, args)
    )
    return _show_rows(batches, trouble=FAILED)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topics into the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    entities = get_event_entities(args.table)
    ingest.consume(
        _open_topics(spark, args), warehouse, entities, args.by_publication, args.every
    )
    _show_rows(progress.recorded_progress(warehouse))


def load(spark: SparkSession, args: Namespace) -> bool:
    """Validate, load, publish and consume the source data, then verify completeness."""
    topics = _open_topics(spark, args)
    outcomes = pipeline.load_all(
        spark, args.source, args.warehouse, args.batch_size, topics
    )
    return _show_rows(outcomes, trouble=_INCOMPLETE_FILTER)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build and test the staging, star-schema and mart models."""
    warehouse = Warehouse.open(spark, args.warehouse)
    _show_rows(model_sizes(build_models(warehouse)))
    if args.register is not None:
        register_views(warehouse, args.register)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register all models as catalog views that automatically reflect later loads."""
    register_views(Warehouse.open(spark, args.warehouse), args.prefix)


def rebuild(spark: SparkSession, args: Namespace) -> bool:
    """Load, build and test a new warehouse, and print its report."""
    pipeline.rebuild(spark, args.source, args.warehouse, args.batch_size)
    report(spark, args)
    return _show_rows(
        Warehouse(spark, args.warehouse).read(LOAD_OUTCOMES), trouble=_INCOMPLETE_FILTER
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Print row counts, the delivery check, leaders and loader totals."""
    print(render(build_report_lines(Warehouse.open(spark, args.warehouse))), end="")


def dashboards(spark: SparkSession, args: Namespace) -> None:
    """Refresh the tables behind the loader dashboard and the business dashboard."""
    warehouse = Warehouse.open(spark, args.warehouse)
    end = args.as_of or utc_now()
    monitoring_dashboard.refresh(
        warehouse, args.start or end - monitoring_dashboard.DEFAULT_TIME_RANGE, end
    )
    _show_rows(analytics_dashboard.refresh_dashboard(warehouse))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job to update its live table."""
    warehouse = Warehouse(spark, args.warehouse)
    start_job, log_table = _STREAMS[args.job]
    if log_table:
        source = warehouse.table(log_table).follow()
    else:
        source = _open_topics(spark, args).follow([entity.topic for entity in EVENTS])
    await_termination(start_job(source, warehouse, every=args.every))


def lag(spark: SparkSession, args: Namespace) -> bool:
    """Check consumer lag against the latest topic offsets."""
    consumer_lag = progress.check_lag(
        _open_topics(spark, args), Warehouse.open(spark, args.warehouse)
    )
    return _show_rows(consumer_lag, trouble="alert")


def refresh_laps(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the lap summary, recomputing only races with new laps."""
    _show_rows(lap_summary.refresh(Warehouse.open(spark, args.warehouse), args.as_of))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Drop superseded raw versions and compact small appends in the other tables."""
    warehouse = Warehouse.open(spark, args.warehouse)
    compaction.compact_rollup(warehouse)
    compaction.compact_stream_tables(warehouse)
    _show_rows(compaction.compact_raw_tables(warehouse))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove audit rows older than the retention period."""
    warehouse = Warehouse.open(spark, args.warehouse)
    _show_rows(retention.expire_logs(warehouse, args.as_of or utc_now(), args.days))


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back raw rows loaded within a time range and move them to quarantine."""
    _show_rows(roll_back(Warehouse.open(spark, args.warehouse), args.first, args.end))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List directories no longer referenced by any table. Nothing is deleted."""
    for path in Warehouse.open(spark, args.warehouse).superseded_paths():
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show or save its result."""
    run = QUERIES[args.name]
    _write_or_show(
        run(spark, args.warehouse, **_parse_parameters(run, args.set)), args.output
    )


def sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a SQL statement against the raw tables, logs and models, and show or save its result."""
    create_session_views(Warehouse.open(spark, args.warehouse))
    try:
        df = spark.sql(args.statement)
    except AnalysisException as error:
        print(f"kerbstone: {error.getMessage()}", file=sys.stderr)
        return True
    _write_or_show(df, args.output)
    return False


def _get_defaults(run: Query) -> dict[str, object]:
    parameters = inspect.signature(run).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_parameters(run: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse each ``name=value`` assignment using the type of the parameter's default."""
    defaults, values = _get_defaults(run), {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        try:
            param_type = type(defaults[name])
            values[name] = _TYPE_PARSERS.get(param_type, param_type)(text)
        except (KeyError, ValueError):
            raise ArgumentTypeError(
                f"cannot set {name}={text} in {_describe(run)}"
            ) from None
    return values


def _describe(run: Query) -> str:
    settings = "".join(
        f" [{name}={value}]" for name, value in _get_defaults(run).items()
    )
    return f"{run.__name__}{settings}\n    {inspect.getdoc(run)}"


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show_rows(df)


def _open_topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(
            spark, args.kafka, args.topic_prefix, partitions=args.partitions
        )
    return TableTopics(Warehouse(spark, args.warehouse))


def _show_rows(df: DataFrame, trouble: str | None = None) -> bool:
    """Show the first rows. If any match the ``trouble`` filter, show only those and return True."""
    has_failures = trouble is not None and not df.filter(trouble).isEmpty()
    (df.filter(trouble) if has_failures else df).show(_MAX_DISPLAY_ROWS, truncate=80)
    return has_failures


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


_ARGUMENTS = {
    "source": {"help": "a folder of CSV files, or of numbered folders of them"},
    "warehouse": {"help": "the folder of tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "a query listed below",
    },
    "statement": {"help": "Spark SQL, such as 'SELECT * FROM mart_season_summary'"},
    "job": {"choices": list(_STREAMS)},
    "first": {
        "type": datetime.fromisoformat,
        "help": "the first load time to withdraw, in UTC",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first later load time to keep, in UTC",
    },
    "--table": {
        "choices": ["all", *(entity.name for entity in EVENTS)],
        "default": "all",
    },
    "--batch-size": {"type": _positive, "default": DEFAULT_BATCH_SIZE},
    "--kafka": {
        "metavar": "SERVERS",
        "help": "use Kafka instead of the warehouse's topic table",
    },
    "--topic-prefix": {
        "default": "",
        "help": "what the topic names begin with in Kafka",
    },
    "--partitions": {
        "type": _positive,
        "default": 1,
        "help": "how many a Kafka topic has",
    },
    "--prefix": {
        "default": "",
        "help": "what the schema names raw, dwh and marts begin with",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, for example every '10 seconds'",
    },
    "--by-publication": {
        "action": "store_true",
        "help": "date rows by their envelope, so that a backlog of several runs keeps its order",
    },
    "--register": {
        "nargs": "?",
        "const": "",
        "metavar": "PREFIX",
        "help": "also publish the catalog views, with this before their schema names",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to use instead of now",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "the first minute of the charts, in UTC",
    },
    "--days": {"type": _positive, "default": retention.RETENTION_DAYS},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query; times are in UTC and spans in seconds",
    },
    "--output": {"help": "a new folder for the result as Parquet"},
}

_BROKER_OPTIONS = ("--kafka", "--topic-prefix", "--partitions")

_COMMANDS = {
    check: ("source",),
    quarantine: ("source", "warehouse"),
    preview: ("source", "warehouse"),
    load_dimensions: ("source", "warehouse"),
    replay: ("source", "warehouse", "--table", "--batch-size", *_BROKER_OPTIONS),
    recover: ("source", "warehouse", *_BROKER_OPTIONS),
    consume: ("warehouse", "--table", "--by-publication", "--every", *_BROKER_OPTIONS),
    load: ("source", "warehouse", "--batch-size", *_BROKER_OPTIONS),
    build: ("warehouse", "--register"),
    publish: ("warehouse", "--prefix"),
    rebuild: ("source", "warehouse", "--batch-size"),
    report: ("warehouse",),
    dashboards: ("warehouse", "--start", "--as-of"),
    stream: ("job", "warehouse", "--every", *_BROKER_OPTIONS),
    lag: ("warehouse", *_BROKER_OPTIONS),
    refresh_laps: ("warehouse", "--as-of"),
    compact: ("warehouse",),
    expire: ("warehouse", "--days", "--as-of"),
    rollback: ("warehouse", "first", "end"),
    superseded: ("warehouse",),
    query: ("name", "warehouse", "--set", "--output"),
    sql: ("statement", "warehouse", "--output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbstone", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on the cores of this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        description = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if handler is query:
            subparser.epilog = "\n".join(map(_describe, QUERIES.values()))
            subparser.formatter_class = RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        local_session() if args.local else build_session()
    )
    try:
        return 1 if args.run(spark, args) else 0
    except ArgumentTypeError as error:
        parser.error(str(error))
    except (ChecksFailed, MisplacedFiles, pipeline.NotCaughtUp, OSError) as error:
        print(f"kerbstone: {error}", file=sys.stderr)
        return 1
