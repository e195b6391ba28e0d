"""Read-only integrity queries over a warehouse directory."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbstone import schema
from kerbstone.integrity import consistency, history, reconcile
from kerbstone.operators.frames import repartition_if_needed, union_all
from kerbstone.plans.models import view
from kerbstone.session import run_concurrently
from kerbstone.sources.warehouse import Warehouse

DEFAULT_AS_OF = datetime(2025, 2, 15, tzinfo=UTC)


def _read_raw_tables(
    warehouse: Warehouse, entities: Sequence[schema.Entity]
) -> reconcile.RawTables:
    return {entity: warehouse.raw(entity) for entity in entities}


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the eight raw tables, including duplicates."""
    return reconcile.raw_row_counts(
        _read_raw_tables(Warehouse.open(spark, folder), schema.ENTITIES)
    )


def reconcile_published(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile published row counts in the audit log with raw row counts, per event table."""
    warehouse = Warehouse.open(spark, folder)
    batches = warehouse.read(schema.LOAD_BATCHES)
    return reconcile.reconcile_published_with_raw(
        batches, _read_raw_tables(warehouse, schema.EVENTS)
    )


def raw_table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each raw table's freshness against its latest successful, non-empty load batch."""
    warehouse = Warehouse.open(spark, folder)
    batches = warehouse.read(schema.LOAD_BATCHES)
    return reconcile.check_freshness(
        batches, _read_raw_tables(warehouse, schema.ENTITIES)
    )


def unstored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid messages that are missing from the raw tables, with their topic offsets."""
    warehouse = Warehouse.open(spark, folder)
    messages = warehouse.read(schema.TOPIC_MESSAGES)
    checks = (
        partial(
            reconcile.unstored_events, messages, warehouse.table(entity.raw), entity
        )
        for entity in schema.EVENTS
    )
    return union_all(run_concurrently(spark, checks))


def reconcile_runs_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile published row counts in the audit log with topic messages, per run and table."""
    warehouse = Warehouse.open(spark, folder)
    messages = repartition_if_needed(warehouse.read(schema.TOPIC_MESSAGES))
    return reconcile.reconcile_runs_with_topics(
        messages, warehouse.read(schema.LOAD_BATCHES)
    )


def ingestion_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source record counts and business keys with each raw event table."""
    warehouse = Warehouse.open(spark, folder)
    lines = repartition_if_needed(warehouse.read(schema.CSV_LINES))
    return reconcile.reconcile_sources_with_raw(
        lines, _read_raw_tables(warehouse, schema.EVENTS)
    )


def raw_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys in the raw tables and report whether their rows conflict."""
    raw = _read_raw_tables(Warehouse.open(spark, folder), schema.ENTITIES)
    checks = (
        partial(consistency.duplicate_keys, df, entity) for entity, df in raw.items()
    )
    return union_all(run_concurrently(spark, checks))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return race, driver, constructor and circuit IDs that are referenced but not loaded."""
    return consistency.orphan_references(
        _read_raw_tables(Warehouse.open(spark, folder), schema.ENTITIES)
    )


def classification_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return races whose current results have unassigned, duplicate or skipped positions."""
    results = Warehouse.open(spark, folder).current(
        schema.RESULTS, through="position_order"
    )
    return consistency.classification_conflicts(results)


def laps_against_results(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each driver's lap count and total time with the official race result."""
    warehouse = Warehouse.open(spark, folder)
    laps = view(warehouse, "fact_lap_times")
    results = warehouse.current(schema.RESULTS, through="milliseconds")
    return consistency.reconcile_laps_with_results(laps, results)


def driver_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's version history with validity intervals."""
    versions = Warehouse.open(spark, folder).raw(schema.DRIVERS)
    return history.version_history(versions, schema.DRIVERS)


def constructor_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each constructor's version history, for looking up its name as of any load time."""
    versions = Warehouse.open(spark, folder).raw(schema.CONSTRUCTORS)
    return history.version_history(versions, schema.CONSTRUCTORS)


def result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return all result corrections, flagging those that revert an earlier correction."""
    return history.result_corrections(Warehouse.open(spark, folder).raw(schema.RESULTS))


def driver_points_as_of(
    spark: SparkSession, folder: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each driver's points as of a load time, alongside restated and current totals."""
    return history.points_as_of(
        Warehouse.open(spark, folder).raw(schema.RESULTS), moment
    )
