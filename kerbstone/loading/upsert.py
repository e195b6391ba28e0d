"""Upserts of delivered files into a table with one row per business key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.loading.records import IS_GOOD, parse_lines, typed_columns
from kerbstone.operators.joins import broadcast_if_small, join_dimension
from kerbstone.operators.versions import max_row_per_key
from kerbstone.schema import Entity, TableSpec
from kerbstone.sources.scratch import ScratchSpace
from kerbstone.sources.warehouse import Warehouse


def merged_table(entity: Entity) -> TableSpec:
    """Return the spec of an entity's merged table, which has one row per business key."""
    return TableSpec(f"merged/{entity.name}", sort_by=entity.key)


def upsert_from_files(
    warehouse: Warehouse, lines: DataFrame, entity: Entity
) -> DataFrame:
    """Upsert an entity's files into its merged table, initialised from the current raw rows.

    A file with any validation error is skipped entirely, and the latest delivery of a key takes
    precedence. Each row of the new snapshot is labelled ``inserted``, ``updated``, ``unchanged``
    (delivered with the same values) or ``kept`` (not delivered).
    """
    table = warehouse.table(merged_table(entity))
    target = table.read() if table.exists() else warehouse.current(entity)
    with ScratchSpace(warehouse.spark) as scratch:
        parsed = parse_lines(lines, [entity]).select(
            "delivery_id", "is_header", "values", "fault"
        )
        return table.replace(
            _merge(
                target, _latest_delivered_records(scratch.save(parsed), entity), entity
            )
        )


def _latest_delivered_records(parsed: DataFrame, entity: Entity) -> DataFrame:
    invalid_deliveries = (
        parsed.filter("fault IS NOT NULL").select("delivery_id").distinct()
    )
    # Avoid a skewed shuffle by delivery: a single backfill may contain most of the records.
    invalid_deliveries = broadcast_if_small(
        invalid_deliveries, invalid_deliveries.count()
    )
    valid_records = join_dimension(
        parsed.filter(IS_GOOD), invalid_deliveries, ["delivery_id"], "left_anti"
    )
    typed_records = valid_records.select("delivery_id", *typed_columns(entity))
    return max_row_per_key(
        typed_records, entity.key, ["delivery_id", *entity.attributes]
    )


def _merge(target: DataFrame, source: DataFrame, entity: Entity) -> DataFrame:
    attributes = F.struct(*entity.attributes)
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(*entity.key, attributes.alias("old"))
        .join(
            source.select(*entity.key, attributes.alias("new")),
            list(entity.key),
            "full",
        )
        .select(
            *entity.key,
            F.coalesce(new, old).alias("merged"),
            change_type.alias("change"),
        )
        .select(*entity.key, "merged.*", "change")
    )
