"""Dry-run preview of how loading a delivery would change the current rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.loading.records import IS_GOOD, typed_columns
from kerbstone.operators.frames import union_all
from kerbstone.operators.joins import join_dimension, prefilter_by_bitmap
from kerbstone.operators.versions import get_latest_versions, max_row_per_key
from kerbstone.schema import ENTITIES, Entity
from kerbstone.session import run_concurrently
from kerbstone.sources.scratch import ScratchSpace, checkpoint_reliably
from kerbstone.sources.warehouse import Warehouse


def pending_changes(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row per delivery and business key whose valid record differs from the current row.

    ``change`` is ``new`` for an unknown key, ``reverts`` if the record matches an older stored
    version and would therefore undo a correction, and ``changed`` otherwise.
    """
    valid_records = records.filter(IS_GOOD)
    with ScratchSpace(warehouse.spark) as scratch:
        jobs = (
            partial(
                _detect_changes, valid_records, warehouse.raw(entity), entity, scratch
            )
            for entity in ENTITIES
        )
        return checkpoint_reliably(union_all(run_concurrently(warehouse.spark, jobs)))


def _detect_changes(
    records: DataFrame, versions: DataFrame, entity: Entity, scratch: ScratchSpace
) -> DataFrame:
    key = entity.key
    attributes = F.struct(*entity.attributes)
    entity_records = records.filter(F.col("file_name") == entity.file_name)
    entity_records = entity_records.select("delivery_id", *typed_columns(entity))
    incoming = max_row_per_key(entity_records, ["delivery_id", *key], entity.attributes)
    incoming = incoming.select("delivery_id", *key, attributes.alias("new"))

    # Resolve versions only for the incoming keys, which are a small fraction of the raw table.
    candidates = prefilter_by_bitmap(versions, entity_records, key[0])
    matched = scratch.save(
        join_dimension(
            candidates, entity_records.select(*key).distinct(), key, "left_semi"
        )
    )
    current = get_latest_versions(matched, entity).select(*key, attributes.alias("old"))
    history = matched.select(
        *key, attributes.alias("new"), F.lit(True).alias("stored")
    ).distinct()
    # Force sort-merge joins: versions compress so well that Spark would broadcast millions of rows.
    current = current.hint("merge")
    history = history.hint("merge")

    joined = join_dimension(incoming, current, key, "left")
    diff_sql = ", ".join(
        f"if(new.{c} <=> old.{c}, NULL, '{c}')" for c in entity.attributes
    )
    return join_dimension(
        joined.filter("NOT (new <=> old)"), history, [*key, "new"], "left"
    ).selectExpr(
        "delivery_id",
        f"'{entity.name}' AS target_table",
        f"concat_ws('/', {', '.join(key)}) AS business_key",
        "CASE WHEN old IS NULL THEN 'new' WHEN stored THEN 'reverts' ELSE 'changed' END AS change",
        f"if(old IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns",
    )
