"""Deduplication, upserts and change detection for versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.schema import Entity


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order`` expressions such as ``"points DESC"``.

    Spark plans this with a window group limit on both sides of the shuffle, so each task emits one
    row per key regardless of how many duplicates it reads.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS _position")
    return ranked_df.filter("_position = 1").drop("_position")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_cols`` values per key, treating nulls as lowest."""
    return first_per_key(df, keys, [f"{name} DESC NULLS LAST" for name in order_cols])


def get_latest_versions(
    versions: DataFrame, entity: Entity, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently loaded version per business key and any ``extra_keys``.

    Ties on ``loaded_at`` are broken by the non-key columns, so the result never depends on row
    order or partitioning. The input may already have been pruned by ``drop_columns_after``.
    """
    last_col = next(
        name for name in reversed(entity.columns) if name in versions.columns
    )
    tiebreak_cols = [
        name for name in entity.columns_through(last_col) if name not in entity.key
    ]
    return max_row_per_key(
        versions, [*entity.key, *extra_keys], ["loaded_at", *tiebreak_cols]
    )


def drop_columns_after(
    versions: DataFrame, entity: Entity, last_col: str | None
) -> DataFrame:
    """Prune the entity's columns after ``last_col``, for jobs that do not need them.

    Deduplication breaks ties column by column, so a later column only matters for versions that
    match on all earlier ones. Spark cannot infer this and would read and shuffle every column.
    """
    return versions.selectExpr(*entity.columns_through(last_col), "loaded_at")


def apply_upserts(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return ``target_df`` with each key's latest change upserted. Few changes cost only a scan."""
    unchanged_df = target_df.join(changes_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(max_row_per_key(changes_df, keys, [version_col]))


def with_change_type(
    current_df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    labels: tuple[str, str, str] = ("inserted", "updated", "unchanged"),
) -> DataFrame:
    """Add ``change``, marking each row as inserted, updated or unchanged since ``previous_df``."""
    inserted, updated, unchanged = labels
    new_values = F.struct(*compare_cols)
    old_values = F.col("_before")
    change_type = (
        F.when(old_values.isNull(), inserted)
        .when(old_values == new_values, unchanged)
        .otherwise(updated)
    )
    return (
        current_df.join(
            previous_df.select(*keys, new_values.alias("_before")), list(keys), "left"
        )
        .withColumn("change", change_type)
        .drop("_before")
    )
