"""Join strategies for skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_SIDE = 128

# About 10 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 250_000

_BITMAP_FILTER_BITS = 64 * MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if ``row_count`` is small enough.

    Intended for loops over checkpoints, whose size Spark cannot estimate until after a shuffle.
    """
    return df.hint("broadcast") if row_count <= MAX_BROADCAST_ROWS else df


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed facts to a dimension with one or a few rows per key.

    There is no broadcast hint, because dimensions grow with the data: Spark broadcasts a side
    if it is small enough, and otherwise AQE splits the skewed partitions. Skew join optimization
    requires that both sides come directly from a shuffle and that nothing downstream relies on the
    join's partitioning, which rules out a freshly deduplicated or aggregated dimension. Adding a
    hash of the keys as an extra join key forces dedicated shuffles, so it always applies.
    """
    fact_types = dict(facts.dtypes)
    dimension_types = dict(dimension.dtypes)
    if any(fact_types[key] != dimension_types[key] for key in keys):
        raise TypeError(
            f"the join keys {list(keys)} must have the same types on both sides"
        )
    hash_expr = f"hash({', '.join(keys)}) AS _route"
    hashed_dimension = dimension.selectExpr("*", hash_expr)
    return (
        facts.selectExpr("*", hash_expr)
        .join(hashed_dimension, [*keys, "_route"], how)
        .drop("_route")
    )


def join_dimension_with_defaults(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left join the dimension columns named in ``defaults``, filling nulls with their defaults."""
    fill_values = {name: value for name, value in defaults.items() if value is not None}
    joined_df = join_dimension(facts, dimension.select(*keys, *defaults), keys, "left")
    return joined_df.fillna(fill_values) if fill_values else joined_df


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` to reduce the shuffle in a later join.

    The keys are hashed into a bitmap of bounded size, which is broadcast. All matching rows are
    kept, along with a few false positives caused by hash collisions.
    """
    if df.schema[key].dataType != keys_df.schema[key].dataType:
        raise TypeError(f"the key {key} must have the same type on both sides")
    bit_index = f"pmod(xxhash64({key}), {_BITMAP_FILTER_BITS})"
    word_index = F.expr(f"{bit_index} div 64 AS _word")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(bitmap.hint("broadcast"), "_word")
    return joined_df.filter(bit_mask.bitwiseAND(F.col("_bits")) != 0).select(
        *df.columns
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    A key with more than ``TILE_SIDE`` rows on the right is split into a square grid. The ids hash
    each left row to one grid row and each right row to one grid column, so every match occurs in
    exactly one tile. Other keys use a single tile and are not replicated.
    """
    grid_sizes = (
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / TILE_SIDE).alias("_side"))
        .filter("_side > 1")
    )

    def assign_tiles(
        df: DataFrame, id_col: str, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        return (
            join_dimension_with_defaults(df, grid_sizes, keys, {"_side": 1})
            .withColumn(salt_axis, F.pmod(F.xxhash64(id_col), "_side"))
            .withColumn(replication_axis, F.expr("explode(sequence(0L, _side - 1))"))
            .drop("_side")
        )

    return (
        assign_tiles(left, left_id, "_row", "_column")
        .join(
            assign_tiles(right, right_id, "_column", "_row"), [*keys, "_row", "_column"]
        )
        .drop("_row", "_column")
    )
