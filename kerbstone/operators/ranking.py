"""Top-N, rank and exact median operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.joins import join_dimension
from kerbstone.operators.ordered import group_sum, scan_blocks, preceding_sum

# 32-bit integers fall into at most 2^16 blocks of at most 2^16 distinct values.
INTEGER_BLOCK_WIDTH = 2**16


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``place``. Each task emits only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")


def with_rank(
    df: DataFrame, keys: Sequence[str], scores: Sequence[Column], block_width: float
) -> DataFrame:
    """Add ``place``, the rank within each group by ascending ``scores``, as in SQL ``RANK``.

    Rows are first counted by score, so any number of ties collapses to one row. The distinct
    scores are then ranked in blocks that span ``block_width`` of the first score.
    """
    score_cols = [f"_score{index}" for index in range(len(scores))]
    scored_df = df.withColumns(dict(zip(score_cols, scores)))
    score_counts = scored_df.groupBy(*keys, *score_cols).count()
    block_id = F.rint(F.col(score_cols[0]) / block_width)
    ranks = scan_blocks(
        score_counts, keys, score_cols, block_id, ahead=preceding_sum("count")
    ).select(*keys, *score_cols, (F.col("ahead") + 1).cast("int").alias("place"))
    return join_dimension(scored_df, ranks, [*keys, *score_cols]).select(
        *df.columns, "place"
    )


def order_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count``, ``least`` and exact ``median`` of a 32-bit integer column per group.

    The median is derived from a cumulative histogram, because Spark's built-in median would hold
    all of a group's distinct values in the memory of a single task.
    """
    histogram = scan_blocks(
        df.groupBy(*keys, value_col).count(),
        keys,
        [value_col],
        F.floor(F.col(value_col) / INTEGER_BLOCK_WIDTH),
        below=preceding_sum("count"),
        total=group_sum("count"),
    )
    is_median_bin = F.expr("2 * below <= total AND 2 * (below + count) >= total")
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("least"),
        F.avg(F.when(is_median_bin, F.col(value_col))).alias("median"),
    )
