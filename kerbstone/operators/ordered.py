"""Window functions over groups that may be too large for a single task.

Each group is split into consecutive blocks that are scanned independently. The results are then
merged with cross-block values computed from a summary with one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BlockScan:
    """A window function that can be computed block by block.

    ``over`` applies the function to a column, ``summary`` aggregates a block to a single value,
    and ``merge`` combines the within-block result with the result over the block summaries.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(column: str) -> BlockScan:
    """Return a scan for the group's running sum, excluding the current row."""
    return BlockScan(
        column,
        lambda value, window: F.sum(value).over(_cumulative_window(window))
        - F.col(value),
        lambda value, order: F.sum(value),
        lambda within_block, cross_block: within_block + cross_block,
    )


def group_sum(column: str) -> BlockScan:
    """Return a scan for the sum over the whole group."""
    return BlockScan(
        column,
        lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda value, order: F.sum(value),
        lambda within_block, cross_block: cross_block,
    )


def first(column: str) -> BlockScan:
    """Return a scan for the value in the first row of the group."""
    return BlockScan(
        column,
        lambda value, window: F.first(value).over(_cumulative_window(window)),
        F.min_by,
        lambda within_block, cross_block: cross_block,
    )


def previous(column: str) -> BlockScan:
    """Return a scan for the previous row's value (``lag``). The column must not contain nulls."""
    return BlockScan(
        column, lambda value, window: F.lag(value).over(window), F.max_by, F.coalesce
    )


def following(column: str) -> BlockScan:
    """Return a scan for the next row's value (``lead``). The column must not contain nulls."""
    return BlockScan(
        column, lambda value, window: F.lead(value).over(window), F.min_by, F.coalesce
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def scan_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    **scans: BlockScan
) -> DataFrame:
    """Add one column per scan, evaluated over each group in ascending ``order``.

    ``order`` must be unique within a group, and ``block_id`` must be non-decreasing in that order.
    ``rows`` is evaluated twice, so it must be deterministic.
    """
    blocked_df = rows.withColumn("_block", block_id)
    sort_key = F.struct(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    within_block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    summaries = blocked_df.groupBy(*keys, "_block").agg(
        *(
            scan.summary(scan.column, sort_key).alias(name)
            for name, scan in scans.items()
        )
    )
    cross_block_values = F.struct(
        *(
            scan.over(name, cross_block_window).alias(name)
            for name, scan in scans.items()
        )
    )
    merged_cols = (
        scan.merge(
            scan.over(scan.column, within_block_window), F.col("_carried")[name]
        ).alias(name)
        for name, scan in scans.items()
    )
    cross_block_df = summaries.select(
        *keys, "_block", cross_block_values.alias("_carried")
    )
    return blocked_df.join(cross_block_df, [*keys, "_block"]).select(
        *rows.columns, *merged_cols
    )
