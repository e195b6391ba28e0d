"""Range-partition records by key into shards of nearly equal size.

Uses sample sort partitioning (Blelloch et al., SPAA 1991) with size-weighted samples. Only samples
and range statistics are collected to the driver; both scale with the shard count, not the data.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.documents import (
    pack_columns,
    stored,
    deterministic_uniform,
    unpack_columns,
)
from kerbstone.llm.tasks import ship_package
from kerbstone.operators.frames import create_literal_df

# Record sort order. The serial number breaks ties between otherwise identical rows.
_SORT_COLUMNS = ["has_key", "key", "tie", "serial"]
_KEY_PARTS = 2

# Split a range when its load exceeds this multiple of the target.
_OVERFULL_FACTOR = 2
# A range also counts as full at this multiple of the mean row count, however small its rows are.
_ROW_OVERHEAD = 8


class _Range(NamedTuple):
    number: int
    size: int
    rows: int
    first_key: object
    last_key: object


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    ranges_per_shard: int = 64,
    samples_per_range: int = 32,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot``, the contiguous zero-based row index within it.

    Key ranges are assigned in ascending order. Each shard is within about one range of an equal
    share of ``size``, unless individual records exceed that. Rows with the same key are co-located:
    a large group that does not fit starts the next shard, and is split only if needed for balance.

    Keys may be integers, strings or timestamps. Null keys sort first, and a size that is null or
    below 1 counts as 1. Duplicate rows each get their own slot. With fewer rows than shards, some
    shards are empty. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = stored(
        pack_columns(
            df,
            size=F.greatest(size.cast("long"), F.lit(1)),
            has_key=key.isNotNull(),
            key=key,
            tie=F.xxhash64(id_col),
            serial=F.monotonically_increasing_id(),
        )
    )
    ranged_df, ranges = _split_into_ranges(
        keyed_df, num_shards * ranges_per_shard, samples_per_range
    )
    assignments_df = create_literal_df(
        df.sparkSession,
        _assign_ranges_to_shards(ranges, num_shards, ranges_per_shard),
        "range int, shard int, first_slot long",
    )
    rank = F.row_number().over(Window.partitionBy("range").orderBy(*_SORT_COLUMNS))
    sharded_df = ranged_df.withColumn("rank", rank).join(
        F.broadcast(assignments_df), "range", "left"
    )
    return unpack_columns(
        sharded_df, {"shard": F.col("shard"), "slot": F.expr("first_slot + rank - 1")}
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to ``shard=N/part=M`` partitions, sorted by slot."""
    (
        sharded_df.withColumn("part", F.expr(f"slot div {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.parquet(path, partitionBy=["shard", "part"])
    )


def _split_into_ranges(
    df: DataFrame, num_ranges: int, samples_per_range: int
) -> tuple[DataFrame, list[_Range]]:
    """Start with one range and keep splitting until no range with multiple rows is overfull."""
    ranged_df = df.withColumn("range", F.lit(0))
    ranges = _collect_range_stats(ranged_df)
    if not ranges:
        return ranged_df, ranges
    target_size = ranges[0].size / num_ranges
    target_rows = _ROW_OVERHEAD * ranges[0].rows / num_ranges

    def compute_load(size, row_count):
        return size / target_size + row_count / target_rows

    splitters: set[tuple] = set()
    for iteration in count():
        overfull_ids = [
            r.number
            for r in ranges
            if r.rows > 1 and compute_load(r.size, r.rows) > _OVERFULL_FACTOR
        ]
        if not overfull_ids:
            break
        rand = deterministic_uniform(F.lit(iteration), "tie", "serial")
        sample = (
            ranged_df.withColumn("load", compute_load(F.col("size"), 1))
            .filter(
                (rand < F.col("load") * samples_per_range)
                & F.col("range").isin(overfull_ids)
            )
            .select(*_SORT_COLUMNS, F.greatest("load", F.lit(1 / samples_per_range)))
            .toArrow()
        )
        weighted_sample = sorted(
            zip(_to_tuples(sample.columns[:-1]), sample.columns[-1].to_pylist())
        )
        previous_splitters = sorted(splitters)
        for _, range_sample in groupby(
            weighted_sample, lambda x: bisect_right(previous_splitters, x[0])
        ):
            splitters.update(_quantile_boundaries(range_sample))
        ranged_df = _with_range(df, sorted(splitters))
        ranges = _collect_range_stats(ranged_df)
    return ranged_df, ranges


def _quantile_boundaries(sample: Iterator[tuple[tuple, float]]) -> Iterator[tuple]:
    """Yield boundaries that split a sorted sample into ranges with a load of at most 1.

    Where possible, a boundary precedes all rows with a given key. An oversized record gets its own
    range. A prefix of a sort key sorts before that key, and an extended tuple sorts just after it.
    """
    load, previous_key = 0.0, None
    for sort_key, weight in sample:
        key = sort_key[:_KEY_PARTS]
        if weight > 1:
            yield from (sort_key, (*sort_key, 0))
            load = weight = 0.0
        elif load + weight > 1:
            yield sort_key if key == previous_key else key
            load = 0.0
        load, previous_key = load + weight, key


def _with_range(df: DataFrame, splitters: list[tuple]) -> DataFrame:
    ship_package(df.sparkSession)
    splitters_bc = df.sparkSession.sparkContext.broadcast(splitters)

    def get_range_ids(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(splitters_bc.value, key) for key in _to_tuples(columns)],
            pa.int32(),
        )

    return df.withColumn("range", F.arrow_udf(get_range_ids, "int")(*_SORT_COLUMNS))


def _to_tuples(columns) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _collect_range_stats(ranged_df: DataFrame) -> list[_Range]:
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")
    )
    return sorted(_Range(*row) for row in stats_df.collect())


def _assign_ranges_to_shards(
    ranges: list[_Range], num_shards: int, ranges_per_shard: int
) -> Iterator[dict]:
    """Fill shards in order, targeting an equal share of the remaining size for each."""
    remaining_size = _total_size(ranges)
    queue = _bundle_ranges_by_key(ranges, remaining_size / num_shards)
    for shard in range(num_shards):
        target_size = remaining_size / (num_shards - shard)
        tolerance = target_size / ranges_per_shard if shard < num_shards - 1 else 0
        slot = 0
        for key_range in _fill_shard(queue, target_size, tolerance):
            yield {"range": key_range.number, "shard": shard, "first_slot": slot}
            slot = slot + key_range.rows
            remaining_size = remaining_size - key_range.size


def _bundle_ranges_by_key(
    ranges: list[_Range], target_size: float
) -> deque[list[_Range]]:
    """Bundle consecutive ranges that share a key. Records larger than a shard are queued first."""
    runs: list[list[_Range]] = []
    for key_range in ranges:
        if runs and runs[-1][-1].last_key == key_range.first_key:
            runs[-1].append(key_range)
        else:
            runs.append([key_range])
    bundles = [
        part
        for run in runs
        for part in ([run] if _total_size(run) <= target_size else _split_bundle(run))
    ]
    return deque(sorted(bundles, key=lambda bundle: _total_size(bundle) <= target_size))


def _fill_shard(
    queue: deque[list[_Range]], capacity: float, tolerance: float
) -> list[_Range]:
    """Dequeue bundles until the shard is full. Requeue any that do not fit at the front."""
    assigned: list[_Range] = []
    skipped: list[list[_Range]] = []
    while queue and capacity > tolerance:
        bundle = queue.popleft()
        if _total_size(bundle) <= capacity + tolerance or (
            not assigned and len(bundle) == 1
        ):
            assigned += bundle
            capacity -= _total_size(bundle)
        else:
            skipped.append(bundle)
        if (
            not queue
            and capacity > tolerance
            and len(longest := max(skipped, key=len, default=[])) > 1
        ):
            skipped.remove(longest)
            queue.extend(_split_bundle(longest))
    queue.extendleft(reversed(skipped))
    return assigned


def _split_bundle(bundle: list[_Range]) -> list[list[_Range]]:
    return [[key_range] for key_range in bundle]


def _total_size(ranges: list[_Range]) -> int:
    return sum(key_range.size for key_range in ranges)
