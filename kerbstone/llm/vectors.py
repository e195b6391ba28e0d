"""Per-task matrix helpers, and random projection orderings that block similar vectors together."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.tasks import map_batches, ship_package

BLOCK_ROWS = 1024

_BLOCKS_PER_TASK = 32
_CODE_BITS = 62


def normalise_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to L2-normalised float64 rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def split_by(batch: pa.RecordBatch, keys: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield one sub-batch per distinct key."""
    for key in pc.unique(keys):
        yield batch.filter(pc.equal(keys, key))


def split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return split_by(batch, pc.list_value_length(batch["vector"]))


def required_orderings(num_rows: int, angle: float, probability: float) -> int:
    """Return the ordering count for a pair at ``angle`` to share a block with ``probability``."""
    tree_depth = math.log2(max(num_rows / BLOCK_ROWS, 1)) + 1
    miss_probability = max(1 - (1 - angle / math.pi) ** tree_depth, 0.25)
    return math.ceil(math.log(max(1 - probability, 1e-3)) / math.log(miss_probability))


def map_similar_blocks(
    df: DataFrame,
    num_rows: int,
    seeds: range,
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to blocks of (node, vector) rows whose vectors are likely to be similar.

    For each seed, rows are sorted by their random hyperplane sign bits, which is the leaf order
    of a random projection tree, and split into blocks. The sort spreads identical vectors across
    as many tasks as needed.
    """
    ship_package(df.sparkSession)
    sign_codes_udf = F.arrow_udf(
        lambda vectors: _sign_codes(vectors, seeds), "array<long>"
    )
    sort_keys = [
        "order",
        F.size("vector"),
        "code",
        F.xxhash64("node", F.col("order") + seeds.start),
    ]
    num_partitions = len(seeds) * math.ceil(
        max(num_rows, 1) / (BLOCK_ROWS * _BLOCKS_PER_TASK)
    )
    sorted_df = (
        df.select("*", F.posexplode(sign_codes_udf("vector")).alias("order", "code"))
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(sorted_df, partial(_apply_to_blocks, step=step), schema)


def _sign_codes(vectors: pa.ListArray, seeds: range) -> pa.ListArray:
    dims = pc.list_value_length(vectors).to_numpy()
    codes = np.zeros((len(vectors), len(seeds)), np.int64)
    for dim in np.unique(dims):
        matrix = normalise_rows(vectors.filter(dims == dim))
        for seed_index, seed in enumerate(seeds):
            planes = np.random.default_rng(seed).standard_normal((dim, _CODE_BITS))
            codes[dims == dim, seed_index] = (matrix @ planes > 0) @ (
                1 << np.arange(_CODE_BITS)
            )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * len(seeds), codes.ravel()
    )


def _apply_to_blocks(
    batch: pa.RecordBatch, step: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ordering_batch in split_by(batch, batch["order"]):
        for rows in split_by_dimension(ordering_batch):
            block_size = math.ceil(len(rows) / math.ceil(len(rows) / BLOCK_ROWS))
            for start in range(0, len(rows), block_size):
                yield step(rows.slice(start, block_size))
