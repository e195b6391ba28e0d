"""NN-descent: refines a nearest-neighbour graph by comparing each node's neighbours pairwise.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (WWW 2011). A node is a ``vector`` with a ``radius``, and represents the vectors within
that angle of it. The ``gap`` between two nodes is their angle minus both radii.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.tasks import map_batches
from kerbstone.llm.vectors import map_similar_blocks, split_by, normalise_rows
from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace

# Longer neighbour lists are rehashed into buckets of about this size for each local join.
JOIN_SIZE = 48

# Gaps are computed in single precision, so a gap this far above the angle still counts as near.
_ROUNDING_TOLERANCE = 2e-3
_LISTS_PER_BATCH = 1000
_CANDIDATE_SCHEMA = "node long, other long, gap float"


class NeighbourGraph:
    """The nearest known neighbours of rows (node, vector, radius), materialised after each step.

    Each list holds ``neighbours`` entries. When all its entries are within ``angle``, its capacity
    doubles until it exceeds the number of near entries, so no near pair is ever evicted.
    """

    def __init__(
        self, nodes: DataFrame, angle: float, neighbours: int, scratch: ScratchSpace
    ):
        self._nodes, self._count = nodes, nodes.count()
        self._near = angle + _ROUNDING_TOLERANCE
        self._neighbours = neighbours
        self._scratch = scratch
        self._joins = count()
        self._lists: DataFrame | None = None

    def explore(self, seeds: range) -> None:
        """Add each node's nearest candidates, and all near ones, from blocks of random orderings."""
        find_candidates = partial(
            _block_offers, best=max(1, self._neighbours // 2), near=self._near
        )
        self._accept(
            map_similar_blocks(
                self._nodes, self._count, seeds, find_candidates, _CANDIDATE_SCHEMA
            )
        )

    def descend(self) -> None:
        """Run local joins over neighbours of neighbours until no new near pair is found."""
        while True:
            self._accept(self._local_join())
            if self._lists.filter(
                F.col("fresh") & (F.col("gap") <= self._near)
            ).isEmpty():
                return

    def near_pairs(self) -> DataFrame:
        """Return each pair (node, other) whose gap is within the threshold angle, exactly once."""
        near_edges = self._lists.filter(F.col("gap") <= self._near)
        return near_edges.filter("node < other").select("node", "other")

    def _local_join(self) -> DataFrame:
        """Generate candidate pairs within each neighbour list that changed in the last step."""
        bucket = F.pmod(F.xxhash64("node", "other", F.lit(next(self._joins))), "parts")
        entries = self._lists.filter("changed").select(
            F.col("node").alias("owner"),
            bucket.alias("part"),
            F.col("other").alias("node"),
        )
        lists = (
            join_dimension(entries, self._nodes, ["node"])
            .groupBy("owner", "part", F.size("vector").alias("length"))
            .agg(F.collect_list(F.struct("node", "radius", "vector")).alias("members"))
            .select("length", "members")
        )
        return map_batches(
            lists, partial(_generate_candidates, near=self._near), _CANDIDATE_SCHEMA
        )

    def _accept(self, candidates: DataFrame) -> None:
        """Merge candidates into the neighbour lists, adding near pairs in both directions."""
        is_near = F.col("gap") <= self._near
        forward = F.expr("(node, other)")
        reverse = F.expr("(other AS node, node AS other)")
        edges = F.inline(
            F.when(is_near, F.array(forward, reverse)).otherwise(F.array(forward))
        )
        entries = candidates.select(edges, "gap", F.lit(True).alias("fresh"))
        if self._lists is not None:
            entries = entries.union(
                self._lists.select("node", "other", "gap", F.lit(False))
            )

        gap_window = Window.partitionBy("node").orderBy("gap", "other")
        full_window = gap_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        load_factor = (F.count_if(is_near).over(full_window) + 1) / self._neighbours
        capacity = self._neighbours * F.pow(
            2, F.greatest(F.ceil(F.log2(load_factor)), F.lit(0))
        )
        self._lists = self._scratch.save(
            entries.groupBy("node", "other")
            .agg(F.min("gap").alias("gap"), F.every("fresh").alias("fresh"))
            .withColumn("fits", F.row_number().over(gap_window) <= capacity)
            .filter("fits")
            .withColumn("changed", F.some("fresh").over(full_window))
            .withColumn("parts", F.ceil(F.count("*").over(full_window) / JOIN_SIZE))
            .drop("fits")
        )


def _block_offers(block: pa.RecordBatch, best: int, near: float) -> pa.RecordBatch:
    return _select_group_candidates(block, len(block), best, near)


def _generate_candidates(
    lists: pa.RecordBatch, near: float
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(lists), _LISTS_PER_BATCH):
        batch = lists.slice(start, _LISTS_PER_BATCH)
        for dim_group in split_by(batch, batch["length"]):
            for size_group in split_by(
                dim_group, pc.list_value_length(dim_group["members"])
            ):
                members = pa.RecordBatch.from_struct_array(
                    size_group["members"].flatten()
                )
                yield _select_group_candidates(
                    members, len(members) // len(size_group), 1, near
                )


def _select_group_candidates(
    members: pa.RecordBatch, size: int, best: int, near: float
) -> pa.RecordBatch:
    """Select candidate pairs within each group of ``size`` rows.

    Each member is paired with its ``best`` nearest neighbours and all with a gap up to ``near``.
    """
    ids = members["node"].to_numpy().reshape(-1, size)
    radii = members["radius"].to_numpy().astype(np.float32).reshape(-1, size)
    unit_vectors = (
        normalise_rows(members["vector"]).astype(np.float32).reshape(len(ids), size, -1)
    )
    gaps = np.arccos(np.clip(unit_vectors @ unit_vectors.transpose(0, 2, 1), -1, 1))
    gaps -= radii[:, :, None] + radii[:, None, :]
    gaps[:, np.arange(size), np.arange(size)] = np.inf
    is_candidate = gaps <= near
    if best := min(best, size - 1):
        np.put_along_axis(
            is_candidate, np.argpartition(gaps, best - 1)[:, :, :best], True, axis=2
        )
    group, src, dst = np.nonzero(is_candidate)
    columns = [ids[group, src], ids[group, dst], gaps[group, src, dst]]
    return pa.record_batch(columns, ["node", "other", "gap"])
