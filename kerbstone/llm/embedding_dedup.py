"""Near-duplicate detection for embeddings, using NN-descent and a cosine similarity threshold.

A dense cluster of duplicates would need neighbour lists as large as the cluster, so it is first
collapsed into one graph node: a ball whose members lie within half the threshold angle of its
leader. By the triangle inequality all members are linked, so their links can be counted without
generating pairs. Every other vector shares a ball with its exact duplicates, if any. Members of
balls that the graph reports as near are then compared exactly, in tiles.
"""

import math
import warnings
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import stored, deterministic_uniform
from kerbstone.llm.nn_descent import NeighbourGraph
from kerbstone.llm.tasks import map_batches
from kerbstone.llm.vectors import (
    BLOCK_ROWS,
    map_similar_blocks,
    split_by_dimension,
    required_orderings,
    normalise_rows,
)
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import join_dimension, join_dimension_with_defaults
from kerbstone.sources.scratch import ScratchSpace

# Minimum close vectors in a block to form a dense cluster, and the number of orderings searched.
DENSE_CLUSTER_SIZE = 32
_DENSE_CLUSTER_ORDERINGS = 3

# Prevents rounding error from putting two vectors just below the cosine threshold in one ball.
_ANGLE_TOLERANCE = 1e-7


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    neighbours: int = 8,
    target_recall: float = 0.98,
    audit_queries: int = 2000,
    max_attempts: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each integer id.

    Every link has a cosine similarity of at least ``min_cosine`` in double precision.
    ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.
    The search is approximate. Recall is estimated by comparing the leaders of about
    ``audit_queries`` random balls with all vectors outside their ball. While it is below
    ``target_recall``, the search continues with new random orderings, and warns if
    ``max_attempts`` is exhausted.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions never link. Rows are deduplicated by id, keeping the
    greatest valid vector. Null ids produce one row with no links or component, which is not kept.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    angle = math.acos(min_cosine)
    with ScratchSpace(embeddings.sparkSession) as scratch:
        all_nodes = scratch.save(_deduplicate_by_id(embeddings, id_col, vector_col))
        vectors = all_nodes.dropna()
        num_vectors = vectors.count()
        members = scratch.save(
            _assign_balls(vectors, num_vectors, angle / 2 - _ANGLE_TOLERANCE, scratch)
        )
        leaders = members.filter("node = ball").select("node", "vector", "radius")

        graph = NeighbourGraph(leaders, angle, neighbours, scratch)
        num_orderings = required_orderings(num_vectors, angle, target_recall)
        audit_fraction = audit_queries / max(leaders.count(), 1)
        for attempt in range(max_attempts):
            first_seed = _DENSE_CLUSTER_ORDERINGS + attempt * num_orderings
            graph.explore(range(first_seed, first_seed + num_orderings))
            graph.descend()
            cross_links = scratch.save(
                _links_between_balls(graph.near_pairs(), members, min_cosine)
            )
            recall = _estimate_recall(
                members, cross_links, min_cosine, audit_fraction, attempt
            )
            if recall >= target_recall:
                break
        else:
            warnings.warn(
                f"only {recall:.1%} of the audited links were found", stacklevel=2
            )

        roots = connected_components(cross_links.select("ball", "other"), scratch).toDF(
            "ball", "root"
        )
        assignments = join_dimension(
            members.select("node", "ball"), roots, ["ball"], "left"
        )
        internal_links = members.filter("size > 1").selectExpr(
            "node", "size - 1 AS links"
        )
        all_links = cross_links.select("node", "links").union(internal_links)
        link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
        component = F.coalesce("root", "ball", "node")
        return stored(
            all_nodes.select("node")
            .join(assignments, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                F.col("node").alias(id_col),
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                F.coalesce(component == F.col("node"), F.lit(False)).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
        )


def _deduplicate_by_id(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return one ``vector`` per ``node``, or null if the node has no finite, non-zero vector."""
    is_finite = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector_col, lambda x: x != 0)
    vectors = embeddings.select(
        F.col(id_col).cast("long"), F.when(is_valid, F.col(vector_col))
    )
    return (
        vectors.toDF("node", "vector")
        .groupBy("node")
        .agg(F.max("vector").alias("vector"))
    )


def _assign_balls(
    vectors: DataFrame, num_vectors: int, radius: float, scratch: ScratchSpace
) -> DataFrame:
    """Add each vector's ``ball`` (its smallest node id) and that ball's ``size`` and ``radius``."""
    link_clusters = partial(_link_dense_clusters, min_cosine=math.cos(radius))
    edges = map_similar_blocks(
        vectors,
        num_vectors,
        range(_DENSE_CLUSTER_ORDERINGS),
        link_clusters,
        "a long, b long",
    )
    duplicates = scratch.save(_find_exact_duplicates(vectors))
    clusters = connected_components(edges.union(duplicates), scratch).toDF(
        "node", "ball"
    )
    with_leaders = join_dimension(
        clusters.join(vectors, "node"), vectors.toDF("ball", "leader"), ["ball"]
    )
    angles = map_batches(
        with_leaders, _angles_to_leaders, "node long, ball long, angle double"
    )
    # Exact duplicates too far from their cluster's leader still share a ball with their original.
    within_radius = F.col("angle") <= radius
    assignment_cols = {
        "ball": F.when(within_radius, F.col("ball")).otherwise(F.col("original")),
        "angle": F.when(within_radius, F.col("angle")).otherwise(0.0),
    }
    candidates = angles.join(duplicates, "node", "left").withColumns(assignment_cols)
    followers = scratch.save(candidates.drop("original").dropna())
    ball_stats = (F.count("*") + 1).alias("size"), F.max("angle").alias("radius")
    balls = followers.groupBy("ball").agg(*ball_stats)
    assigned = vectors.join(followers.drop("angle"), "node", "left")
    assigned = assigned.withColumn("ball", F.coalesce("ball", "node"))
    return join_dimension_with_defaults(
        assigned, balls, ["ball"], {"size": 1, "radius": 0.0}
    )


def _find_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to ``original``, the smallest node id with the same vector."""
    originals = (
        vectors.groupBy("vector")
        .agg(F.min("node").alias("original"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    duplicates = join_dimension(vectors, originals, ["vector"]).filter(
        "node != original"
    )
    return duplicates.select("node", "original")


def _link_dense_clusters(block: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Link each vector with a dense neighbourhood in the block to that neighbourhood's lowest id."""
    block = block.sort_by("node")
    ids = block["node"].to_numpy()
    unit_vectors = normalise_rows(block["vector"]).astype(np.float32)
    is_close = unit_vectors @ unit_vectors.T >= min_cosine
    is_dense = is_close.sum(axis=1) >= DENSE_CLUSTER_SIZE
    return pa.record_batch(
        [ids[is_dense], ids[is_close[is_dense].argmax(axis=1)]], ["a", "b"]
    )


def _angles_to_leaders(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for rows in split_by_dimension(batch):
        chords = np.linalg.norm(
            normalise_rows(rows["vector"]) - normalise_rows(rows["leader"]), axis=1
        )
        angles = 2 * np.arcsin(np.minimum(chords / 2, 1))
        yield rows.select(["node", "ball"]).append_column("angle", pa.array(angles))


def _links_between_balls(
    pairs: DataFrame, members: DataFrame, min_cosine: float
) -> DataFrame:
    """Count ``links`` per ``node`` across each near pair (ball, other), omitting zero counts."""
    pairs = pairs.toDF("ball", "other")
    paired_balls = pairs.selectExpr("explode(array(ball, other)) AS ball").distinct()
    tile_id = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_ROWS))
    tiles = (
        join_dimension(members, paired_balls, ["ball"], "left_semi")
        .groupBy("ball", tile_id)
        .agg(F.collect_list(F.struct("node", "vector")).alias("ours"))
        .select("ball", "ours")
    )
    tile_pairs = join_dimension(
        join_dimension(pairs, tiles, ["ball"]), tiles.toDF("other", "theirs"), ["other"]
    )
    count_links = partial(_count_links, min_cosine=min_cosine)
    return map_batches(
        tile_pairs, count_links, "ball long, other long, node long, links long"
    )


def _count_links(batch: pa.RecordBatch, min_cosine: float) -> Iterator[pa.RecordBatch]:
    records = []
    for ball, other, left_tile, right_tile in zip(
        *batch.select(["ball", "other", "ours", "theirs"])
    ):
        tiles = left_tile.values, right_tile.values
        left, right = (normalise_rows(tile.field("vector")) for tile in tiles)
        is_linked = left @ right.T >= min_cosine
        for tile, counts in zip(tiles, (is_linked.sum(axis=1), is_linked.sum(axis=0))):
            entries = zip(tile.field("node").to_pylist(), counts.tolist())
            records += [
                (ball.as_py(), other.as_py(), *entry) for entry in entries if entry[1]
            ]
    columns = np.array(records, np.int64).reshape(-1, 4).T
    yield pa.record_batch(list(columns), ["ball", "other", "node", "links"])


def _estimate_recall(
    members: DataFrame,
    cross_links: DataFrame,
    min_cosine: float,
    sample_fraction: float,
    seed: int,
) -> float:
    """Estimate the mean recall of cross-ball links over a sample of leaders.

    Links within a ball are correct by construction, so including them would inflate recall.
    """
    is_sampled = deterministic_uniform("node", F.lit(seed)) < sample_fraction
    vectors = members.select("node", "ball", "vector")
    found_links = cross_links.select("node", "links")
    leaders = vectors.filter("node = ball")
    queries_by_dim = {
        len(rows["vector"][0]): (
            rows["node"].to_numpy(),
            normalise_rows(rows["vector"]),
        )
        for batch in leaders.filter(is_sampled).toArrow().combine_chunks().to_batches()
        for rows in split_by_dimension(batch)
    }
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries_by_dim)

    def count_true_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), BLOCK_ROWS):
            for rows in split_by_dimension(batch.slice(start, BLOCK_ROWS)):
                if queries := broadcast_queries.value.get(len(rows["vector"][0])):
                    ids, unit_vectors = queries
                    is_linked = (
                        unit_vectors @ normalise_rows(rows["vector"]).T >= min_cosine
                    )
                    links = (is_linked & (ids[:, None] != rows["ball"].to_numpy())).sum(
                        axis=1
                    )
                    yield pa.record_batch(
                        [ids[links > 0], links[links > 0]], ["node", "due"]
                    )

    true_links = map_batches(vectors, count_true_links, "node long, due long")
    recall_by_node = (
        true_links.unionByName(found_links.filter(is_sampled), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.expr("coalesce(sum(links), 0) / sum(due)").alias("share"))
    )
    return recall_by_node.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]
