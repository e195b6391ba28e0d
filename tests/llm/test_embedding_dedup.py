"""Test embedding deduplication links and components against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import embedding_dedup, nn_descent
from kerbstone.llm.embedding_dedup import embedding_groups
from kerbstone.llm.nn_descent import NeighbourGraph
from kerbstone.sources.scratch import ScratchSpace
from tests.comparing import rows_of

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )


def make_vector_cluster(rng, num_vectors, noise_std):
    return rng.standard_normal(48) + noise_std * rng.standard_normal((num_vectors, 48))


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(vectors)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, label, n == label) for n, label in enumerate(labels)
    ]


@pytest.fixture
def sparse_start(monkeypatch):
    """Emit only each node's top candidates per block, as if other neighbours were in other blocks."""
    select_candidates = nn_descent._select_group_candidates

    def select_top_k(block, top_k, threshold):
        return select_candidates(block, len(block), top_k, -math.inf)

    monkeypatch.setattr(nn_descent, "_block_offers", select_top_k)


def test_finds_dense_clusters_loose_clusters_chains_and_pairs(spark):
    rng = np.random.default_rng(0)
    angles = np.arange(12) * 0.4
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 46)])
    clusters = [
        make_vector_cluster(rng, 700, 0.05),
        make_vector_cluster(rng, 300, 0),
        make_vector_cluster(rng, 150, 0.17),
    ]
    clusters += [
        make_vector_cluster(rng, 40, 0.3),
        *(make_vector_cluster(rng, 2, 0.2) for _ in range(60)),
    ]
    vectors = rng.permutation(
        np.vstack([*clusters, chain, rng.standard_normal((1200, 48))])
    )
    result_df = embedding_groups(embeddings(spark, list(vectors)))
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors)
    assert result_df.first().audited_recall == 1


def test_links_small_clusters_of_exact_or_near_duplicates(spark):
    rng, clusters = np.random.default_rng(3), []
    for noise_std in (0, 1e-3):
        base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        for centre in (base, 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal):
            clusters.append(centre + noise_std * rng.standard_normal((10, 48)))
    # Background vectors are orthogonal to the clusters, so none can act as a shared neighbour.
    background = np.pad(rng.standard_normal((900, 48)), [(0, 0), (48, 0)])
    vectors = rng.permutation(
        np.vstack([np.pad(np.vstack(clusters), [(0, 0), (0, 48)]), background])
    )
    actual = rows_of(
        embedding_groups(embeddings(spark, list(vectors))), *RESULT_COLUMNS
    )
    assert sum(row[1] for row in actual) // 2 == 380
    assert actual == brute_force_dedup(vectors)


def test_assigns_identical_vectors_to_same_ball_at_cluster_edge(spark):
    angles = [*np.repeat([0, 0.15, 0.3], 20).tolist(), 2, 2, 3]
    embeddings_df = embeddings(
        spark, [[math.cos(angle), math.sin(angle)] for angle in angles]
    )
    vectors_df = embeddings_df.selectExpr("vec_id AS node", "embedding AS vector")
    with ScratchSpace(spark) as scratch:
        assignments_df = embedding_dedup._assign_balls(
            vectors_df, len(angles), 0.2, scratch
        )
        balls = rows_of(assignments_df.select("ball", "size").distinct())
    assert balls == [(0, 40), (40, 20), (60, 2), (62, 1)]


def test_nn_descent_grows_saturated_neighbour_lists_to_find_full_clique(
    spark, sparse_start
):
    vectors = list(make_vector_cluster(np.random.default_rng(1), 30, 0.1))
    columns = "vec_id AS node", "embedding AS vector", "0d AS radius"
    nodes_df = embeddings(spark, vectors).selectExpr(*columns)
    with ScratchSpace(spark) as scratch:
        graph = NeighbourGraph(nodes_df, math.acos(0.9), 4, scratch)
        graph.explore(range(1))
        assert graph.near_pairs().count() <= 2 * 30
        graph.descend()
        assert graph.near_pairs().count() == 30 * 29 // 2


def test_recall_audit_detects_missing_links(spark, monkeypatch, sparse_start):
    monkeypatch.setattr(embedding_dedup.NeighbourGraph, "descend", lambda graph: None)
    clique_df = embeddings(
        spark, list(make_vector_cluster(np.random.default_rng(2), 25, 0.1))
    )
    with pytest.warns(UserWarning, match="audited links"):
        assert embedding_groups(clique_df, max_attempts=1).first().audited_recall < 0.9


def test_exact_duplicates_do_not_inflate_audited_recall(spark, monkeypatch):
    near_pairs = NeighbourGraph.near_pairs
    monkeypatch.setattr(
        NeighbourGraph, "near_pairs", lambda graph: near_pairs(graph).limit(0)
    )
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            make_vector_cluster(rng, 600, 0),
            *(make_vector_cluster(rng, 2, 0.1) for _ in range(3)),
        ]
    )
    with pytest.warns(UserWarning, match="audited links"):
        result_df = embedding_groups(embeddings(spark, list(vectors)), max_attempts=1)
        assert result_df.first().audited_recall == 0


def test_invalid_vectors_have_no_links(spark):
    rows = [
        *[(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [1e-300, 0.0])],
        *[(4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [1.0, math.nan])],
        *[
            (9, [math.inf, 0.0]),
            (10, [1.0, 0.0, 0.0]),
            (11, [-1.0, 0.0]),
            (None, [1.0, 0.0]),
        ],
    ]
    ids, vectors = zip(*rows)
    assert rows_of(
        embedding_groups(embeddings(spark, vectors, ids)), *RESULT_COLUMNS
    ) == [
        *((n, 2, 1, n == 1) for n in (1, 2, 3)),
        *((n, 0, n, True) for n in range(4, 12)),
        (None, 0, None, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(embeddings(spark, [])).isEmpty()
