"""Tests for SimHash: covering masks miss no links, and groups match an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kerbstone.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.comparing import get_final_plan, rows_of
from tests.llm.corpus import collect_by_id, documents, random_text

ALL_BITS = 2**64 - 1


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, links):
    components = {node: node for node in nodes}
    for a, b in links:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def close(a, b):
    return ((a ^ b) & ALL_BITS).bit_count() <= 4


def test_masks_cover_all_four_bit_differences_and_refined_masks_keep_at_least_48_bits():
    masks = covering_masks(4)
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    differences = bits.sum(axis=1).view(np.int64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    for mask in masks:
        covered, refined_masks = differences[differences & mask == 0], covering_masks(
            4, mask
        )
        assert np.any(
            [covered & refined == 0 for refined in refined_masks], axis=0
        ).all()
        assert min((refined & ALL_BITS).bit_count() for refined in refined_masks) >= 48


@pytest.mark.parametrize("crowded_bucket", [4096, 3])
def test_connected_components_match_all_pairs_comparison(spark, crowded_bucket):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5, 5]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    links = rows_of(fingerprint_links(df, 4, crowded_bucket))
    pairs = [pair for pair in combinations(fingerprints, 2) if close(*pair)]
    assert reference_components(fingerprints, links) == reference_components(
        fingerprints, pairs
    )


def test_fingerprints_and_groups_match_reference_implementation(spark):
    base = random_text(400, 1).split()
    edited = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 400, 9)]
    edge_cases = [
        None,
        "",
        " \x0b\r",
        "One",
        "one\ttwo",
        "É a b c",
        "é A b c",
        "a\u00a0b",
        "x y " * 9,
    ]
    texts = [*edited, *edge_cases, random_text(70_000, 2)]
    groups = near_duplicate_groups(documents(spark, *texts))
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    assert {
        n: value & ALL_BITS for n, value in collect_by_id(groups, "fingerprint").items()
    } == fingerprints
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b])
    ]
    assert collect_by_id(groups, "component_id") == reference_components(
        fingerprints, links
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (random_text(40, seed) for seed in range(3))
    rows = [
        (7, first),
        (7, first),
        (9, first),
        (None, first),
        (None, second),
        (9, third),
    ]
    docs = documents(
        spark, *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    assert rows_of(drop_near_duplicates(docs), "doc_id", "text") == [
        (7, first),
        (9, third),
        (None, second),
    ]


def test_masked_fingerprints_are_not_broadcast_even_for_small_tables(spark, tmp_path):
    spark.range(500).selectExpr("xxhash64(id) AS fingerprint").write.parquet(
        f"{tmp_path}/prints"
    )
    links = fingerprint_links(spark.read.parquet(f"{tmp_path}/prints"), 4, 4096)
    assert "Broadcast" not in get_final_plan(links)
