"""Group near-duplicates using SimHash fingerprints and covering locality-sensitive hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002) and Pagh,
"Locality-sensitive Hashing without False Negatives" (SODA 2016). Texts are read once and never
shuffled. Fingerprints are deduplicated before the search, and each bucket emits a spanning forest
instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbstone.llm.documents import document_key, pack_columns, stored
from kerbstone.llm.tasks import map_batches, make_text_udf
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 7

_HASHES_PER_BATCH = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    crowded_bucket: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` and the smallest id in its group.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives, and
    ``component_id`` identifies the connected component. ``crowded_bucket`` is the size above which
    a bucket is split; it affects performance only.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Rows with null ids are matched too, but ``component_id`` is null only if every id in
    the group is null. Other columns are ignored. Empty input returns an empty result.
    """
    members_df = _group_members(
        docs, shingle_words, max_distance, crowded_bucket, id_col, text_col
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc.id").alias("component_id")
    )
    # There are nearly as many groups as rows, so neither side is small enough to broadcast.
    joined_df = join_dimension(members_df, component_ids_df.hint("merge"), ["group"])
    return joined_df.select(
        F.col("doc.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    crowded_bucket: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``.

    Null ids sort last, and duplicate rows are reduced to a single copy.
    """
    members_df = _group_members(
        docs, shingle_words, max_distance, crowded_bucket, id_col, text_col
    )
    first_doc = F.min(F.struct(F.col("doc.id").isNull(), "doc"))["doc"]
    canonical_df = members_df.groupBy("group").agg(first_doc.alias("doc")).select("doc")
    deduped_df = join_dimension(
        pack_columns(docs, doc=document_key(id_col, text_col)),
        canonical_df,
        ["doc"],
        "left_semi",
    )
    duplicates_df = members_df.groupBy("doc").count().filter("count > 1")
    if not duplicates_df.isEmpty():
        deduped_df = deduped_df.groupBy("doc").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
    return deduped_df.select("row.*")


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = 4
) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return make_text_udf(spark, hash_texts, "long")(text)


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed masks of which at least one excludes any ``radius`` bits outside ``fixed_mask``.

    Each free bit is labelled with a non-zero vector of ``radius + 1`` bits. A mask includes the
    bits whose label has an odd dot product with the mask's own vector. Any ``radius`` labels have a
    non-zero vector orthogonal to them all. Each mask includes ``fixed_mask`` and about half of the
    remaining bits.
    """
    vectors = range(1, 2 << radius)
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    bit_values = {
        bit: -(1 << bit) if bit == BITS - 1 else 1 << bit for bit in free_bits
    }
    return [
        fixed_mask
        + sum(
            bit_values[bit]
            for bit in free_bits
            if (labels[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def fingerprint_links(
    fingerprints_df: DataFrame, max_distance: int, crowded_bucket: int
) -> DataFrame:
    """Return edges that span each connected component of near-duplicate ``fingerprint`` values.

    A bucket with more than ``crowded_bucket`` values is split by covering masks over its free bits.
    Values in a sub-bucket agree on three quarters of the bits, which caps its size at 2^16.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    masks = covering_masks(max_distance)
    refined_masks_sql = ", ".join(
        _long_array_sql(covering_masks(max_distance, mask)) for mask in masks
    )
    entries_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .selectExpr(
            "fingerprint", f"posexplode({_long_array_sql(masks)}) AS (table, mask)"
        )
        .selectExpr("fingerprint", "table", "fingerprint & mask AS bucket")
    )
    collisions_df = entries_df.groupBy("table", "bucket").count().filter("count > 1")
    bucket_masks = F.expr(
        f"if(count > {crowded_bucket}, array({refined_masks_sql})[table], array({_long_array_sql(masks)}[table]))"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    buckets_df = (
        join_dimension(entries_df, collisions_df.hint("merge"), ["table", "bucket"])
        .select("fingerprint", F.explode(bucket_masks).alias("mask"))
        .groupBy("mask", F.expr("fingerprint & mask"))
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    link_fn = partial(_spanning_links, max_distance=max_distance)
    return map_batches(buckets_df.select("members"), link_fn, "a long, b long")


def _group_members(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    crowded_bucket: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``group`` (the group's lowest fingerprint)."""
    spark = docs.sparkSession
    fingerprint_col = fingerprint(spark, text_col, shingle_words).alias("fingerprint")
    with ScratchSpace(spark) as scratch:
        fingerprints_df = scratch.save(
            docs.select(document_key(id_col, text_col).alias("doc"), fingerprint_col)
        )
        edges_df = fingerprint_links(fingerprints_df, max_distance, crowded_bucket)
        roots_df = connected_components(edges_df, scratch).toDF("fingerprint", "root")
        members_df = join_dimension(fingerprints_df, roots_df, ["fingerprint"], "left")
        group = F.coalesce("root", "fingerprint").alias("group")
        return stored(members_df.select("doc", "fingerprint", group))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        hash_bytes = hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _spanning_links(
    buckets: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the lowest fingerprint reachable within its bucket."""
    values = buckets["members"].values.to_numpy()
    offsets = buckets["members"].offsets.to_numpy()
    starts, sizes = offsets[:-1], np.diff(offsets)
    left = values[starts[sizes == 2]]
    right = values[starts[sizes == 2] + 1]
    is_match = _hamming_distance(left, right) <= max_distance
    edges = [np.stack([left[is_match], right[is_match]])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        members = np.sort(values[start : start + size])
        roots = _lowest_reachable(members, max_distance)
        edges.append(np.stack([members, roots])[:, members != roots])
    yield pa.record_batch(
        list(np.unique(np.concatenate(edges, axis=1), axis=1)), ["a", "b"]
    )


def _lowest_reachable(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Find component roots by breadth-first search of sorted fingerprints, skipping visited ones."""
    roots = members.copy()
    unvisited = np.arange(len(members))
    while len(unvisited) > 1:
        frontier, unvisited = unvisited[:1], unvisited[1:]
        root = members[frontier[0]]
        while len(frontier) and len(unvisited):
            batch_size = max(1, _COMPARISONS_PER_BATCH // len(unvisited))
            distances = _hamming_distance(
                members[frontier[:batch_size], None], members[unvisited]
            )
            is_match = distances.min(axis=0) <= max_distance
            roots[unvisited[is_match]] = root
            frontier = np.append(frontier[batch_size:], unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _long_array_sql(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
