"""Test sequence packing: lossless document splitting, contiguous offsets and optimal bin counts."""

import os
import random
import zlib
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbstone.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from kerbstone.llm.packing import tokenize_into_pieces, pack_pieces, assemble_sequences
from kerbstone.llm.queries import TOKENIZER_FILE, packed_sequences
from kerbstone.llm.tokens import Encoder
from tests.llm.corpus import collect_by_id, documents, random_text

FRAGMENTS = [
    *"aZsÉßİΣ.,'$1 \n\x1c\x85\xa0\N{COMBINING CARON}漢",
    "'ll",
    "<|endoftext|>",
    "The",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, Encoder(tokenizer.to_str())


@cache
def fewest_bins(lengths, capacity):
    """Return the optimal bin count by trying every subset that fits in a bin with the first item."""
    if not lengths:
        return 0
    indices = range(1, len(lengths))
    subsets = (
        subset for size in range(len(lengths)) for subset in combinations(indices, size)
    )
    return 1 + min(
        fewest_bins(tuple(lengths[n] for n in indices if n not in subset), capacity)
        for subset in subsets
        if lengths[0] + sum(lengths[n] for n in subset) <= capacity
    )


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(600):
        low, high = rng.choice([(1, 40), (6, 20), (9, 22)])
        lengths = tuple(
            sorted(rng.randint(low, high) for _ in range(rng.randint(1, 11)))
        )
        bins = pack_lengths(lengths, 40, max_steps=10**6)
        assert sorted(sum(bins, [])) == list(lengths) and max(map(sum, bins)) <= 40
        assert lower_bound(lengths, 40) <= len(bins) == fewest_bins(lengths, 40)
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 40))
    assert num_improved > 10


def test_step_limited_search_beats_best_fit_on_large_input():
    rng = random.Random(1)
    lengths = [rng.randint(400, 1000) for _ in range(3000)]
    bins = pack_lengths(lengths, 2048, max_steps=50 * len(lengths))
    assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) < len(best_fit_decreasing(lengths, 2048))
    assert pack_lengths(lengths, 2048, max_steps=0) == best_fit_decreasing(
        lengths, 2048
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    assert encoder.by_word == (name == TOKENIZER_FILE)
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", "a " * 63, "a " * 64, *(random_text(n, n) for n in range(1, 90))]
    pieces_df = tokenize_into_pieces(
        documents(spark, *texts), tokenizer_path(), capacity=64, with_ids=True
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pool_pieces=100)
    sequences = collect_by_id(assemble_sequences(packed_df), "ids", "sequence_id")
    assert max(map(len, sequences.values())) == 4 * 64
    restored = {doc_id: [] for doc_id in range(len(texts))}
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert (piece.start, piece.ids_crc32) == (64 * piece.piece, zlib.crc32(ids))
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer, _ = tokenizer_and_encoder(TOKENIZER_FILE)
    expected = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    assert list(restored.values()) == [[*ids, 0] for ids in expected]


def test_sample_corpus_packs_into_minimum_sequence_count(spark, sample_tables):
    packed_pdf = packed_sequences(spark, sample_tables).toPandas().sort_values("offset")
    assert packed_pdf.sequence_id.nunique() == -(-packed_pdf.length.sum() // 2048)
    for _, pieces in packed_pdf.groupby("sequence_id"):
        *offsets, end = accumulate(pieces.length, initial=0)
        assert list(pieces.offset) == offsets and end <= 2048


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="between 1 and 64"):
        pack_pieces(spark.range(1).selectExpr("65L AS length"), capacity=64)
