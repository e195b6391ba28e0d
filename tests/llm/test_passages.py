"""Test that passage deduplication keeps the first occurrence and reports the removed spans."""

import random
import re
from itertools import count

import pyarrow.parquet as pq
import pytest

from kerbstone.llm.passages import CLAUSE_WORDS, remove_repeated_passages
from kerbstone.llm.queries import repeated_passages
from tests.comparing import rows_of
from tests.llm.corpus import collect_by_id, make_document_table, documents, random_text


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(0)
    formatters = (str, str.upper, lambda line: line.replace(" ", " \t") + " ")
    texts = [
        "\n".join(
            rng.choice(formatters)(random_text(3, rng.randrange(150)))
            for _ in range(num_lines)
        )
        for num_lines in rng.choices(range(1, 9), k=60)
    ]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            words = tuple(line.lower().split())
            expected[doc_id] += "" if words in seen else line
            seen.add(words)
    cleaned_df = remove_repeated_passages(
        documents(spark, *texts).repartition(5), "line", min_words=1
    )
    assert collect_by_id(cleaned_df, "text") == expected
    for row in cleaned_df.collect():
        removed_offsets = {
            offset for start, end in row.removed_spans for offset in range(start, end)
        }
        assert (
            "".join(
                c for n, c in enumerate(texts[row.doc_id]) if n not in removed_offsets
            )
            == row.text
        )
        assert row.removed_chars == len(removed_offsets)


def test_removes_mid_line_passage_but_keeps_short_common_phrase(spark):
    opening = random_text(9, 0)
    passage = "".join(f"{random_text(12, seed)}. " for seed in range(1, 5))
    texts = [
        f"\U0001f3c1 {random_text(5, n)} {opening}. {passage}end {n}\nRead more."
        for n in (7, 8)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, *texts))
    assert collect_by_id(cleaned_df, "text") == {
        0: texts[0],
        1: texts[1].replace(passage, ""),
    }
    start, end = re.search(passage, texts[1]).span()
    assert collect_by_id(cleaned_df, "removed_spans") == {
        0: [],
        1: [{"start": start, "end": end}],
    }


def test_detects_fifty_word_duplicates_regardless_of_punctuation(spark):
    rng, seeds = random.Random(1), count()

    def make_punctuated_text(num_words, punct_rate):
        punctuation = rng.choices(
            ["", ",", ".\n"],
            [1 - punct_rate, punct_rate / 2, punct_rate / 2],
            k=num_words,
        )
        return " ".join(
            map(str.__add__, random_text(num_words, next(seeds)).split(), punctuation)
        )

    texts, passage_bounds = [], []
    for punct_rate in rng.choices([0, 0.03, 0.1, 0.3], k=150):
        passage = make_punctuated_text(50, punct_rate)
        for formatter in (str, str.upper):
            prefix, suffix = (
                make_punctuated_text(rng.randrange(1, 25), punct_rate) for _ in range(2)
            )
            texts.append(f"{prefix} {formatter(passage)} {suffix}")
            passage_bounds.append((len(prefix), len(texts[-1]) - len(suffix)))

    spans = collect_by_id(
        remove_repeated_passages(documents(spark, *texts)), "removed_spans"
    )
    assert not any(spans[original_id] for original_id in range(0, len(texts), 2))
    for duplicate_id in range(1, len(texts), 2):
        (span,), (start, end) = spans[duplicate_id], passage_bounds[duplicate_id]
        assert start <= span["start"] and span["end"] <= end
        remainders = (
            texts[duplicate_id][start : span["start"]],
            texts[duplicate_id][span["end"] : end],
        )
        assert all(len(remainder.split()) <= CLAUSE_WORDS for remainder in remainders)


def test_keeps_paragraph_in_top_ranked_document_and_its_duplicate_rows(spark):
    shared = "first line\nsecond line\n\n"
    rows = [
        (1, None, "one"),
        (2, 9, "two"),
        (3, 5, "three"),
        (3, 5, "three"),
        (4, 5, "first line"),
    ]
    docs_df = documents(
        spark, *({"doc_id": n, "n_chars": r, "text": shared + t} for n, r, t in rows)
    )
    cleaned_df = remove_repeated_passages(
        docs_df, "paragraph", min_words=1, rank_col="n_chars"
    )
    assert rows_of(cleaned_df, "doc_id", "text") == [
        (1, "one"),
        (2, "two"),
        *[(3, shared + "three")] * 2,
        (4, "first line"),
    ]


def test_query_removes_short_duplicate_lines_and_long_passages(spark, tmp_path):
    passage = "".join(f"{random_text(9, seed)}. " for seed in range(6))
    cases = [
        (f"Read more.\nOne, {passage}end", f"Read more.\nOne, {passage}end"),
        (f"Two, {passage}stop\nREAD  more.\nlast", "Two, stop\nlast"),
        (f"Read more.\nOne, {passage}end", ""),
        ("Two, read more.", "Two, read more."),
        ("Two, read more.", ""),
        (None, None),
        *[("\n", "\n")] * 2,
    ]
    pq.write_table(
        make_document_table(text for text, _ in cases), tmp_path / "documents.parquet"
    )
    cleaned_df = repeated_passages(spark, str(tmp_path))
    assert rows_of(cleaned_df, "doc_id", "text", "removed_chars") == [
        (n, expected, len(text or "") - len(expected or ""))
        for n, (text, expected) in enumerate(cases)
    ]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark), "page")
