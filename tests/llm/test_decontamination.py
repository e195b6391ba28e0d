"""Test that spaced-seed matching finds the same overlaps as a brute-force window comparison."""

import random
import re
from itertools import combinations

import pytest

from kerbstone.llm import decontamination
from kerbstone.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contaminated,
)
from kerbstone.llm.queries import read_table
from tests.comparing import get_final_plan, rows_of, settings
from tests.llm.corpus import collect_by_id, documents, random_text


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def replace_words(text, positions):
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(text.split())
    )


def leaked_words(text, items):
    words, matched_positions = text.split(), set()
    for item in map(str.split, items):
        window_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for item_start in range(len(item) - window_size + 1 if window_size >= 8 else 0):
            for start in range(len(words) - window_size + 1):
                pairs = zip(words[start : start + window_size], item[item_start:])
                if sum(a != b for a, b in pairs) <= max_mismatches:
                    matched_positions.update(range(start, start + window_size))
    return len(matched_positions)


def test_matches_with_two_substitutions_but_not_three(spark):
    item = random_text(13, 0)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark, *(replace_words(item, positions) for positions in substitutions)
    )
    actual = collect_by_id(
        flag_contaminated(docs_df, benchmark(spark, item)), "contaminated"
    )
    assert actual == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("filter_bits", [decontamination.FILTER_BITS, 1])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [" ".join(rng.choices("abc", k=size)) for size in (3, 8, 9, 13, 14, 30)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(150))) for _ in range(150)]
    expected = {doc_id: leaked_words(text, items) for doc_id, text in enumerate(texts)}
    assert 10 < sum(map(bool, expected.values())) < 140
    flagged_df = flag_contaminated(documents(spark, *texts), benchmark(spark, *items))
    assert collect_by_id(flagged_df, "leaked_words") == expected


def test_handles_case_punctuation_and_unspaced_scripts(spark):
    latin = f"été {random_text(19, 2)}"
    unspaced = "".join(map(chr, range(0x4E00, 0x4E14)))
    docs_df = documents(
        spark,
        f"{random_text(9, 3)}\n{latin.upper().replace(' ', ', ')}! {random_text(9, 4)}",
        f"x{unspaced[:15]}",
        random_text(50, 5),
        None,
    )
    benchmark_df = benchmark(spark, None, "", latin, latin, unspaced)
    assert rows_of(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "leaked_words"
    ) == [
        (0, 20),
        (1, 15),
        (2, 0),
        (3, 0),
    ]
    leaked_items = collect_by_id(
        flag_contaminated(docs_df, benchmark_df), "leaked_items"
    )
    assert leaked_items == {0: [2, 3], 1: [4], 2: [], 3: []}
    assert rows_of(drop_contaminated(docs_df, benchmark_df)) == rows_of(
        docs_df.where("doc_id >= 2")
    )
    assert drop_contaminated(docs_df, benchmark(spark)).count() == 4


def test_lists_all_items_containing_leaked_passage(spark):
    shared = random_text(15, 6)
    benchmark_df = benchmark(
        spark,
        f"{shared} {random_text(9, 7)}",
        shared,
        random_text(15, 8),
        f"other {shared}",
    )
    flagged_df = flag_contaminated(
        documents(spark, f"{random_text(5, 9)} {shared}"), benchmark_df
    )
    assert collect_by_id(flagged_df, "leaked_items") == {0: [0, 1, 3]}


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("1111111",))


def test_plan_has_no_python_udfs_and_broadcasts_only_filter(spark, sample_tables):
    docs_df, benchmark_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "benchmark")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            flag_contaminated(docs_df, benchmark_df).select("doc_id", "contaminated")
        )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert plan.count("BroadcastExchange") == 1
