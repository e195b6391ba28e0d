"""Test that boilerplate removal applies the site-count threshold exactly at any sketch precision."""

import pytest

from kerbstone.llm.boilerplate import remove_boilerplate, find_cross_site_lines
from kerbstone.sources.scratch import ScratchSpace
from tests.comparing import rows_of
from tests.llm.corpus import collect_by_id, documents


def test_counts_distinct_sites_not_occurrences(spark):
    docs_df = documents(
        spark,
        {"source": "a", "text": "All rights\nown a\n\nmenu\nmenu\nmenu"},
        {"source": "b", "text": "own b\n\nmenu\n ALL \t rights\r"},
        {"source": "c", "text": "all rights"},
        {"source": None, "text": "menu\nall rights\n\nall rights\nown"},
        {"source": "d", "text": None},
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert rows_of(cleaned_df, "doc_id", "text", "removed_chars") == [
        (0, "own a\n\nmenu\nmenu\nmenu", 11),
        (1, "own b\n\nmenu", 15),
        (2, "", 10),
        (3, "menu\n\nown", 22),
        (4, None, 0),
    ]
    assert collect_by_id(cleaned_df, "removed_lines") == {
        0: [0],
        1: [3],
        2: [0],
        3: [1, 3],
        4: [],
    }


@pytest.mark.parametrize("sketch_bits", [7, 12])
def test_uses_exact_counts_near_threshold(spark, sketch_bits):
    site_counts = [1, 30, *range(990, 1010), 5000]
    lines_df = spark.createDataFrame(
        [(num_sites,) for num_sites in site_counts], "line int"
    ).selectExpr("line", "explode(sequence(1, 2 * line)) AS occurrence")
    lines_df = lines_df.selectExpr("line", "xxhash64(line, occurrence % line) AS site")
    with ScratchSpace(spark) as scratch:
        actual = rows_of(find_cross_site_lines(lines_df, 1000, sketch_bits, scratch))
    assert actual == [(num_sites,) for num_sites in site_counts if num_sites >= 1000]
