"""Test operators and stages on nulls, extreme values, duplicates, name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbstone.llm.boilerplate import remove_boilerplate
from kerbstone.llm.decontamination import flag_contaminated
from kerbstone.llm.language import identify_language, train_language_model
from kerbstone.llm.passages import remove_repeated_passages
from kerbstone.llm.secret_scan import scan_secrets
from kerbstone.llm.sharding import assign_shards
from kerbstone.llm.simhash import near_duplicate_groups
from kerbstone.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.corpus import CLASHING_COLUMNS, DOCUMENTS, EDGE_CASE_DOCUMENTS, documents

OPERATORS = {
    "leaks": lambda df: flag_contaminated(
        df, df.filter("doc_id < 6").selectExpr("doc_id AS item_id", "text")
    ),
    "language": lambda df: identify_language(df, train_language_model(df)),
    "passages": remove_repeated_passages,
    "shards": lambda df: assign_shards(df, 4, F.col("source"), F.col("n_chars")),
    "boilerplate": remove_boilerplate,
    "toxicity": lambda df: score_toxicity(
        df, learn_lexicon(df, df.selectExpr("doc_id", "n_chars % 2 AS toxic"))
    ),
    "secrets": scan_secrets,
}

# Expected output row count of each filtering stage, given the 12 edge-case documents.
EXPECTED_KEPT_COUNTS = {
    "language_id": 8,
    "line_dedup": 12,
    "simhash_near_dedup": 9,
    "benchmark_decontamination": 12,
}


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    """Run the steps concurrently on edge-case and empty inputs; yield futures keyed by step name."""
    steps = OPERATORS | {"groups": near_duplicate_groups}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        steps[name] = lambda df, stage=stage: stage(spark, df, sample_tables)

    def run_step(step, rows):
        extra_columns = {name: F.lit("theirs") for name in CLASHING_COLUMNS}
        return step(documents(spark, *rows).withColumns(extra_columns)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(run_step, step, rows) for rows in (EDGE_CASE_DOCUMENTS, [])
            ]
            for name, step in steps.items()
        }


def outcome(results, name):
    edge_case_output, empty_output = (future.result() for future in results[name])
    assert (
        empty_output.num_rows == 0
        and empty_output.column_names == edge_case_output.column_names
    )
    return edge_case_output


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_columns(results, name):
    output = outcome(results, name)
    expected = sorted(str((row["doc_id"], row["text"])) for row in EDGE_CASE_DOCUMENTS)
    assert (
        sorted(str((row["doc_id"], row["text"])) for row in output.to_pylist())
        == expected
    )
    assert all(
        set(output[column].to_pylist()) == {"theirs"} for column in CLASHING_COLUMNS
    )


@pytest.mark.parametrize("name", EXPECTED_KEPT_COUNTS)
def test_stage_preserves_input_columns(results, name):
    output = outcome(results, name)
    assert (output.column_names, output.num_rows) == (
        DOCUMENTS.names + CLASHING_COLUMNS,
        EXPECTED_KEPT_COUNTS[name],
    )
    assert all(
        set(output[column].to_pylist()) == {"theirs"} for column in CLASHING_COLUMNS
    )


def test_every_row_is_grouped_and_packed(results):
    groups = outcome(results, "groups").to_pylist()
    assert len(groups) == len(EDGE_CASE_DOCUMENTS)
    assert {row["component_id"] for row in groups if row["fingerprint"] == 0} == {1}
    assert outcome(results, "best_fit_packing")["piece"].to_pylist().count(0) == len(
        EDGE_CASE_DOCUMENTS
    )
