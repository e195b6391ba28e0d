"""Test the corpus pipeline end to end and check queries against their reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbstone.llm import queries, statements
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.llm.corpus import make_document_table, documents, random_text


def test_packs_only_clean_deduplicated_documents_without_boilerplate(spark, tmp_path):
    clean_texts = [random_text(300, seed) for seed in range(12)]
    benchmark_text = random_text(20, 99)
    boilerplate = "Shared notice"
    rows = [
        {"text": f"{text}\n{boilerplate}", "source": f"site{n}"}
        for n, text in enumerate(clean_texts)
    ]
    rows += [
        None,
        "1 2 3",
        boilerplate,
        clean_texts[0],
        f"{clean_texts[1].upper()} more",
        f"{random_text(50, 50)} {benchmark_text}",
    ]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    piece_columns = ("doc_id", "piece", "length", "ids_crc32")
    expected_df = queries.pack_documents(documents(spark, *clean_texts))
    assert rows_of(
        corpus_pipeline.run(spark, str(tmp_path)), *piece_columns
    ) == rows_of(expected_df, *piece_columns)


def test_strip_boilerplate_updates_n_chars(spark):
    docs_df = documents(
        spark, *({"text": f"own {n}\nnotice", "source": str(n)} for n in range(10))
    )
    cleaned_df = corpus_pipeline.strip_boilerplate(spark, docs_df, "")
    assert cleaned_df.dtypes == docs_df.dtypes
    assert rows_of(cleaned_df, "text", "n_chars") == [
        (f"own {n}", 5) for n in range(10)
    ]


def test_keeps_one_copy_of_mirrored_article_without_boilerplate(spark):
    article = "\n".join(random_text(40, seed) for seed in range(100, 105))
    boilerplate = "Shared notice"
    texts = [*(random_text(80, seed) for seed in range(10)), *[article] * 12]
    rows = (
        {"text": f"{text}\n{boilerplate}", "source": f"site{n}"}
        for n, text in enumerate(texts)
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, documents(spark, *rows), "")
    deduplicated_df = corpus_pipeline.keep_one_per_group(spark, stripped_df, "")
    assert rows_of(deduplicated_df, "doc_id", "text") == list(enumerate(texts[:11]))


def test_strips_long_boilerplate_from_short_pages_but_preserves_edited_mirrors(spark):
    boilerplate = random_text(100, 99)
    pages = [random_text(40, seed) for seed in range(10)]
    mirrors = []
    for n in range(20):
        lines = [random_text(40, seed).split() for seed in range(100, 105)]
        lines[n % 5][n] = "edited"
        mirrors.append("\n".join([f"posted by site{n}", *map(" ".join, lines)]))
    texts = [*(f"{page}\n{boilerplate}" for page in pages), *mirrors]
    rows = ({"text": text, "source": f"site{n}"} for n, text in enumerate(texts))
    stripped_df = corpus_pipeline.strip_boilerplate(spark, documents(spark, *rows), "")
    assert rows_of(stripped_df, "doc_id", "text") == list(enumerate(pages + mirrors))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.cross_site_lines, statements.TEXTS_WITHOUT_CROSS_SITE_LINES),
        (queries.secret_findings, statements.SECRET_PATTERN_COUNTS),
    ],
    ids=["lines", "secrets"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    expected = run_sql(sample_tables, statement)
    assert_same_rows(
        query(spark, sample_tables).select(expected.column_names), expected
    )
