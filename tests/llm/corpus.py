"""Small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "words",
    "numbers",
    "size",
    "key",
    "range",
    "group",
    "a.b",
]


def random_text(num_words, seed):
    """Generate a text of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghmnoprstu", k=6)) for _ in range(num_words)
    )


def make_document_table(rows):
    """Build an Arrow table of documents from texts or dicts that override the default fields."""
    records = []
    for doc_id, row in enumerate(rows):
        overrides = row if isinstance(row, dict) else {"text": row}
        length = None if overrides["text"] is None else len(overrides["text"])
        records.append(
            {"doc_id": doc_id, "lang": "en", "source": "a", "n_chars": length}
            | overrides
        )
    return pa.Table.from_pylist(records, DOCUMENTS)


def documents(spark, *rows):
    return spark.createDataFrame(make_document_table(rows))


def collect_by_id(df, value_col, id_col="doc_id"):
    return {row[id_col]: row[value_col] for row in df.toArrow().to_pylist()}


EDGE_CASE_DOCUMENTS = [
    {"doc_id": 1, "text": None},
    {"doc_id": 2, "text": ""},
    {"doc_id": 3, "text": " \n\t\n"},
    {"doc_id": 4, "text": "12 34 ?!", "lang": None, "source": None, "n_chars": None},
    {"doc_id": 5, "text": random_text(60, 5)},
    {"doc_id": 5, "text": random_text(60, 5)},
    {"doc_id": 5, "text": random_text(60, 6)},
    {"doc_id": None, "text": random_text(60, 7)},
    {"doc_id": None, "text": random_text(60, 8)},
    {"doc_id": -(2**63), "text": "\U0001f3c1 e\u0301 \0 " + random_text(30, 9)},
    {"doc_id": 2**63 - 1, "text": random_text(60_000, 10)},
    {"doc_id": 11, "text": "z" * 50_000},
]
