"""Deduplicate passages across a corpus by hashing their paragraphs, lines or clauses.

Each unit is normalised and hashed, then the corpus is grouped by digest to find each unit's first
occurrence. Later occurrences are removed from their documents. Digests are never used as join keys,
which avoids skew: a passage shared by a third of the corpus costs only one row per task.

Long clauses are split by winnowing; see Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting" (SIGMOD 2003).
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from kerbstone.llm.documents import document_key, pack_columns, stored, unpack_columns
from kerbstone.llm.tasks import map_batches, make_text_udf
from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace

# Each unit includes its trailing whitespace, so concatenating the units reproduces the text.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
    "line": re.compile(r"\n\s*"),
    "clause": re.compile(r"[\n.,;:!?。，！？](?:(?<![.,;:!?])|\s)\s*"),
}

# Longer clauses are split, so at most this many words are missed at either end of a duplicate.
CLAUSE_WORDS = 10

_WORD_PATTERN = re.compile(r"\S+\s*")
_OUTLINE_TYPE = (
    "struct<digests array<long>, lengths array<int>, words array<int>, lines int>"
)
_SPANS_TYPE = "array<struct<start long, end long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "clause",
    min_words: int = 30,
    rank_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_lines: bool = False,
) -> DataFrame:
    """Keep the first occurrence of each unit and remove later occurrences from the texts.

    Matching ignores case and spacing. Duplicates are removed only in runs of at least ``min_words``
    words, which preserves common phrases; set it to 1 to remove all duplicates. Occurrences are
    ordered by ``rank_col``, then id, both ascending with nulls last, then by position in the text.
    Remaining ties are broken by the lower hash of the full text.

    The ``clause`` unit splits lines at punctuation and then into chunks of up to ``CLAUSE_WORDS``
    words. This detects every copy of a passage of ``min_words + 2 * CLAUSE_WORDS`` words (50 by
    default), even one that has no punctuation and was pasted into the middle of a line.

    With ``whole_lines``, duplicate lines are also removed regardless of length, as are duplicate
    paragraphs and texts.

    Adds ``removed_spans`` (end-exclusive code point offsets into the original text) and
    ``removed_chars``. Null and empty texts are unchanged, and no rows are dropped. Rows with the
    same id and text count as one document: they get the same result and are not deduplicated
    against each other.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {list(UNIT_DELIMITERS)}")
    spark = docs.sparkSession
    doc_key = document_key(id_col, text_col)
    outline_fn = partial(_build_outlines, unit=unit, whole_lines=whole_lines)
    outline_udf = make_text_udf(spark, outline_fn, _OUTLINE_TYPE)
    rank_cols = [F.col(rank_col).alias("rank")] if rank_col else []
    with ScratchSpace(spark) as scratch:
        outlines_df = docs.select(
            doc_key.alias("doc"), *rank_cols, outline_udf(text_col).alias("units")
        )
        spans_df = stored(_repeated_spans(scratch.save(outlines_df), min_words))

    text = F.col("row")[text_col]
    spans = F.col("spans")
    cleaned_text = make_text_udf(spark, _remove_spans, "string")(
        F.when(spans.isNotNull(), text), spans
    )
    removed_chars_sql = "aggregate(spans, 0L, (sum, s) -> sum + s.end - s.start)"
    output_cols = {
        text_col: F.coalesce(cleaned_text, text),
        "removed_spans": F.coalesce(spans, F.array().cast(_SPANS_TYPE)),
        "removed_chars": F.expr(f"coalesce({removed_chars_sql}, 0L)"),
    }
    return unpack_columns(
        join_dimension(pack_columns(docs, doc=doc_key), spans_df, ["doc"], "left"),
        output_cols,
    )


def _repeated_spans(outlines_df: DataFrame, min_words: int) -> DataFrame:
    """Compute the ``spans`` to remove from each affected ``doc`` without reading its text."""
    unit_sizes_df = (
        outlines_df.select("doc", "units.*").drop("digests").dropDuplicates(["doc"])
    )
    joined_df = unit_sizes_df.join(_first_occurrences(outlines_df), "doc", "left")
    schema = (
        f"doc {outlines_df.schema['doc'].dataType.simpleString()}, spans {_SPANS_TYPE}"
    )
    spans_df = map_batches(
        joined_df, partial(_spans_to_remove, min_words=min_words), schema
    )
    return spans_df.filter("size(spans) > 0")


def _first_occurrences(outlines_df: DataFrame) -> DataFrame:
    """Return, per ``doc``, the indices of the units that are first occurrences in the corpus."""
    rank_cols = [F.col("rank")] if "rank" in outlines_df.columns else []
    sort_keys = [
        key for col in (*rank_cols, F.col("doc.id")) for key in (col.isNull(), col)
    ]
    return (
        outlines_df.select(
            "doc", *rank_cols, F.posexplode("units.digests").alias("number", "unit")
        )
        .groupBy("unit")
        .agg(F.min(F.struct(*sort_keys, "doc.digest", "number")).alias("first"))
        .groupBy("first.id", "first.digest")
        .agg(F.collect_list("first.number").alias("firsts"))
        .select(F.struct("id", "digest").alias("doc"), "firsts")
    )


def _split_units(text: str, unit: str) -> Iterator[tuple[int, list[str]]]:
    """Yield each unit's length in code points and its lowercased words."""
    bounds = [0, *map(re.Match.end, UNIT_DELIMITERS[unit].finditer(text))]
    for start, end in pairwise(
        bounds if bounds[-1] == len(text) else [*bounds, len(text)]
    ):
        words = text[start:end].lower().split()
        if unit != "clause" or len(words) <= CLAUSE_WORDS:
            yield end - start, words
        else:
            offsets = [
                start,
                *map(re.Match.end, _WORD_PATTERN.finditer(text, start, end)),
            ]
            for low, high in pairwise([0, *_winnow_boundaries(words), len(words)]):
                yield offsets[high] - offsets[low], words[low:high]


def _winnow_boundaries(words: list[str]) -> list[int]:
    """Return a boundary after each window's minimum-hash word, so duplicates split identically."""
    hashes = list(map(xxh3_64_intdigest, map(str.encode, words[:-1])))
    window_starts = range(len(words) - CLAUSE_WORDS)
    return sorted(
        {hashes.index(min(hashes[i : i + CLAUSE_WORDS]), i) + 1 for i in window_starts}
    )


def _build_outlines(texts: pa.Array, unit: str, whole_lines: bool) -> pa.Array:
    """Compute the digest, length and word count of every unit in each text.

    With ``whole_lines``, the last ``lines`` entries are whole lines, hashed with a different seed.
    """
    digests = []
    lengths = []
    word_counts = []
    line_counts = []
    offsets = [0]
    for text in texts.to_pylist():
        lines = list(_split_units(text, "line")) if whole_lines else []
        for seed, units in enumerate((_split_units(text, unit), lines)):
            for length, words in units:
                digests.append(xxh3_64_digest(" ".join(words).encode(), seed))
                lengths.append(length)
                word_counts.append(len(words))
        line_counts.append(len(lines))
        offsets.append(len(digests))
    columns = (
        np.frombuffer(b"".join(digests), np.int64),
        np.int32(lengths),
        np.int32(word_counts),
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    fields = [*list_arrays, pa.array(line_counts, pa.int32())]
    return pa.StructArray.from_arrays(fields, ["digests", "lengths", "words", "lines"])


def _spans_to_remove(
    judged: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate runs of at least ``min_words`` with its duplicate lines."""
    all_spans = []
    for row in zip(*judged.select(["lengths", "words", "lines", "firsts"])):
        (lengths, word_counts), (num_lines, firsts) = (
            cell.values.to_numpy() for cell in row[:2]
        ), row[2:]
        keep_idx = (
            np.sort(firsts.values.to_numpy()) if firsts.is_valid else np.int32([])
        )
        num_units = len(lengths) - num_lines.as_py()
        spans = _find_repeated_runs(
            lengths[:num_units],
            word_counts[:num_units],
            keep_idx[keep_idx < num_units],
            min_words,
        )
        spans += _find_repeated_runs(
            lengths[num_units:],
            word_counts[num_units:],
            keep_idx[keep_idx >= num_units] - num_units,
            1,
        )
        all_spans.append(_merge_spans(spans))
    yield judged.select(["doc"]).append_column(
        "spans", pa.array(all_spans, _SPANS_ARROW_TYPE)
    )


def _find_repeated_runs(
    lengths: np.ndarray, word_counts: np.ndarray, keep_idx: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Return the spans between first occurrences that contain at least ``min_words`` words."""
    starts = np.append(0, keep_idx + 1)
    ends = np.append(keep_idx, len(lengths))
    char_offsets, word_offsets = (
        np.append(0, sizes.cumsum()) for sizes in (lengths, word_counts)
    )
    is_long = (starts < ends) & (word_offsets[ends] - word_offsets[starts] >= min_words)
    return list(
        zip(
            char_offsets[starts[is_long]].tolist(), char_offsets[ends[is_long]].tolist()
        )
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, or null if it has no spans."""

    def clean_text(text: str, spans: list[dict]) -> str:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    pairs = zip(texts.to_pylist(), all_spans.to_pylist())
    return pa.array(
        [clean_text(text, spans) if spans else None for text, spans in pairs],
        pa.string(),
    )
