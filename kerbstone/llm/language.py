"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen, Linden and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (VarDial 2016). Training counts the words in all labelled texts and derives the
n-gram counts from the distinct words. Prediction scores frequent words from a broadcast table in
one pass over the texts, and the remaining words by joining against the rest of the vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import pack_columns, stored, unpack_columns
from kerbstone.llm.tasks import map_batches, slice_by_bytes, split_words, make_text_udf
from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Size limits for the broadcast model: features, and cells (features times languages).
MAX_FEATURES = 4_000_000
MAX_TABLE_CELLS = 100_000_000

# Smoothing: a feature unseen in a language is this many times rarer than the rarest known feature.
_UNSEEN_FACTOR = 10
_WORD_ORDER = 0
_EVIDENCE_TYPE = "struct<evidence array<double>, others array<string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A log-frequency table with one row per word or n-gram and one column per language.

    The last row is a neutral fallback for words with no known characters.
    ``rare_words`` holds each training ``word`` missing from the table, with its per-language log
    frequencies in ``logs``. It grows with the corpus, so it is never broadcast with the table.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    log_frequencies: np.ndarray
    longest_gram: int
    rare_words: DataFrame | None = None

    def rows_of(self, word: str) -> list[int]:
        """Return the word's row index, falling back to the indices of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        padded = f" {word} "
        for size in range(self.longest_gram, 0, -1):
            ngrams = [
                padded[start : start + size] for start in range(len(padded) - size + 1)
            ]
            if rows := [row for row in map(self.grams.get, ngrams) if row is not None]:
                return rows
        return [-1]

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Score each text's in-table words as ``evidence`` and list the rest as ``others``.

        The result is null for texts with no letters.
        """
        text_indices, codes, vocabulary = _tokenize_words(texts)
        rows = np.int64([self.words.get(word, -1) for word in vocabulary.to_pylist()])[
            codes
        ]
        is_known = rows >= 0
        columns = self.log_frequencies.T
        known_text_indices = text_indices[is_known]
        known_rows = rows[is_known]
        evidence = [
            np.bincount(known_text_indices, col[known_rows], len(texts))
            for col in columns
        ]
        is_unknown = ~is_known & (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        offsets = np.searchsorted(text_indices[is_unknown], np.arange(len(texts) + 1))
        unscored_words = pa.ListArray.from_arrays(
            offsets, vocabulary.take(codes[is_unknown])
        )
        has_no_letters = pc.invert(pc.match_substring_regex(texts, r"\pL"))
        fields = [_to_list_array(evidence), unscored_words]
        return pa.StructArray.from_arrays(
            fields, ["evidence", "others"], mask=has_no_letters
        )

    def back_off(self, words: pa.Array) -> pa.ListArray:
        """Return the mean log frequency of each word's n-grams in each language."""
        encoded = words.dictionary_encode()
        rows = [self.rows_of(word) for word in encoded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, rows), np.int64)
        starts = np.cumsum(sizes) - sizes
        flat_rows = np.fromiter(chain.from_iterable(rows), np.int64)
        means = [
            np.add.reduceat(col[flat_rows], starts) / sizes
            for col in self.log_frequencies.T
        ]
        return _to_list_array(means).take(encoded.indices)


def train_language_model(
    labelled: DataFrame,
    longest_gram: int = 4,
    min_frequency: float = 2e-6,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on all rows with a non-null text and language, without deduplicating them.

    Every word is retained. The broadcast table holds the words and n-grams whose relative frequency
    (among words, or n-grams of the same order) reaches ``min_frequency`` in any language, with
    their frequencies in all languages. This bounds its size regardless of corpus size. With many
    languages it may still be too large to broadcast, which raises ``ValueError``.
    """
    examples = labelled.select(F.col(lang_col).cast("string"), text_col).toDF(
        "lang", "text"
    )
    partial_counts = map_batches(
        examples.dropna(), _count_words, "lang string, feature string, n long"
    )
    with ScratchSpace(labelled.sparkSession) as scratch:
        word_counts = scratch.save(
            _sum_feature_counts(partial_counts).withColumn("order", F.lit(_WORD_ORDER))
        )
        counts = word_counts.unionByName(
            scratch.save(_count_ngrams(word_counts, longest_gram))
        )
        totals = scratch.save(
            counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        num_languages = totals.filter(F.col("order") == _WORD_ORDER).count()
        if num_languages > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has over {MAX_LANGUAGES} values")
        frequencies = scratch.save(
            counts.join(F.broadcast(totals), ["lang", "order"])
            .selectExpr("lang", "order", "feature", "n / total AS share")
            .groupBy("order", "feature")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("lang", "share"))).alias(
                    "shares"
                )
            )
        )
        is_frequent = F.array_max(F.map_values("shares")) >= min_frequency
        lowest_freq_expr = F.min(F.array_min(F.map_values("shares")))
        num_features, lowest_freq = frequencies.agg(
            F.count_if(is_frequent), lowest_freq_expr
        ).first()
        if (
            num_features > MAX_FEATURES
            or num_features * num_languages > MAX_TABLE_CELLS
        ):
            raise ValueError(
                f"a model of {num_features} features is too large; raise min_frequency"
            )
        unseen_log_freq = math.log((lowest_freq or 1) / _UNSEEN_FACTOR)
        entries = F.explode("shares").alias("lang", "share")
        features = frequencies.filter(is_frequent).select("order", "feature", entries)
        model = _build_model(features.toArrow(), longest_gram, unseen_log_freq)
        log_freqs = [
            F.coalesce(F.log(F.col("shares")[lang]), F.lit(unseen_log_freq))
            for lang in model.languages
        ]
        rare_words = frequencies.filter(~is_frequent & (F.col("order") == _WORD_ORDER))
        rare_words = rare_words.select(
            "feature", F.array(*log_freqs).cast("array<float>")
        ).toDF("word", "logs")
        return replace(model, rare_words=stored(rare_words))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its normalised likelihood as ``score``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model had
    no training data. Ties are broken alphabetically, so a text in an unknown script gets the first
    language with the lowest possible score: one over the number of languages.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        predictions = stored(_predict_languages(docs, model, text_col, scratch))
    joined = join_dimension(
        pack_columns(docs, key=_text_key(text_col)), predictions, ["key"], "left"
    )
    return unpack_columns(joined, {"lang_pred": F.col("lang"), "score": F.col("score")})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``identify_language`` scores above ``min_score``, unchanged."""
    with ScratchSpace(docs.sparkSession) as scratch:
        predictions = _predict_languages(docs, model, text_col, scratch)
        low_score_keys = stored(
            predictions.filter(F.col("score") <= min_score).select("key")
        )
    keyed_docs = pack_columns(docs, key=_text_key(text_col))
    return join_dimension(keyed_docs, low_score_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, text_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Predict ``lang`` and ``score`` for each distinct text, identified by ``key``."""
    spark = docs.sparkSession
    key = _text_key(text_col).alias("key")
    undetermined = {"lang": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if not model.languages:
        return docs.select(key).distinct().withColumns(undetermined)
    broadcast_model = spark.sparkContext.broadcast(replace(model, rare_words=None))
    score_udf = make_text_udf(
        spark, lambda texts: broadcast_model.value.read(texts), _EVIDENCE_TYPE
    )
    backoff_udf = make_text_udf(
        spark, lambda words: broadcast_model.value.back_off(words), "array<double>"
    )
    partial_scores = scratch.save(
        docs.select(key, score_udf(text_col).alias("reading"))
    )
    valid_scores = partial_scores.filter("reading IS NOT NULL").select(
        "key", "reading.*"
    )

    unscored_words = valid_scores.dropDuplicates(["key"]).select(
        "key", F.explode("others").alias("word")
    )
    log_freqs = F.coalesce(
        "logs", backoff_udf(F.when(F.col("logs").isNull(), F.col("word")))
    )
    rare_scores = join_dimension(
        unscored_words, model.rare_words, ["word"], "left"
    ).select("key", log_freqs.alias("evidence"))
    sums = [F.sum(F.col("evidence")[index]) for index in range(len(model.languages))]
    best_position = F.expr("int(array_position(evidence, best))")
    return (
        rare_scores.union(
            valid_scores.select("key", "evidence").dropDuplicates(["key"])
        )
        .groupBy("key")
        .agg(F.array(*sums).alias("evidence"))
        .withColumn("best", F.array_max("evidence"))
        .withColumn("lang", F.element_at(F.lit(model.languages), best_position))
        .withColumn(
            "score",
            F.expr("1 / aggregate(evidence, 0d, (sum, e) -> sum + exp(e - best))"),
        )
        .select("key", "lang", "score")
        .union(
            partial_scores.filter("reading IS NULL")
            .select("key")
            .distinct()
            .withColumns(undetermined)
        )
    )


def _text_key(text_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))


def _to_list_array(columns: list[np.ndarray]) -> pa.ListArray:
    matrix = np.column_stack(columns).astype(np.float64)
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * len(columns), matrix.ravel()
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def _count_words(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for lang in pc.unique(examples["lang"]):
        texts = examples["text"].filter(pc.equal(examples["lang"], lang))
        for chunk in slice_by_bytes(texts):
            _, codes, words = _tokenize_words(texts[chunk])
            columns = [pa.repeat(lang, len(words)), words, np.bincount(codes)]
            yield pa.record_batch(columns, ["lang", "feature", "n"]).filter(
                pc.not_equal(words, "")
            )


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def _count_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Count the longest n-gram at each position in the padded words, then expand to its prefixes."""
    longest_expr = (
        f"regexp_extract_all(concat(' ', feature, ' '), '(?=(.{{1,{max_order}}})).')"
    )
    prefixes_expr = (
        "transform(sequence(1, length(feature)), size -> left(feature, size))"
    )
    longest_ngrams = _sum_feature_counts(
        word_counts.selectExpr("lang", "n", f"explode({longest_expr}) AS feature")
    )
    ngrams = _sum_feature_counts(
        longest_ngrams.selectExpr("lang", "n", f"explode({prefixes_expr}) AS feature")
    )
    return ngrams.filter("feature != ' '").withColumn("order", F.length("feature"))


def _build_model(
    features: pa.Table, longest_gram: int, unseen_log_freq: float
) -> LanguageModel:
    languages = sorted(pc.unique(features["lang"]).to_pylist())
    words: dict[str, int] = {}
    ngrams: dict[str, int] = {}
    rows = [
        (words if order == _WORD_ORDER else ngrams).setdefault(
            feature, len(words) + len(ngrams)
        )
        for order, feature in zip(
            features["order"].to_pylist(), features["feature"].to_pylist()
        )
    ]
    columns = pc.index_in(features["lang"], pa.array(languages, pa.string())).to_numpy()
    log_freqs = np.log(features["share"].to_numpy())
    table = np.full(
        (len(words) + len(ngrams) + 1, len(languages)),
        unseen_log_freq,
        np.float32,
        order="F",
    )
    table[np.array(rows, np.int64), columns] = log_freqs
    return LanguageModel(languages, words, ngrams, table, longest_gram)
