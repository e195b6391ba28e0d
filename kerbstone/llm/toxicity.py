"""Toxicity scoring by the density of weighted lexicon terms, matched in one Aho-Corasick pass.

Texts and terms are normalised the same way, so obfuscated spellings match. Matches inside an
exception phrase are ignored. The lexicon can be hand-written, learned from labelled texts, or both.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from kerbstone.llm.documents import pack_columns, deterministic_uniform, unpack_columns
from kerbstone.llm.folding import folded_words
from kerbstone.llm.tasks import make_text_udf
from kerbstone.sources.scratch import ScratchSpace

# Harmless phrases that contain a word often used as an insult.
BENIGN_PHRASES = (
    "april fool",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "pathetic fallacy",
    "soap scum",
    "trash can",
)

# Smoothing term added to the word count, so one match does not dominate a short text's score.
PRIOR_WORDS = 50

_STEM_LETTERS = range(4, 9)
_CONFIDENCE_SIGMAS = 1.5
_DENSITY_STEPS = 10_000


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term that ends in ``*`` matches as a prefix.

    ``midpoint`` is the density (weight per word) at which a text scores 0.5.
    """

    terms: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = BENIGN_PHRASES
    midpoint: float = 0.005

    def density(self, text: str) -> float:
        """Return the matched weight per word, using the highest weight at each start position."""
        if not len(self._automaton):
            return 0.0
        words = folded_words(text)
        matches, exception_offsets = [], set()
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                exception_offsets.update(range(end - length + 1, end + 1))
            else:
                matches.append((weight, end - length + 1, end))
        weight_by_start = {
            start: weight
            for weight, start, end in sorted(matches)
            if not exception_offsets.issuperset(range(start, end + 1))
        }
        return sum(weight_by_start.values()) / (len(words) + PRIOR_WORDS)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton. Patterns are padded with spaces to match on word boundaries."""
        automaton = ahocorasick.Automaton()
        for term, weight in [
            *self.terms.items(),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := folded_words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that increases with the lexicon density of the whole text.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. Null and empty texts score 0.
    Rows are scored independently, so duplicates are preserved.
    """
    packed = pack_columns(
        docs, density=_lexicon_density(docs.sparkSession, lexicon, text_col)
    )
    score = F.col("density") / (F.col("density") + lexicon.midpoint)
    return unpack_columns(
        packed, {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 100_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``base`` with the words and stems that predict label 1, and fit its midpoint.

    Samples at most ``max_examples`` labels by id hash. The limit allows them to be broadcast, so
    the corpus is not shuffled. Null ids and labels are skipped, and an id with conflicting labels
    is treated as toxic. Returns ``base`` unless both classes have examples.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        binary_labels = labels.select(id_col, F.col(label_col).cast("int") == 1).toDF(
            "id", "toxic"
        )
        sample = scratch.save(_sample_by_hash(binary_labels.dropna(), max_examples))
        examples = (
            docs.select(id_col, text_col)
            .toDF("id", "text")
            .join(F.broadcast(sample), "id")
        )

        vocabulary_udf = make_text_udf(
            spark, _extract_vocabularies, "struct<family binary, words string>"
        )
        distinct_examples = scratch.save(
            examples.select("toxic", vocabulary_udf("text").alias("text"))
            .groupBy("toxic", "text.family")
            .agg(F.min("text.words").alias("words"))
        )
        class_counts = dict(distinct_examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return base
        toxic_terms = _select_toxic_terms(
            distinct_examples, class_counts[True] / sum(class_counts.values())
        )
        learned_terms = dict(
            toxic_terms.orderBy(F.desc("weight"), "term").take(max_terms)
        )
        lexicon = replace(base, terms=learned_terms | dict(base.terms))

        density_bin = F.floor(
            F.least(_lexicon_density(spark, lexicon, "text"), F.lit(1)) * _DENSITY_STEPS
        )
        histogram = (
            examples.select("toxic", density_bin.alias("step"))
            .groupBy("toxic", "step")
            .count()
        )
        return replace(
            lexicon, midpoint=_best_midpoint(histogram.collect()) or base.midpoint
        )


def _lexicon_density(spark: SparkSession, lexicon: Lexicon, text_col: str) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def compute_densities(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_lexicon.value.density, texts.to_pylist()), pa.float64()
        )

    return make_text_udf(spark, compute_densities, "double")(text_col)


def _sample_by_hash(labels: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids, pre-filtering before the single-task limit."""
    sample_key = deterministic_uniform("id")
    candidates = labels.filter(sample_key < 2 * max_ids / max(labels.count(), 1))
    return (
        candidates.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(max_ids)
    )


def _extract_vocabularies(texts: pa.Array) -> pa.Array:
    """Return each text's distinct normalised words and a MinHash most near-duplicates share.

    Training uses one text per MinHash, so a heavily duplicated text does not bias its words.
    """
    minhashes, vocabularies = [], []
    for words in map(folded_words, texts.to_pylist()):
        trigrams = map(str.encode, map(" ".join, zip(words, words[1:], words[2:])))
        minhashes.append(
            min(map(xxh3_64_digest, trigrams), default=" ".join(words).encode())
        )
        vocabularies.append(" ".join(dict.fromkeys(words)))
    columns = [pa.array(minhashes, pa.binary()), pa.array(vocabularies, pa.string())]
    return pa.StructArray.from_arrays(columns, ["family", "words"])


def _select_toxic_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each ``term`` with a ``weight``: the Wilson lower bound on its toxic proportion.

    A term is kept if that bound is closer to 1 than to the base rate of toxic examples.
    """
    stems = [
        F.expr(f"if(length(word) >= {n}, left(word, {n}) || '*', '')")
        for n in _STEM_LETTERS
    ]
    term_counts = (
        examples.select("toxic", F.explode(F.split("words", " ")).alias("word"))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("bad"), F.count("*").alias("all"))
        .select("bad", "all", F.explode(F.array("word", *stems)).alias("term"))
        .filter("term != ''")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    )
    toxic_count = F.col("bad")
    total = F.col("all")
    z = _CONFIDENCE_SIGMAS
    margin = z * F.sqrt(toxic_count / total * (total - toxic_count) + z**2 / 4)
    weight = (toxic_count + z**2 / 2 - margin) / (total + z**2)
    return term_counts.filter(weight > (1 + base_rate) / 2).select(
        "term", weight.alias("weight")
    )


def _best_midpoint(histogram: Sequence[tuple[bool, int, int]]) -> float | None:
    """Return the median of the minimum-error thresholds, or None if no toxic example matches."""
    counts = np.zeros((2, _DENSITY_STEPS + 1), np.int64)
    for toxic, density_bin, num_examples in histogram:
        counts[int(toxic), density_bin] = num_examples
    non_toxic, toxic = counts[:, : np.flatnonzero(counts[1]).max()]
    if not len(toxic):
        return None
    errors = np.cumsum(toxic - non_toxic)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _DENSITY_STEPS
