"""Finds benchmark passages in training texts, allowing for a few word substitutions.

A spaced seed hashes the words at a mask's 1 bits and ignores those at its 0 bits. See Ma,
Tromp and Li, "PatternHunter" (Bioinformatics 2002), and Kucherov, Noe and Roytberg, "Multiseed
Lossless Filtration" (TCBB 2005). The benchmark and the corpus are joined on their seeds, and the
words around each hit are compared. Everything runs in Spark SQL.

Nearly all corpus seeds have no match. A size-bounded Bloom filter of the benchmark's seeds drops
them during the scan, so only candidate hits are shuffled, each with a few words of context.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import document_key, pack_columns, unpack_columns
from kerbstone.operators.joins import join_dimension

# The Bloom filter is broadcast as at most 2^FILTER_BITS rows of two longs, for any benchmark size.
FILTER_BITS = 21
_FILTER_PROBES = 4

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_WORD_PATTERN = rf"[a-z0-9]++(?![^\x00-\x7f])|[{_UNSPACED_SCRIPT_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+"


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive words, of which up to ``substitutions`` may differ.

    The masks must be lossless: for any set of substituted positions, some mask must fit in the
    window without sampling them. An item shorter than the window must match exactly and in full.
    An item shorter than the shortest mask is too common to indicate a leak, and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "110011111", "11101001011")

    def __post_init__(self) -> None:
        sampled_positions = [
            {shift + offset for offset in _set_bit_positions(mask)}
            for mask, shift in self.placements
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in sampled_positions
            ):
                raise ValueError(f"the masks would miss substitutions at {substituted}")

    @property
    def placements(self) -> list[tuple[str, int]]:
        """All (mask, shift) pairs for which the mask fits inside the window."""
        return [
            (m, shift) for m in self.masks for shift in range(self.window - len(m) + 1)
        ]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``leaked_words`` and ``leaked_items`` for a benchmark (item_id, text).

    Words are case-insensitive runs of letters and digits. ``leaked_words`` counts the words of a
    text covered by an overlap. A passage shared by several items is attributed to all of them.

    Null and empty texts on either side never match, and an empty benchmark flags nothing.
    Duplicate rows and rows with a null id are checked by their text like any other.
    """
    covered_positions = F.expr(
        "flatten(transform(collect_set(span), s -> sequence(s[0], s[1])))"
    )
    matched_passages = (
        _find_overlaps(docs, benchmark, overlap, id_col, text_col)
        .groupBy("doc")
        .agg(
            F.size(F.array_distinct(covered_positions)).alias("words"),
            F.collect_set("passage").alias("passages"),
        )
        .select("doc", "words", F.explode("passages").alias("passage"))
    )
    contaminated_docs = (
        join_dimension(
            matched_passages, _item_passages(benchmark, overlap).distinct(), ["passage"]
        )
        .groupBy("doc", "words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    joined = join_dimension(
        pack_columns(docs, doc=document_key(id_col, text_col)),
        contaminated_docs,
        ["doc"],
        "left",
    )
    output_columns = {
        "contaminated": F.col("words").isNotNull(),
        "leaked_words": F.coalesce("words", F.lit(0)).cast("long"),
        "leaked_items": F.coalesce("items", F.array()),
    }
    return unpack_columns(joined, output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, unchanged."""
    contaminated_docs = (
        _find_overlaps(docs, benchmark, overlap, id_col, text_col)
        .select("doc")
        .distinct()
    )
    packed_docs = pack_columns(docs, doc=document_key(id_col, text_col))
    return join_dimension(packed_docs, contaminated_docs, ["doc"], "left_anti").select(
        "row.*"
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return verified hits as ``doc``, ``span`` (first and last word position) and ``passage``."""
    seed_index = _benchmark_seeds(benchmark, overlap)
    tokenised_docs = docs.select(
        document_key(id_col, text_col).alias("doc"),
        _word_hashes(text_col).alias("words"),
    )
    start = "position - shift"
    aligned_words = (
        f"slice(context, greatest({start} - context_start, 0) + 1, size(passage))"
    )
    mismatches = (
        f"size(array_remove(zip_with({aligned_words}, passage, (a, b) -> a = b), true))"
    )
    max_mismatches = f"if(size(passage) = {overlap.window}, {overlap.substitutions}, 0)"
    return (
        join_dimension(
            _find_candidate_hits(tokenised_docs, seed_index, overlap),
            seed_index,
            ["seed"],
        )
        .filter(
            f"{start} >= 0 AND size({aligned_words}) = size(passage) AND {mismatches} <= {max_mismatches}"
        )
        .selectExpr(
            "doc", f"array({start}, {start} + size(passage) - 1) AS span", "passage"
        )
    )


def _item_passages(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return an (``item_id``, ``passage``) row for each sliding window over each benchmark item."""
    starts_sql = f"sequence(1, greatest(size(words) - {overlap.window} + 1, 1))"
    return (
        benchmark.select("item_id", _word_hashes("text").alias("words"))
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .select("item_id", F.slice("words", "start", overlap.window).alias("passage"))
    )


def _benchmark_seeds(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Compute the ``seed`` for every mask and ``shift`` in each distinct benchmark ``passage``."""
    seeds_sql = ", ".join(
        f"({_seed_hash_sql(mask, 'passage', shift)} AS seed, {shift} AS shift, {shift + len(mask)} AS end)"
        for mask, shift in overlap.placements
    )
    return (
        _item_passages(benchmark, overlap)
        .select("passage")
        .distinct()
        .selectExpr("*", f"inline(array({seeds_sql}))")
        .filter("end <= size(passage)")
        .drop("end")
    )


def _find_candidate_hits(
    tokenised_docs: DataFrame, seed_index: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the corpus seeds that pass the Bloom filter, each with its surrounding words."""
    block = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    probes_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {6 * probe}) & 63))"
        for probe in range(_FILTER_PROBES)
    )
    bloom_filter = seed_index.groupBy(block.alias("block")).agg(
        F.expr(f"bit_or({probes_sql})").alias("bits")
    )
    might_contain = (block == F.col("block")) & F.expr(f"(({probes_sql}) & ~bits) = 0")

    seeds_sql = ", ".join(
        _seed_hash_sql(mask, "words", "position") for mask in overlap.masks
    )
    max_shift = max(shift for _, shift in overlap.placements)
    return (
        tokenised_docs.selectExpr("*", "explode(sequence(0, size(words))) AS position")
        .selectExpr("*", f"explode(array({seeds_sql})) AS seed")
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .withColumn("context_start", F.expr(f"greatest(position - {max_shift}, 0)"))
        .withColumn(
            "context",
            F.expr(f"slice(words, context_start + 1, {max_shift + overlap.window})"),
        )
        .drop("words")
    )


def _word_hashes(text_col: str) -> Column:
    words = F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _seed_hash_sql(mask: str, words_col: str, start: int | str) -> str:
    sampled_words = ", ".join(
        f"get({words_col}, {start} + {offset})" for offset in _set_bit_positions(mask)
    )
    return f"xxhash64({int(mask, 2)}, {sampled_words})"
