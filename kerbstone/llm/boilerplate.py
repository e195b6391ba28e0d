"""Removes boilerplate lines shared by many different sites, such as notices, menus and licences.

Lines are judged by distinct site count, not by occurrences: a line that one site repeats a million
times is kept. The count is estimated with HyperLogLog sketches, which are partially aggregated in
each task before being merged, so even a line found everywhere costs only one sketch per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import document_key, pack_columns, stored, unpack_columns
from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_SIGMAS = 8

# A document is a mirror candidate if its cross-site lines exceed both this share and this length.
MIRROR_SHARE = 0.25
MIRROR_CHARS = 300

# Texts are compared by phrases (shingles) of this many words. Two texts that each add at most this
# share to their common content have a Jaccard similarity above 0.8, and so are near duplicates.
PHRASE_WORDS = 4
UNIQUE_PHRASE_SHARE = 0.1


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 12,
    spare_mirrors: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every text.

    Lines are compared after normalising case and whitespace, and each is removed with one newline.
    Adds ``removed_lines`` (zero-based line numbers in the original text) and ``removed_chars``.

    An article mirrored by many sites also looks like boilerplate and would be removed from all of
    them. ``spare_mirrors`` preserves it so that deduplication can keep one copy: mirrors are
    excluded from site counts, but still lose lines that are boilerplate among the other documents.
    Pages that share a long notice but otherwise differ are not mirrors, so the notice is removed.

    Blank lines, and therefore null and empty texts, are unchanged. Documents with a null site are
    excluded from site counts but still cleaned. Duplicate rows and rows with a null id are treated
    like any other. A text containing only boilerplate becomes empty; no row is dropped.
    """
    packed_docs = pack_columns(docs, doc=document_key(id_col, text_col))
    text = F.col("row")[text_col]
    site = F.col("row")[site_col]
    site_key = F.when(site.isNotNull(), F.xxhash64(site)).alias("site")
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.save(
            packed_docs.select(
                "doc", site_key, F.length(text).alias("text_chars"), text.alias("text")
            )
            .select("*", F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .filter(F.col("line").rlike(r"\S"))
            .withColumns({"chars": F.length("line"), "line": _line_hash(F.col("line"))})
            .drop("text")
        )
        cross_site_lines = find_cross_site_lines(lines, min_sites, sketch_bits, scratch)
        if spare_mirrors:
            lines = scratch.save(
                join_dimension(lines, cross_site_lines, ["line"], "left_semi")
            )
            mirrors = _find_mirrors(
                packed_docs.select("doc", text.alias("text")), lines, scratch
            )
            non_mirror_lines = join_dimension(lines, mirrors, ["doc"], "left_anti")
            cross_site_lines = find_cross_site_lines(
                non_mirror_lines, min_sites, sketch_bits, scratch
            )
        removals = stored(
            join_dimension(lines, cross_site_lines, ["line"], "left_semi")
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
        )
    line_numbers = F.col("numbers")
    cleaned_text = F.when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    cleaned_docs = join_dimension(packed_docs, removals, ["doc"], "left").withColumn(
        "rest", cleaned_text
    )
    output_columns = {
        text_col: F.col("rest"),
        "removed_lines": F.coalesce(line_numbers, F.array().cast("array<int>")),
        "removed_chars": F.coalesce(F.length(text) - F.length("rest"), F.lit(0)).cast(
            "long"
        ),
    }
    return unpack_columns(cleaned_docs, output_columns)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the lines that occur on at least ``min_sites`` distinct sites, given (line, site) rows.

    Sketch estimates decide the clear cases. Only lines near the threshold are counted exactly.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    error_margin = min_sites * SKETCH_MARGIN_SIGMAS * 1.04 / 2 ** (sketch_bits / 2)
    estimates = scratch.save(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
        )
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    confirmed = (
        join_dimension(
            lines.select("line", "site"),
            estimates.filter(~is_above_margin),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return estimates.filter(is_above_margin).unionByName(confirmed).select("line")


def _find_mirrors(
    texts: DataFrame, cross_site_lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``doc`` with substantial cross-site text and little original content."""
    candidates = scratch.save(
        cross_site_lines.select("doc", "text_chars", "number", "chars")
        .distinct()
        .groupBy("doc", "text_chars")
        .agg(F.sum("chars").alias("chars"), F.collect_list("number").alias("numbers"))
        .filter(f"chars > greatest({MIRROR_SHARE} * text_chars, {MIRROR_CHARS})")
    )
    representatives = scratch.save(
        candidates.groupBy("doc.digest").agg(
            F.min("doc").alias("doc"), F.first("numbers").alias("numbers")
        )
    )
    pages = join_dimension(texts, representatives, ["doc"]).dropDuplicates(["digest"])
    original_docs = representatives.join(
        _find_original_texts(pages, scratch), "digest", "left_semi"
    ).select("doc")
    return scratch.save(
        candidates.select("doc").join(original_docs, "doc", "left_anti")
    )


def _find_original_texts(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``digest`` of each ``text`` whose lines outside ``numbers`` are mostly original.

    A phrase is attributed to only one of the texts containing it, and to none if it also occurs in
    a cross-site line. Original content within ``UNIQUE_PHRASE_SHARE`` of the text, such as a
    byline, is not enough to qualify.
    """
    starts_sql = f"sequence(1, greatest(size(words) - {PHRASE_WORDS} + 1, 1))"
    phrase_hash = F.xxhash64(F.slice("words", "start", PHRASE_WORDS))
    phrases = scratch.save(
        pages.select("*", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("in_rest", F.expr("NOT array_contains(numbers, number)"))
        .withColumn("words", F.regexp_extract_all(F.lower("line"), F.lit(r"\S+"), 0))
        .selectExpr("digest", "in_rest", "words", f"explode({starts_sql}) AS start")
        .select("digest", "in_rest", phrase_hash.alias("phrase"))
        .distinct()
    )
    phrase_counts = phrases.groupBy("digest").agg(
        F.count("*").alias("whole"), F.count_if("in_rest").alias("rest")
    )
    return (
        phrases.groupBy("phrase")
        .agg(F.min("digest").alias("digest"), F.every("in_rest").alias("in_rest"))
        .groupBy("digest")
        .agg(F.count_if("in_rest").alias("own"))
        .join(phrase_counts, "digest")
        .filter(f"own > greatest(rest / 2, {UNIQUE_PHRASE_SHARE} * whole)")
        .select("digest")
    )


def _line_hash(line: Column) -> Column:
    """Return a 128-bit hash of the line after lowercasing, trimming and collapsing whitespace."""
    return F.unhex(F.md5(F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the ascending ``line_numbers``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.concat(F.array(F.lit(-1)), line_numbers)
        upper_bounds = F.concat(line_numbers, F.array(F.size(lines)))
        slices = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return F.array_join(F.flatten(slices), "\n")

    # Wrap the lines in a one-element array so the text is split once rather than once per slice.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
