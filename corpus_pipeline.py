"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, and all return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import queries
from kerbstone.llm.boilerplate import remove_boilerplate
from kerbstone.llm.decontamination import drop_contaminated
from kerbstone.llm.documents import pack_columns, stored, unpack_columns
from kerbstone.llm.language import drop_unidentified, train_language_model
from kerbstone.llm.simhash import drop_near_duplicates
from kerbstone.sources.scratch import ScratchSpace

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is more probable than all others combined.

    The model is trained on the labelled documents and applied to unlabelled ones as well.
    Texts that are null, contain no letters or match several languages equally are dropped.
    Duplicate rows get the same result.
    """
    return drop_unidentified(docs, train_language_model(docs), MIN_LANGUAGE_SCORE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    Articles mirrored across many sources are preserved so the next stage can keep one copy.
    ``n_chars`` is updated to match. Documents without boilerplate, even null ones, are unchanged.
    """
    packed = pack_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    cleaned = remove_boilerplate(
        packed.withColumn("row", without_text), spare_mirrors=True
    )
    is_changed = F.col("removed_chars") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unpack_columns(
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S")), updates
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into a training sequence. Null text is treated as empty."""
    return queries.pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output in the shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in PIPELINE_STAGES:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return stored(docs)
