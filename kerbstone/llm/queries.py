"""Queries that run each operator with its production settings on a full table in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.boilerplate import remove_boilerplate
from kerbstone.llm.decontamination import flag_contaminated
from kerbstone.llm.embedding_dedup import embedding_groups
from kerbstone.llm.language import identify_language, train_language_model
from kerbstone.llm.packing import tokenize_into_pieces, pack_pieces
from kerbstone.llm.passages import remove_repeated_passages
from kerbstone.llm.secret_scan import PATTERNS, scan_secrets
from kerbstone.llm.sharding import assign_shards
from kerbstone.llm.simhash import near_duplicate_groups
from kerbstone.llm.toxicity import learn_lexicon, score_toxicity

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.9
NUM_SHARDS = 16
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked word count and leaked benchmark items."""
    docs = read_table(spark, folder, "documents")
    benchmark_df = read_table(spark, folder, "benchmark")
    flagged_df = flag_contaminated(docs, benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "leaked_words", "leaked_items")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups_df = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages from each document and report the removed spans."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), whole_lines=True
    )
    return cleaned_df.select("doc_id", "text", "removed_spans", "removed_chars")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes) + 1).cast("long").alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(
        records_df, NUM_SHARDS, F.col("text_hash"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return embedding_groups(read_table(spark, folder, "embeddings"), MIN_COSINE)


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and report the removed lines."""
    cleaned_df = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned_df.select("doc_id", "text", "removed_lines", "removed_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from lexicon training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored_df = score_toxicity(docs, lexicon)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document, or piece of a long one, in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack with the production tokenizer, read from ``TOKENIZER_DIR`` by default."""
    tokenizer_file = (
        f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(serialize_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by id, reproducibly across runs and tools. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
