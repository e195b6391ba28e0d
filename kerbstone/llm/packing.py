"""Packs documents into training sequences, splitting only those longer than one sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Texts are tokenized
map-side, and only the lengths of their pieces are shuffled. The pieces are hash-partitioned into
pools of bounded size, so each pool reflects the corpus's length distribution and is packed
independently by bin completion.
"""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.llm.bin_completion import pack_lengths
from kerbstone.llm.documents import pack_columns, stored
from kerbstone.llm.tasks import ship_package, make_text_udf
from kerbstone.llm.tokens import ID_TYPE, encoder_for
from kerbstone.sources.files import Location

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids binary"
_PIECE_ARROW_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each row has the document id, ``piece`` number, ``start`` token offset, ``length`` and
    ``ids_crc32``. If ``with_ids`` is set, it also has the ``ids`` as little-endian 32-bit integers.
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored. The tokenizer is broadcast, so
    executors do not need a copy of the file.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        _read_tokenizer_definition(spark, tokenizer_file)
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_width = ID_TYPE.itemsize

    def split_into_pieces(ids: bytes) -> list[tuple]:
        chunks = (
            ids[i : i + capacity * id_width]
            for i in range(0, len(ids), capacity * id_width)
        )
        return [
            (
                n,
                n * capacity,
                len(chunk) // id_width,
                zlib.crc32(chunk),
                chunk if with_ids else None,
            )
            for n, chunk in enumerate(chunks)
        ]

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = encoder_for(broadcast_tokenizer.value).encode(texts)
        return pa.array(
            [split_into_pieces(ids + end_bytes) for ids in encoded],
            pa.list_(_PIECE_ARROW_TYPE),
        )

    tokenize_udf = make_text_udf(
        spark, tokenize_batch, f"array<struct<{_PIECE_SCHEMA}>>"
    )
    pieces = docs.select(id_col, F.inline(tokenize_udf(text_col)))
    return pieces if with_ids else pieces.drop("ids")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pool_pieces: int = 16_384,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Offsets start at 0 and leave no gaps. A pool never uses more sequences than best-fit packing,
    and is optimal if its search finishes within the ``steps_per_piece`` budget. Duplicate rows are
    packed separately, and empty input produces empty output.
    """
    ship_package(pieces.sparkSession)
    length = F.col("length")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"every length must be between 1 and {capacity}")
    )
    validated = pieces.drop("sequence_id", "offset").withColumn(
        "length", validated_length
    )
    numbered = stored(pack_columns(validated, serial=F.monotonically_increasing_id()))
    num_pools = max(1, -(-numbered.count() // pool_pieces))
    pool_id = F.pmod(F.xxhash64("serial"), F.lit(num_pools))
    pooled = numbered.select(
        "row", pool_id.alias("pool"), F.xxhash64("row").alias("tie")
    )
    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, num_pools, steps_per_piece)

    packed_pieces = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build each sequence's ``ids`` and ``offsets`` from packed pieces tokenized ``with_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read the tokenizer definition from a URI, or from a plain path local to the driver."""
    if "://" in path:
        return Location(spark, path).read_text()
    with open(path, encoding="utf-8") as file:
        return file.read()


def _pack_pool(
    pool: pa.Table, capacity: int, num_pools: int, steps_per_piece: int
) -> pa.Table:
    rows = pool.sort_by("tie")["row"].combine_chunks()
    lengths = rows.field("length").to_pylist()
    pool_id = pool["pool"][0].as_py()
    slots_by_length = defaultdict(list)
    for bin_index, bin_lengths in enumerate(
        pack_lengths(lengths, capacity, steps_per_piece * len(rows))
    ):
        offset = 0
        for length in bin_lengths:
            slots_by_length[length].append((pool_id + bin_index * num_pools, offset))
            offset += length
    sequence_ids, offsets = zip(*(slots_by_length[length].pop() for length in lengths))
    return pa.table({"row": rows, "sequence_id": sequence_ids, "offset": offsets})
