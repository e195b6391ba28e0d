"""Support for the steps that run Python on the executors, over Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.sources.scratch import new_work_folder

SLICE_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, also on those that join later."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        target = new_work_folder(spark) / f"{_PACKAGE_DIR.name}-modules.zip"
        stream = target.file_system.create(target.hadoop_path, False)
        try:
            stream.write(_zip_package())
        finally:
            stream.close()
        context.addPyFile(target.qualified())
        _contexts_with_package.add(context)


def map_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema
) -> DataFrame:
    """Replace every batch of rows by the batches that ``step`` makes of it."""
    ship_package(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from step(batch)
        _release_memory()

    apply.__name__ = getattr(step, "func", step).__name__
    return rows.mapInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession, measure: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that hands ``measure`` a few megabytes of texts at a time.

    Null texts arrive as empty ones. Further columns are passed along with their texts.
    """
    ship_package(spark)

    def measure_texts(texts: pa.Array, *others: pa.Array) -> pa.Array:
        columns = [texts.fill_null(""), *others]
        results = [
            measure(*(column[part] for column in columns))
            for part in slice_by_bytes(texts)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(measure_texts, result_type)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, to bound working memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    return [slice(start, stop) for start, stop in zip([0, *cuts], [*cuts, len(texts)])]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space, so that costly work is done once per distinct word.

    Returns each word's text number, its place in the vocabulary, and the vocabulary. Blank texts
    and white space at either end of a text give empty words.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    return (
        pc.list_parent_indices(words).to_numpy(),
        coded.indices.to_numpy(),
        coded.dictionary,
    )


def _release_memory() -> None:
    """Workers outlive their tasks, and would keep all the memory that Arrow has ever needed."""
    pa.default_memory_pool().release_unused()


def _zip_package() -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()
