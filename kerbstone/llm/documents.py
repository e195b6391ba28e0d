"""Helpers for running an operator on a few columns and joining its results back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.sources.scratch import new_work_folder


def pack_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in temp_cols.items())
    )


def unpack_columns(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Reverse ``pack_columns`` and add ``result_cols``, replacing same-named columns in place."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return df.select(*columns.values())


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same or a null id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder, where lazy results can still read it."""
    path = new_work_folder(df.sparkSession).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53
