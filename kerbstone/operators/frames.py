"""Helpers for creating, combining and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are set to null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of file or run metadata, with size statistics for join planning."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias(count_col))
        for name, df in dfs.items()
    )


def repartition_if_needed(
    df: DataFrame, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores before expensive per-row work if there are too few partitions.

    A streaming DataFrame has no partition count, so pass a batch read of its source table as
    ``static_df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if static_df is None else static_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * num_partitions <= parallelism else df
