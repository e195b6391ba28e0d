"""Intermediate results, written to shared storage so that they survive executor loss."""

import logging
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources.files import Location

log = logging.getLogger(__name__)

_LOCAL_MASTERS = ("local", "local-cluster")


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] not in _LOCAL_MASTERS:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbstone-"))
    return Location(spark, sc.getCheckpointDir())


def new_work_folder(spark: SparkSession) -> Location:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_folder(spark) / f"kerbstone-{uuid4().hex}"


def resolve_work_folder(spark: SparkSession, path: str, description: str) -> Location:
    """Log and return the output location: ``path`` if given, otherwise a new work directory."""
    work_dir = Location(spark, path) if path else new_work_folder(spark)
    log.info("writing %s to %s", description, work_dir.path)
    return work_dir


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir.path)
    return df.checkpoint()


class ScratchSpace:
    """A per-job directory of intermediate tables, deleted when the ``with`` block exits.

    Unlike a checkpoint, a table supports column and partition pruning and gives Spark size
    statistics for join planning.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_work_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def save(self, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write ``df`` to Parquet, optionally partitioned by ``split_by``, and read it back."""
        path = (self._folder / uuid4().hex).path
        df.write.parquet(path, partitionBy=split_by)
        return self.spark.read.schema(df.schema).parquet(path)
