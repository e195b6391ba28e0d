"""A directory of tables and the checkpoints of the streams that write to them."""

from os import PathLike, fspath
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.versions import get_latest_versions, drop_columns_after
from kerbstone.schema import BY_RACE_BUCKET, Entity, TableSpec
from kerbstone.sources.files import Location
from kerbstone.sources.scratch import new_work_folder
from kerbstone.sources.tables import Table


class Warehouse:
    """The tables under ``root``, which is created on the first write.

    A plain Parquet file or directory at ``<root>/<table>.parquet`` provides that table's initial
    data and is never modified, so exports from other systems can be read in place.
    """

    def __init__(
        self, spark: SparkSession, root: str | PathLike, base: Self | None = None
    ):
        self.spark = spark
        self.root = Location(spark, fspath(root))
        self._base = base
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str | PathLike) -> Self:
        """Open an existing warehouse. A mistyped path fails fast instead of reading as empty."""
        warehouse = cls(spark, root)
        if not warehouse.root.exists():
            raise FileNotFoundError(f"no such folder: {root}")
        return warehouse

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_work_folder(spark).path)

    def branch(self) -> Self:
        """Create a zero-copy clone of this warehouse in the shared directory."""
        return type(self)(self.spark, new_work_folder(self.spark).path, base=self)

    def table(self, spec: TableSpec) -> Table:
        table = Table(self.root / spec.name, spec, lambda: self._initial_paths(spec))
        return self._tables.setdefault(spec, table)

    def _initial_paths(self, spec: TableSpec) -> list[str]:
        if self._base:
            return self._base.table(spec).paths()
        export = self.root / f"{spec.name}.parquet"
        return [export.qualified()] if export.exists() else []

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def raw(self, entity: Entity, through: str | None = None) -> DataFrame:
        """Read all versions of an entity's rows, dropping the columns after ``through`` if given."""
        keyed_by_race = (
            entity.partitioning is BY_RACE_BUCKET and "race_id" in entity.key
        )
        versions_df = self.table(entity.raw).read(
            BY_RACE_BUCKET.in_place() if keyed_by_race else None
        )
        return drop_columns_after(versions_df, entity, through)

    def current(self, entity: Entity, through: str | None = None) -> DataFrame:
        """Like ``raw``, but return only the most recently loaded version of each row."""
        return get_latest_versions(self.raw(entity, through), entity)

    def checkpoint(self, stream_name: str) -> Location:
        """Return the checkpoint location for a stream's offsets and state."""
        return self.root / "checkpoints" / stream_name

    def superseded_paths(self) -> list[str]:
        """Return the data directories not referenced by any table's current snapshot.

        They are safe to delete when no job is running and the log streams have caught up.
        """
        root = Location(self.spark, self.root.qualified())
        table_dirs = (
            name.removesuffix("/snapshots") for name in root.names("{*,*/*}/snapshots")
        )
        referenced = {
            path
            for name in table_dirs
            for path in Table(root / name, TableSpec("")).paths()
        }
        partially_referenced = {
            path.rpartition("/")[0] for path in referenced
        } - referenced
        candidates = []
        for name in root.names("{*,*/*}/{data/part=[0-9]*,staged/*}"):
            data_dirs = (
                root.names(f"{name}/*=*")
                if (root / name).path in partially_referenced
                else [name]
            )
            candidates += [(root / data_dir).path for data_dir in data_dirs]
        return [path for path in candidates if path not in referenced]
