"""Parquet tables with atomic commits and snapshot isolation.

Spark writes every change to a new directory. The change is committed by publishing a small,
versioned JSON file that lists the table's active directories. A job that fails midway therefore
leaves the previous snapshot intact, and a DataFrame keeps reading the snapshot it was created from.
Nothing is overwritten or deleted. A table supports one writer at a time, plus one maintenance job.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.operators.frames import create_literal_df, union_all
from kerbstone.operators.joins import join_dimension
from kerbstone.operators.versions import apply_upserts
from kerbstone.schema import TableSpec
from kerbstone.session import bulk_file_listing
from kerbstone.sources.files import Location

_MAX_LISTED_PARTITIONS = 1000
_BATCH_BYTES_PER_CORE = 256 * 2**20

# Creates a streaming DataFrame for a job, given its checkpoint location.
StreamFactory = Callable[[Location], DataFrame]


class WriterProgress(NamedTuple):
    """A progress marker: a writer's position in its input, committed atomically with the rows."""

    writer: str
    position: int


@dataclass(frozen=True)
class Snapshot:
    """A table's managed directories (``parts``) and external Parquet paths (``links``).

    Parts are named ``part=<version>-<kind>-<id>``, so they sort by version. When a part is partially
    rewritten, its remaining partitions are listed individually as ``<part>/<partition>``.
    """

    version: int
    columns: str | None
    parts: Sequence[str] = ()
    links: Sequence[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table. Until its first write, it reads from the ``initial`` paths."""

    def __init__(
        self,
        location: Location,
        spec: TableSpec,
        initial: Callable[[], list[str]] = list,
    ):
        self.spark = location.spark
        self.spec = spec
        self.data = location / "data"
        self.history = location / "snapshots"
        self._staging = location / "staged"
        self._initial = initial
        self._last_seen: Snapshot | None = None

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, relisting the history only after another writer commits."""
        cached_snapshot = self._last_seen
        if cached_snapshot and not self._pointer(cached_snapshot.version + 1).exists():
            return cached_snapshot
        latest_file = self.history.last_name("*.json")
        if not latest_file:
            return Snapshot(0, self.spec.columns, links=self._initial())
        return self._adopt(_read_snapshot(self.history / latest_file))

    def exists(self) -> bool:
        snapshot = self.snapshot()
        return bool(snapshot.version or snapshot.links)

    def position(self, writer: str) -> int | None:
        """Return the writer's last committed position."""
        return self.snapshot().marks.get(writer)

    def reached(self, progress: WriterProgress) -> bool:
        """Return whether the writer has already committed this position or a later one."""
        position = self.position(progress.writer)
        return position is not None and position >= progress.position

    def paths(self) -> list[str]:
        """Return the data paths of the current snapshot."""
        snapshot = self.snapshot()
        data_path = self.data.qualified()
        return [*snapshot.links, *(f"{data_path}/{part}" for part in snapshot.parts)]

    def partitions(self, except_kind: str | None = None) -> set[int] | None:
        """Return the non-empty partitions, ignoring parts whose kind is ``except_kind``.

        An unpartitioned table counts as partition 0. Returns None if the table has linked files,
        since they may contain any partition.
        """
        snapshot = self.snapshot()
        if snapshot.links:
            return None
        parts = (part for part in snapshot.parts if _get_part_kind(part) != except_kind)
        return {value for part in parts for value in self._folders_of(part)}

    def read(
        self, partition_filter: Column | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally filtering on the partition column."""
        snapshot = snapshot or self.snapshot()
        if snapshot.columns is None:
            raise FileNotFoundError(
                f"the table {self.spec.name} has not been built yet"
            )
        columns = snapshot.columns
        parts = snapshot.parts
        key = self.spec.upsert_key
        # An upsert table's oldest part is the largest. Scan it separately to avoid shuffling it.
        part_groups = (parts[:1], parts[1:]) if key else (parts,)
        dfs = [
            *self._read_links(snapshot.links, columns),
            *(
                self._read_parts(self.data, group, columns)
                for group in part_groups
                if group
            ),
        ]
        if not dfs:
            return create_literal_df(self.spark, [], columns)
        base_df, *delta_dfs = (
            dfs
            if partition_filter is None
            else (df.filter(partition_filter) for df in dfs)
        )
        if key and delta_dfs:
            merged_df = apply_upserts(base_df, union_all(delta_dfs), key, "part")
        else:
            merged_df = union_all([base_df, *delta_dfs])
        return merged_df.selectExpr(*_build_cast_exprs(columns))

    def added_since(self, version: int, snapshot: Snapshot) -> DataFrame:
        """Return a snapshot's rows added after ``version``, plus any rewritten along with them."""
        newer_parts = [
            part for part in snapshot.parts if part >= f"part={version + 1:012d}"
        ]
        return self.read(snapshot=replace(snapshot, parts=newer_parts, links=[]))

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``rows`` on the join keys.

        The keys must determine the partition. The scan is pruned to the partitions and ID range
        covered by ``rows``.
        """
        partitioning = self.spec.partitioning
        leading_key = keys[0]
        key_ranges_df = rows.groupBy(partitioning.value()).agg(
            F.min(leading_key), F.max(leading_key)
        )
        key_ranges = key_ranges_df.take(_MAX_LISTED_PARTITIONS)
        if not key_ranges:
            return self.read().limit(0)
        if len(key_ranges) < _MAX_LISTED_PARTITIONS:
            partition_values, min_keys, max_keys = zip(*key_ranges)
            existing_df = self.read(F.col(partitioning.name).isin(*partition_values))
            existing_df = existing_df.filter(
                F.col(leading_key).between(min(min_keys), max(max_keys))
            )
        else:
            existing_df = self.read()
        return join_dimension(
            existing_df, rows.select(*keys).distinct(), keys, "left_semi"
        )

    def follow(
        self, batch_bytes: int | None = None, partitions: Collection[int] = ()
    ) -> StreamFactory:
        """Stream the table's snapshot as of a job's first start, then each committed append.

        Later rewrites are not re-emitted. A backlog is split into batches of about ``batch_bytes``,
        by default a few tasks' worth per core. If ``partitions`` is given, directories of other
        partitions are pruned.
        """
        max_bytes = (
            batch_bytes
            or _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {"maxBytesPerTrigger": max_bytes, "recursiveFileLookup": True}

        def open_stream(checkpoint: Location) -> DataFrame:
            snapshot_file = checkpoint / "first_snapshot.json"
            if not snapshot_file.exists():
                _write_snapshot(self.snapshot(), snapshot_file)
            reader = self.spark.readStream.schema(self.spec.columns).options(**options)
            return union_all(
                map(
                    reader.parquet,
                    self._patterns(_read_snapshot(snapshot_file), partitions),
                )
            )

        return open_stream

    def append(
        self, rows: DataFrame, *marks: WriterProgress, rebalance: bool = True
    ) -> bool:
        """Append rows unless all ``marks`` are already committed. Return whether they were appended.

        Set ``rebalance=False`` to skip the shuffle when the rows span only a few partitions.
        """
        if marks and all(map(self.reached, marks)):
            return False
        self._append(rows, marks, rebalance)
        return True

    def append_with_receipts(
        self, rows: DataFrame, rebalance: bool = True
    ) -> DataFrame:
        """Append rows and read back their ``receipt`` column, which is not in the table schema."""
        part = self._append(rows, (), rebalance, "receipt")
        reader = self.spark.read.schema(StructType([rows.schema["receipt"]]))
        return reader.parquet((self.data / part).path, recursiveFileLookup=True)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored."""
        return self._supersede(self.snapshot(), [], rows, "snapshot", ())

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Collection[int] | None = None,
        kind: str = "snapshot",
        marks: Sequence[WriterProgress] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the given partitions (all by default), applying ``transform`` to their rows.

        Other partitions keep their files, and concurrent appends are preserved. A table with linked
        files can only be rewritten in full. Returns the whole table before and after the rewrite.
        Without a transform, this compacts small appends.
        """
        base_snapshot = self.snapshot()
        before_df = self.read(snapshot=base_snapshot)
        if partitions is not None and not partitions:
            return before_df, before_df
        df, retained_parts = before_df, []
        if partitions is not None and not base_snapshot.links:
            selected_parts, retained_parts = self._divide(
                base_snapshot.parts, partitions
            )
            df = self.read(snapshot=replace(base_snapshot, parts=selected_parts))
        return before_df, self._supersede(
            base_snapshot,
            retained_parts,
            transform(df) if transform else df,
            kind,
            marks,
        )

    def project(self, source: "Table", columns: Sequence[str]) -> DataFrame:
        """Replace this table's contents with a zero-copy projection of the source's current files."""
        schema = self._columns_for(source.read().select(*columns))
        self._commit(self.snapshot(), columns=schema, parts=[], links=source.paths())
        return self.read()

    def advance(self, *marks: WriterProgress) -> None:
        """Commit writer progress without adding rows."""
        self._commit(self.snapshot(), marks)

    def _append(
        self,
        rows: DataFrame,
        marks: Sequence[WriterProgress],
        rebalance: bool,
        *extra_cols: str,
    ) -> str:
        """Write rows to staging, hidden from streaming readers, and move them into place on commit."""
        part_id = uuid4().hex
        self._write(rows, self._staging / part_id, rebalance, extra_cols)
        latest = self.snapshot()
        part = f"part={latest.version + 1:012d}-append-{part_id}"
        self._commit(
            latest, marks, columns=self._columns_for(rows), parts=[*latest.parts, part]
        )
        return part

    def _supersede(
        self,
        base_snapshot: Snapshot,
        retained_parts: list[str],
        rows: DataFrame,
        kind: str,
        marks: Sequence[WriterProgress],
    ) -> DataFrame:
        part = f"part={base_snapshot.version:012d}-{kind}-{uuid4().hex}"
        self._write(rows, self.data / part)
        latest = self.snapshot()
        concurrent_parts = sorted(set(latest.parts).difference(base_snapshot.parts))
        if any(_get_part_kind(name) != "append" for name in concurrent_parts):
            raise RuntimeError(
                f"{self.spec.name} was rewritten by another job in the meantime"
            )
        parts = [*retained_parts, part, *concurrent_parts]
        committed = self._commit(
            latest, marks, columns=self._columns_for(rows), parts=parts, links=[]
        )
        return self.read(snapshot=replace(committed, parts=[*retained_parts, part]))

    def _divide(
        self, parts: Sequence[str], partitions: Collection[int]
    ) -> tuple[list[str], list[str]]:
        """Split parts into the directories of the given partitions and the remaining directories."""
        selected_parts, retained_parts = [], []
        for part in parts:
            partition_dirs = self._folders_of(part)
            matched_dirs = [
                path for value, path in partition_dirs.items() if value in partitions
            ]
            unmatched_dirs = [
                path
                for value, path in partition_dirs.items()
                if value not in partitions
            ]
            selected_parts += matched_dirs
            retained_parts += (
                [part] if unmatched_dirs and not matched_dirs else unmatched_dirs
            )
        return selected_parts, retained_parts

    def _folders_of(self, part: str) -> dict[int, str]:
        if not (partitioning := self.spec.partitioning):
            return {0: part}
        partition_dirs = (
            [part] if "/" in part else self.data.names(f"{part}/{partitioning.name}=*")
        )
        return {int(path.rpartition("=")[2]): path for path in partition_dirs}

    def _patterns(
        self, snapshot: Snapshot, partitions: Collection[int]
    ) -> Iterator[str]:
        """Yield glob patterns matching a snapshot's files and those of all later appends."""
        digits = f"{snapshot.version:012d}"
        later_versions = (
            f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
        )
        part_globs = [
            *(f"part={v}*-append-*" for v in later_versions),
            *(p for p in snapshot.parts if "/" not in p),
        ]
        suffixes = tuple(
            f"/{self.spec.partitioning.name}={value}" for value in partitions
        ) or ("",)
        dir_globs = [f"{{{','.join(part_globs)}}}{suffix}" for suffix in suffixes]
        dir_globs += [
            part for part in snapshot.parts if "/" in part and part.endswith(suffixes)
        ]
        yield (self.data / f"{{{','.join(dir_globs)}}}").path
        for path in snapshot.links:
            # The file source requires a directory or a glob, but a link may be a single file.
            parent_dir, _, name = path.rpartition("/")
            yield f"{parent_dir}/{{{name}}}"

    def _columns_for(self, rows: DataFrame) -> str:
        return self.spec.columns or ", ".join(
            f"`{name}` {dtype}" for name, dtype in rows.dtypes
        )

    def _write(
        self,
        rows: DataFrame,
        target: Location,
        rebalance: bool = True,
        extra_cols: Sequence[str] = (),
    ) -> None:
        if self.spec.columns:
            missing_cols = frozenset(self.spec.optional).difference(rows.columns)
            rows = rows.selectExpr(
                *_build_cast_exprs(self.spec.columns, missing_cols), *extra_cols
            )
        partition_cols = []
        if partitioning := self.spec.partitioning:
            partition_cols = [partitioning.name]
            rows = rows.withColumn(*partition_cols, partitioning.value())
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones.
            rows = rows.hint("rebalance", *partition_cols) if rebalance else rows
        if sort_cols := self.spec.sort_by or self.spec.upsert_key:
            rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
        rows.write.partitionBy(*partition_cols).parquet(target.path)

    def _pointer(self, version: int) -> Location:
        return self.history / f"{version:012d}.json"

    def _commit(
        self, latest: Snapshot, marks: Sequence[WriterProgress] = (), **changes
    ) -> Snapshot:
        positions = {**latest.marks, **dict(marks)}
        snapshot = replace(
            latest, version=latest.version + 1, marks=positions, **changes
        )
        _write_snapshot(snapshot, self._pointer(snapshot.version))
        return self._adopt(snapshot)

    def _adopt(self, snapshot: Snapshot) -> Snapshot:
        """Move the latest append out of staging and cache the snapshot.

        Every job attempts the move, because the writer may have crashed right after committing.
        """
        for part in snapshot.parts[-1:]:
            if _get_part_kind(part) == "append":
                (self._staging / part.rpartition("-")[2]).move_once(self.data / part)
        self._last_seen = snapshot
        return snapshot

    def _read_parts(
        self, data_dir: Location, parts: Sequence[str], columns: str
    ) -> DataFrame:
        """Read parts along with their directory-derived columns: ``part`` and any partition column."""
        columns += ", part string"
        if partitioning := self.spec.partitioning:
            columns += f", {partitioning.name} bigint"
        reader = self.spark.read.schema(columns).option("basePath", data_dir.path)
        with bulk_file_listing(self.spark):
            return reader.parquet(*((data_dir / part).path for part in parts))

    def _read_links(self, links: Sequence[str], columns: str) -> Iterator[DataFrame]:
        """Read links with the same schema as ``_read_parts``. Another table's parts share one scan."""
        indexed_links = enumerate(links)
        for table_path, group in groupby(
            indexed_links, lambda link: link[1].rpartition("/data/part=")[0]
        ):
            if table_path and not self.spec.upsert_key:
                parts = [path.removeprefix(f"{table_path}/data/") for _, path in group]
                yield self._read_parts(
                    Location(self.spark, table_path) / "data", parts, columns
                )
            else:
                yield from (
                    self._read_link(path, index, columns) for index, path in group
                )

    def _read_link(self, path: str, index: int, columns: str) -> DataFrame:
        """Read one linked path with a synthetic ``part`` value that sorts before any real part."""
        derived_cols = [F.expr(f"'-{index:012d}' AS part")]
        if partitioning := self.spec.partitioning:
            derived_cols.append(partitioning.value().alias(partitioning.name))
        df = (
            self.spark.read.schema(columns)
            .parquet(path)
            .selectExpr(*_build_cast_exprs(columns))
        )
        return df.select("*", *derived_cols)


def _get_part_kind(part: str) -> str:
    return part.split("-")[1]


def _read_snapshot(file: Location) -> Snapshot:
    return Snapshot(**json.loads(file.read_text()))


def _write_snapshot(snapshot: Snapshot, file: Location) -> None:
    file.publish_text(json.dumps(asdict(snapshot)))


@cache
def _build_cast_exprs(
    columns: str, left_out: frozenset[str] = frozenset()
) -> tuple[str, ...]:
    """Build select expressions that enforce the column order and types of a DDL schema."""
    expressions = []
    for column in StructType.fromDDL(columns):
        value = "NULL" if column.name in left_out else f"`{column.name}`"
        expressions.append(
            f"cast({value} AS {column.dataType.simpleString()}) AS `{column.name}`"
        )
    return tuple(expressions)
