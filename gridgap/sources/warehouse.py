"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial writes to readers and loses the old data if the job
fails. Instead, every write goes to a new directory and is committed by creating a small version file that lists
the table's directories. Readers get snapshot isolation. Each table supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import zip_longest
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridgap.operators.latest import upsert_changes
from gridgap.scratch import new_scratch_path
from gridgap.session import local_defaults, run_concurrently, set_if_unset
from gridgap.sources.files import Location
from gridgap.sources.schemas import PARTITIONS, select_schema_columns

# Upserts are merged on read. A partition is compacted once it has more than this many.
MAX_UNMERGED_UPSERTS = 16
# Compaction threshold for micro-batches appended by a stream.
MAX_UNMERGED_BATCHES = 256
ROWS_PER_FILE = 1_000_000
# Spark's default codec, Snappy, compresses numeric measurements and predictions poorly.
COMPRESSION = "zstd"
# Parquet v2 uses delta encoding for integers.
_PARQUET_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "v2"}


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class View(NamedTuple):
    """A SQL projection and filter over the table ``source``."""

    source: str
    select: Sequence[str] = ("*",)
    where: str = "true"


class _Version(NamedTuple):
    schema: str
    initial_files: str | None = None
    partition_by: str | None = None
    # Oldest first, each as <table>/data/<write> or <table>/data/<write>/part=<partition>.
    folders: Sequence[str] = ()
    last_written: Sequence[str] = ()
    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    batch_id: int | None = None
    greatest: Mapping[str, str] | None = None
    view: View | None = None
    release: str | None = None
    read_as: Sequence[str] = ()


class Warehouse:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._own_writes: set[str] = set()
        self._known_versions: dict[str, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, for one-off runs."""
        return cls(spark, new_scratch_path(spark))

    def reopened(self) -> Warehouse:
        """Reopen this warehouse from its root path in a new session, with no in-memory state."""
        session = self.spark.newSession()
        set_if_unset(session, local_defaults(session))
        return Warehouse(session, self.root.path)

    def names(self) -> list[str]:
        """List the names of all tables and views."""
        return [name for name in self.root.matches("[^_]*") if self.exists(name)]

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of a table or view. Later writes do not affect the result.

        Passing ``partitions`` prunes all other partitions. This is not a row filter: initial files are always read.
        """
        return self._rows(self._required(name), partitions)

    def register(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Register the given tables and views (all by default) as temporary views of the same name."""
        return _register_tables(
            {
                name: self.read(name)
                for name in (self.names() if names is None else names)
            }
        )

    def greatest(self, name: str, column: str) -> Column:
        """Return a column's maximum, without a scan if the last write was an append that listed it in ``rising``."""
        version = self._required(name)
        if column in (version.greatest or ()):
            return F.lit(version.greatest[column]).cast(
                StructType.fromDDL(version.schema)[column].dataType
            )
        return self._rows(version).agg(F.max(column)).scalar()

    def create(
        self,
        name: str,
        schema: str,
        initial_files: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create a table if it does not exist, either empty or referencing existing Parquet files in place.

        Subsequent writes are partitioned by ``partition_by``, an integer SQL expression.
        """
        if not self.exists(name):
            initial_uri = initial_files and Location(self.spark, initial_files).uri()
            partition_by = partition_by or PARTITIONS.get(name)
            self._commit(
                name,
                _Version(
                    _schema_to_ddl(StructType.fromDDL(schema)),
                    initial_uri,
                    partition_by,
                ),
            )

    def replace(
        self, name: str, rows: DataFrame, read_as: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot.

        If given, the SQL expressions in ``read_as`` are applied as a projection on read.
        """
        version = self._replacement(name, rows)._replace(read_as=read_as)
        self._commit(name, version)
        return self._rows(version)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Replace several tables and views atomically when the block exits. Nothing is committed if it fails."""
        release, release_id = Release(self), uuid4().hex
        yield release
        for name, version in release.versions.items():
            self._commit(name, version, release_id)
        self._release_file(release_id).create_json(list(release.versions))
        _register_tables(release.contents)

    def publish(self, tables: Mapping[str, DataFrame | View]) -> dict[str, DataFrame]:
        """Replace independent tables and views in one release, and register each as a temporary view."""
        with self.release() as release:
            return release.add(tables)

    def append(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int | None = None,
        rising: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return only the appended rows as stored.

        Streams pass ``batch_id`` so that replaying a micro-batch after a crash is idempotent. In the ``rising``
        columns, all new values must exceed the existing ones; see :meth:`greatest`.
        """
        if batch_id is not None and (version := self._current(name)):
            if version.batch_id == batch_id:
                return self._scan(version, version.last_written)
            self._merge_crowded(name, version, MAX_UNMERGED_BATCHES - 1)
        version = self._extended(name, rows, keys=())
        new_df = self._scan(version, version.last_written)
        max_values = None
        if rising:
            batch_max = (
                new_df.agg(
                    *(F.max(column).cast("string").alias(column) for column in rising)
                )
                .first()
                .asDict()
            )
            max_values = version.greatest if None in batch_max.values() else batch_max
        self._commit(name, version._replace(batch_id=batch_id, greatest=max_values))
        return new_df

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> None:
        """Insert or update ``rows``, which must be unique on ``keys``, without rewriting the other rows.

        An existing row is kept if its ``newest_by`` values are greater. Upserts are idempotent. In a partitioned
        table, the keys must determine the partition.
        """
        version = self._extended(name, rows, keys)._replace(
            keys=keys, newest_by=newest_by, greatest=None
        )
        self._commit(name, version)
        self._merge_crowded(name, version, MAX_UNMERGED_UPSERTS)

    def compact(self, name: str, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact partitions that have more files than their row count needs. Rows and initial files are unchanged."""
        version = self._required(name)
        self._merge(
            name,
            version,
            list(_group_by_partition(version.folders).values()),
            rows_per_file,
        )

    def superseded(self, name: str) -> list[str]:
        """List the table's data directories that no table or view references, relative to the warehouse root.

        These belong to old versions and uncommitted writes.
        """
        versions = [self._required(table_name) for table_name in self.names()]
        active = {folder for version in versions for folder in version.folders}
        # A stream may still have to replay its last micro-batch.
        active |= {
            folder
            for version in versions
            if version.batch_id is not None
            for folder in version.last_written
        }
        active_writes = {folder.partition("/part=")[0] for folder in active}
        writes, partitions = (
            set(self.root.matches(f"{name}/data/{pattern}"))
            for pattern in ("*", "*/part=*")
        )
        stale_partitions = {
            folder
            for folder in partitions - active
            if folder.partition("/part=")[0] in active_writes
        }
        return sorted(writes - active_writes | stale_partitions)

    def discard_own_superseded(self, name: str) -> None:
        """Delete the :meth:`superseded` directories written by this instance. Other runs' data is never deleted."""
        for folder in self.superseded(name):
            if folder.partition("/part=")[0] in self._own_writes:
                (self.root / folder).remove()

    def _replacement(self, name: str, rows: DataFrame) -> _Version:
        previous = self._current(name)
        partition_by = (
            previous.partition_by
            if previous and not previous.view
            else PARTITIONS.get(name)
        )
        return _Version(
            _schema_to_ddl(rows.schema),
            None,
            partition_by,
            self._write(name, rows, partition_by),
        )

    def _extended(self, name: str, rows: DataFrame, keys: Sequence[str]) -> _Version:
        schema = _schema_to_ddl(rows.schema)
        previous = self._current(name) or _Version(
            schema, partition_by=PARTITIONS.get(name)
        )
        if previous.view:
            raise ValueError(f"{name} is a view")
        if schema != previous.schema:
            raise ValueError(
                f"{name} has the columns ({previous.schema}), not ({schema})"
            )
        if previous.keys and list(previous.keys) != list(keys):
            raise ValueError(f"{name} takes only upserts by {', '.join(previous.keys)}")
        new_folders = self._write(name, rows, previous.partition_by)
        return previous._replace(
            folders=[*previous.folders, *new_folders],
            last_written=new_folders,
            batch_id=None,
        )

    def _merge_crowded(self, name: str, version: _Version, max_folders: int) -> None:
        to_merge = [
            folders
            for folders in _group_by_partition(version.folders).values()
            if len(folders) > max_folders
        ]
        self._merge(name, version, to_merge, ROWS_PER_FILE)

    def _merge(
        self,
        name: str,
        version: _Version,
        partitions: list[list[str]],
        rows_per_file: int,
    ) -> None:
        def compact_partition(folders: list[str]) -> list[str]:
            df = self._rows(
                version._replace(
                    initial_files=None, folders=folders, view=None, read_as=()
                )
            )
            num_files = max(ceil(df.count() / rows_per_file), 1)
            if len(df.inputFiles()) <= num_files and (
                len(folders) == 1 or not version.keys
            ):
                return folders
            # All rows belong to one partition, so write directly to its directory to avoid a sort.
            folder = self._new_folder(name) + "".join(
                folders[0].partition("/part=")[1:]
            )
            writer = (
                df.repartition(num_files).write
                if version.keys
                else _build_compaction_writer(df, num_files)
            )
            writer.options(**_PARQUET_OPTIONS).parquet((self.root / folder).path)
            return [folder]

        old_folders = {folder for folders in partitions for folder in folders}
        results = run_concurrently(
            self.spark, *(partial(compact_partition, folders) for folders in partitions)
        )
        new_folders = [folder for folders in results for folder in folders]
        if set(new_folders) != old_folders:
            unchanged_folders = [
                folder for folder in version.folders if folder not in old_folders
            ]
            self._commit(
                name, version._replace(folders=[*unchanged_folders, *new_folders])
            )

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/data/{uuid4().hex}"
        self._own_writes.add(folder)
        return folder

    def _write(self, name: str, rows: DataFrame, partition_by: str | None) -> list[str]:
        folder = self._new_folder(name)
        target = self.root / folder
        if not partition_by:
            rows.write.options(**_PARQUET_OPTIONS).parquet(target.path)
            return [folder]
        output_df = rows.withColumn("part", F.expr(partition_by))
        output_df.write.partitionBy("part").options(**_PARQUET_OPTIONS).parquet(
            target.path
        )
        return [f"{folder}/{partition}" for partition in target.matches("part=*")]

    def _commit(self, name: str, version: _Version, release: str | None = None) -> None:
        self._version_file(name, self._count_versions(name)).create_json(
            version._replace(release=release)._asdict()
        )

    def _current(self, name: str) -> _Version | None:
        for version_number in reversed(range(self._count_versions(name))):
            version = _Version(**self._version_file(name, version_number).read_json())
            if not version.release or self._release_file(version.release).exists():
                return version
        return None

    def _required(self, name: str) -> _Version:
        if version := self._current(name):
            return version
        raise MissingTableError(f"There is no table {name} in {self.root.path}")

    def _count_versions(self, name: str) -> int:
        """Count the table's versions by exponential search from the cached count.

        Version numbers are contiguous, so no directory listing is needed.
        """
        count = self._known_versions.get(name, 0)
        stride = 1
        while stride:
            if self._version_file(name, count + stride - 1).exists():
                count, stride = count + stride, stride * 2
            else:
                stride //= 2
        self._known_versions[name] = count
        return count

    def _version_file(self, name: str, version_number: int) -> Location:
        return self.root / name / f"{version_number:012d}.json"

    def _release_file(self, release_id: str) -> Location:
        return self.root / "_releases" / f"{release_id}.json"

    def _rows(
        self, version: _Version, partitions: Collection[int] | None = None
    ) -> DataFrame:
        folders = _group_by_partition(version.folders)
        if version.partition_by and partitions is not None:
            folders = {partition: folders[str(partition)] for partition in partitions}
        initial = (
            [self._read(version, [version.initial_files])]
            if version.initial_files
            else []
        )
        if version.keys and any(folders.values()):
            layers = (
                self._scan(version, [*filter(None, layer)])
                for layer in zip_longest(*folders.values())
            )
            base_df, *upserts = [*initial, *layers]
            df = upsert_changes(base_df, upserts, version.keys, version.newest_by)
        else:
            paths = [
                folder
                for partition_folders in folders.values()
                for folder in partition_folders
            ]
            df = reduce(
                DataFrame.union,
                (
                    [*initial, self._scan(version, paths)]
                    if paths or not initial
                    else initial
                ),
            )
        if version.read_as:
            df = df.selectExpr(*version.read_as)
        if not version.view:
            return df
        view = View(*version.view)
        return df.where(view.where).selectExpr(*view.select)

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        return self._read(version, [(self.root / folder).path for folder in folders])

    def _read(self, version: _Version, paths: Sequence[str]) -> DataFrame:
        return select_schema_columns(
            self.spark.read.schema(version.schema).parquet(*paths), version.schema
        )


class Release:
    """Tables and views that are staged but not yet committed; see :meth:`Warehouse.release`."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.versions: dict[str, _Version] = {}
        self.contents: dict[str, DataFrame] = {}

    def add(self, tables: Mapping[str, DataFrame | View]) -> dict[str, DataFrame]:
        """Stage independent tables concurrently and return their snapshots for use by downstream tables.

        A view copies no data. It is pinned to the source version staged in this release, or else the current one.
        """
        warehouse = self._warehouse

        def stage_version(name: str, content: DataFrame | View) -> _Version:
            if not isinstance(content, View):
                return warehouse._replacement(name, content)
            source = self.versions.get(content.source) or warehouse._required(
                content.source
            )
            if source.view:
                raise ValueError(f"{content.source} is a view itself")
            return source._replace(view=content)

        versions = run_concurrently(
            warehouse.spark,
            *(partial(stage_version, *table) for table in tables.items()),
        )
        staged_tables = dict(zip(tables, map(warehouse._rows, versions)))
        self.versions |= dict(zip(tables, versions))
        self.contents |= staged_tables
        return staged_tables


def _group_by_partition(folders: Sequence[str]) -> dict[str, list[str]]:
    grouped = defaultdict(list)
    for folder in folders:
        grouped[folder.partition("/part=")[2]].append(folder)
    return grouped


def _build_compaction_writer(df: DataFrame, max_files: int) -> DataFrameWriter:
    """Build a shuffle-free writer with the smallest ``maxRecordsPerFile`` that yields at most ``max_files`` files."""
    coalesced_df = df.coalesce(max_files)
    if max_files == 1:
        return coalesced_df.write
    sizes = [
        size
        for _, size in coalesced_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    limits = range(1, max(sizes) + 1)
    limit_index = bisect_left(
        limits,
        True,
        key=lambda limit: sum(ceil(size / limit) for size in sizes) <= max_files,
    )
    return coalesced_df.write.option("maxRecordsPerFile", limits[limit_index])


def _register_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
