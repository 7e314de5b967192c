"""A directory of Parquet tables with atomic multi-table commits.

Data is first *staged* in a new folder that is invisible to readers. A *commit* then writes a small,
versioned JSON manifest listing the folders of every table. Readers use the latest commit, so a
failed job never exposes partial writes, and a DataFrame stays pinned to the version it was read
from until ``plans.reclaim`` deletes that version's files. Data files are immutable.

Only one application may write at a time, from any number of threads. Readers are unrestricted.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from copy import copy, deepcopy
from dataclasses import dataclass, field
from functools import partial
from threading import Lock, RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from starsift.common import filesystem
from starsift.common.concurrent import run_concurrently
from starsift.common.pruning import split_by_keys

# Compaction thresholds: the number of change sets that triggers a full rewrite, and the number of
# appended folders that triggers a merge of the most recent ones.
MAX_PENDING_CHANGES = 50
MAX_APPENDED_FOLDERS = 30

_VERSION = "_version"
_DELETED = "_deleted"
_NO_COMMIT = {"version": 0, "tables": {}, "progress": {}}
_commit_lock = Lock()

# Approximate target file size after compaction.
_FILE_BYTES = 64 << 20


class MissingTable(LookupError):
    """The table does not exist in the current commit."""


class Conflict(RuntimeError):
    """A table was replaced while it was being rewritten. Nothing was committed."""


@dataclass
class WriterState:
    """The current application's write state for one warehouse.

    A job holds the ``turn`` lock from reading the serving tables until it commits the derived data.
    ``made`` tracks the folders written by this run, and ``shown`` tracks those it committed.
    """

    turn: RLock = field(default_factory=RLock)
    made: set[str] = field(default_factory=set)
    shown: set[str] = field(default_factory=set)


_writer_states: dict[str, WriterState] = defaultdict(WriterState)


@dataclass(frozen=True)
class Staged:
    """Data that has been written but not yet committed.

    On commit, it replaces the table's rows with the same ``key`` and the folders in ``supersedes``.
    """

    table: str
    folder: str
    schema: StructType
    key: tuple[str, ...] = ()
    supersedes: tuple[str, ...] = ()

    def without(self, column: str) -> "Staged":
        """Return the same staged data with ``column`` dropped from its schema."""
        pruned_schema = StructType([f for f in self.schema if f.name != column])
        return Staged(self.table, self.folder, pruned_schema, self.key)


class Warehouse:
    """Reads and writes the versioned tables stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        with _commit_lock:
            self.writer = _writer_states[self.location]
        self._last_seen: dict[str, Any] | None = None
        self._is_snapshot = False

    def __contains__(self, table: str) -> bool:
        return table in self._newest_commit()["tables"]

    def snapshot(self, *pending: Staged) -> "Warehouse":
        """Return a snapshot for reading that includes ``pending`` data and ignores later commits."""
        view = copy(self)
        view._last_seen, view._is_snapshot = (
            _build_next_commit(self._newest_commit(), add=pending),
            True,
        )
        return view

    def tables(self) -> list[str]:
        """Return the sorted names of all visible tables."""
        return sorted(self._newest_commit()["tables"])

    def folders(self, table: str) -> list[str]:
        """Return the data folders of ``table``, oldest first, followed by its change folders."""
        entry = self._entry(table)
        return [*entry["folders"], *entry["changes"]]

    def path(self, folder: str) -> str:
        """Return the full path of a folder inside the warehouse."""
        return f"{self.location}/{folder}"

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the last progress marker committed by ``job``, or ``default``."""
        return self._newest_commit()["progress"].get(job, default)

    def version(self, table: str) -> int:
        """Return the version of the commit that last modified ``table``."""
        return self._entry(table)["version"]

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with pending upserts and deletes applied (merge-on-read)."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        if not entry["changes"]:
            return self._scan(entry["folders"], schema)

        storage_schema = (
            StructType(list(schema)).add(_VERSION, "long").add(_DELETED, "boolean")
        )
        df = self._scan([*entry["folders"], *entry["changes"]], storage_schema)
        for key in sorted(set(map(tuple, entry["changes"].values()))):
            folders = [
                folder
                for folder, merge_key in entry["changes"].items()
                if merge_key == [*key]
            ]
            df = _drop_replaced_rows(df, self._scan(folders, storage_schema), key)
        return df.filter(~col(_DELETED).eqNullSafe(True)).select(schema.names)

    def read_staged(self, staged: Staged) -> DataFrame:
        """Read staged data, whether or not it has been committed."""
        return self._scan([staged.folder], staged.schema)

    def new_folder(self, table: str) -> str:
        """Allocate a unique staging path for ``table``, relative to the warehouse root."""
        folder = f"tables/{table}/{uuid4().hex}"
        self.writer.made.add(folder)
        return folder

    def stage(self, table: str, df: DataFrame) -> Staged:
        """Stage ``df`` for a later commit that appends to or overwrites ``table``."""
        staged = Staged(table, self.new_folder(table), df.schema)
        self._stamp(df).write.parquet(self.path(staged.folder))
        return staged

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Staged]:
        """Stage several tables concurrently."""
        write_tasks = [partial(self.stage, table, df) for table, df in tables.items()]
        return {
            staged.table: staged
            for staged in run_concurrently(self.spark, *write_tasks)
        }

    def stage_changes(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        deleted: Column | None = None,
    ) -> Staged:
        """Stage an upsert that replaces all stored rows with the same ``key``.

        Rows matching ``deleted`` are written as tombstones. The table itself is not rewritten.
        """
        changes_df = df if deleted is None else df.withColumn(_DELETED, deleted)
        return Staged(
            table, self.stage(table, changes_df).folder, df.schema, tuple(key)
        )

    def stage_rewrite(
        self, table: str, df: DataFrame, folders: Sequence[str]
    ) -> Staged:
        """Stage ``df`` to replace the ``folders`` it was read from.

        Data added to the table concurrently is preserved and treated as newer.
        """
        staged = Staged(
            table, self.new_folder(table), df.drop(_VERSION).schema, (), (*folders,)
        )
        df.write.parquet(self.path(staged.folder))
        return staged

    def stage_split(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Iterable[str]],
    ) -> dict[str, Staged]:
        """Stage several tables with a single partitioned write of ``df``.

        ``destination`` gives each row's target table; ``columns_by_table`` selects its columns.
        """
        folder = self.new_folder(next(iter(columns_by_table)))
        routed_df = self._stamp(df).withColumn("destination", destination)
        routed_df.write.partitionBy("destination").parquet(self.path(folder))
        staged = {}
        for table, columns in columns_by_table.items():
            partition = f"{folder}/destination={table}"
            filesystem.make_dirs(self.spark, self.path(partition))
            self.writer.made.add(partition)
            staged[table] = Staged(
                table, partition, StructType([df.schema[name] for name in columns])
            )
        return staged

    def commit(
        self,
        replace: Iterable[Staged] = (),
        add: Iterable[Staged] = (),
        withdraw: Iterable[str] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically publish staged data, drop the tables in ``withdraw`` and record progress."""
        replace, add = list(replace), list(add)
        with _commit_lock:
            stale_tables = [*withdraw, *(staged.table for staged in replace)]
            manifest = _build_next_commit(
                self._newest_commit(), stale_tables, [*replace, *add]
            )
            manifest["progress"].update(progress or {})
            path = self._commit_path(manifest["version"])
            filesystem.create_text_file(self.spark, path, json.dumps(manifest))
            self.writer.shown.update(staged.folder for staged in [*replace, *add])

    def create(self, table: str, ddl: str) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            staged = Staged(table, self.new_folder(table), StructType.fromDDL(ddl))
            filesystem.make_dirs(self.spark, self.path(staged.folder))
            self.commit(add=[staged])

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table``, creating it if needed."""
        self.commit(replace=[self.stage(table, df)])

    def compact(self, table: str) -> None:
        """Rewrite ``table`` with its changes applied, so reads no longer need to merge them."""
        snapshot = self.snapshot()
        df = _coalesce_by_size(
            snapshot.read(table), self._bytes(snapshot.folders(table))
        )
        self.commit(add=[self.stage_rewrite(table, df, snapshot.folders(table))])

    def keep_compact(self, table: str) -> None:
        """Compact ``table`` if it has reached a threshold, ignoring concurrent rewrite conflicts."""
        with suppress(Conflict):
            if self.pending_changes(table) >= MAX_PENDING_CHANGES:
                self.compact(table)
            elif len(self._entry(table)["folders"]) >= MAX_APPENDED_FOLDERS:
                self._merge_newest_folders(table)

    def pending_changes(self, table: str) -> int:
        """Return the number of change sets that must be merged when reading ``table``."""
        return len(self._entry(table)["changes"])

    def _merge_newest_folders(self, table: str) -> None:
        """Merge folders, skipping leading ones larger than all later ones combined to limit rewrites."""
        entry = self._entry(table)
        sizes = [self._bytes([folder]) for folder in entry["folders"]]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            None,
        )
        if start is not None:
            folders = entry["folders"][start:]
            df = self._scan(
                folders, StructType.fromJson(entry["schema"]).add(_VERSION, "long")
            )
            df = _coalesce_by_size(df, sum(sizes[start:]))
            self.commit(add=[self.stage_rewrite(table, df, folders)])

    def _newest_commit(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so list once and then probe for more."""
        commit = self._last_seen
        if self._is_snapshot:
            return commit
        if commit is None:
            latest_path = filesystem.find_last_path(
                self.spark, self.path("commits/*.json")
            )
            commit = (
                json.loads(filesystem.read_text(self.spark, latest_path))
                if latest_path
                else _NO_COMMIT
            )
        while filesystem.exists(
            self.spark, next_path := self._commit_path(commit["version"] + 1)
        ):
            commit = json.loads(filesystem.read_text(self.spark, next_path))
        self._last_seen = commit
        return commit

    def _commit_path(self, version: int) -> str:
        return self.path(f"commits/{version:012d}.json")

    def _entry(self, table: str) -> dict[str, Any]:
        tables = self._newest_commit()["tables"]
        if table not in tables:
            raise MissingTable(f"no table {table!r} in {self.location}")
        return tables[table]

    def _bytes(self, folders: Iterable[str]) -> int:
        return sum(filesystem.size(self.spark, self.path(folder)) for folder in folders)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.path, folders))

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _VERSION, lit(self._newest_commit()["version"] + 1).cast("long")
        )


def _drop_replaced_rows(
    df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows superseded by a newer change with the same key.

    Spark broadcasts the changed keys when they are small enough. Otherwise, only candidate rows
    are shuffled, and adaptive query execution splits any skewed partitions.
    """
    changed_keys = changes.select(*key, _VERSION)
    candidates_df, unchanged_df = split_by_keys(df, changed_keys, key)
    same_key = [col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key]
    is_older = zeroifnull(f"old.{_VERSION}") < col(f"new.{_VERSION}")
    current_df = candidates_df.alias("old").join(
        changed_keys.alias("new"), [*same_key, is_older], "left_anti"
    )
    return current_df.unionByName(unchanged_df)


def _coalesce_by_size(df: DataFrame, size: int) -> DataFrame:
    return df.coalesce(size // _FILE_BYTES + 1)


def _build_next_commit(
    commit: dict[str, Any], withdraw: Iterable[str] = (), add: Iterable[Staged] = ()
) -> dict[str, Any]:
    """Build the manifest following ``commit``, dropping ``withdraw`` and then applying ``add``."""
    manifest = deepcopy(commit)
    manifest["version"] += 1
    tables = manifest["tables"]
    for table in withdraw:
        tables.pop(table, None)
    for staged in add:
        tables[staged.table] = _extend_table_entry(
            tables.get(staged.table), staged, manifest["version"]
        )
    return manifest


def _extend_table_entry(
    entry: dict[str, Any] | None, staged: Staged, version: int
) -> dict[str, Any]:
    """Return a table's manifest entry with ``staged`` added. New columns are null in older rows."""
    entry = entry or {"schema": StructType().jsonValue(), "folders": [], "changes": {}}
    superseded = set(staged.supersedes)
    if not superseded <= {*entry["folders"], *entry["changes"]}:
        raise Conflict(f"{staged.table} was replaced while it was being rewritten")
    folders = [folder for folder in entry["folders"] if folder not in superseded]
    changes = {
        folder: key
        for folder, key in entry["changes"].items()
        if folder not in superseded
    }
    if staged.key:
        changes[staged.folder] = list(staged.key)
    else:
        superseded_indices = (
            i for i, folder in enumerate(entry["folders"]) if folder in superseded
        )
        folders.insert(next(superseded_indices, len(folders)), staged.folder)
    old_schema = StructType.fromJson(entry["schema"])
    schema = StructType(
        [*old_schema, *[f for f in staged.schema if f.name not in old_schema.names]]
    )
    return dict(
        schema=schema.jsonValue(), folders=folders, changes=changes, version=version
    )
