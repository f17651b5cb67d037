"""A versioned store of merge-on-read Parquet tables with atomic multi-table commits.

Each job adds folders of data rows and folders of tombstones (keys whose earlier rows are superseded), so write
volume scales with the batch rather than the store. Reads anti-join the rows against the tombstones. Partitioned
tables store both by month, with each tombstone in the partition of the row it supersedes, so reads and rewrites
touch only the months they need.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial, reduce
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.skew import disable_broadcast_if_large
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.tables import BACKLOG, STORE_TABLES, Table
from orderloom.sources.versions import VersionedFolder, version_of

TableRows = Mapping[Table, DataFrame]
Months = Collection[date | None]

_IMPORTABLE_TABLES = (*STORE_TABLES, BACKLOG)
_VERSION_COLUMN = "store_version"


def month_of(folder: str) -> date | None:
    """Parse the partition month from a folder path. Return None for the null partition or an unpartitioned table."""
    try:
        return date.fromisoformat(folder.rpartition("=")[2])
    except ValueError:
        return None


@dataclass(frozen=True)
class TableFiles:
    """A table's data (`rows`) and tombstone (`superseding`) folders, relative to the store root.

    `adopted` is the path of the external Parquet table it was initialized from, whose rows belong to the null
    partition. Folders of versions up to and including `settled` are already compacted.
    """

    adopted: str | None = None
    rows: list[str] = field(default_factory=list)
    superseding: list[str] = field(default_factory=list)
    settled: int = 0

    def narrowed(self, predicate: Callable[[str], bool], adopted: bool) -> Self:
        """Return a copy with the folders matching `predicate`, keeping the adopted table only if `adopted` is true."""
        rows, superseding = (
            [folder for folder in folders if predicate(folder)]
            for folders in (self.rows, self.superseding)
        )
        return replace(
            self,
            adopted=self.adopted if adopted else None,
            rows=rows,
            superseding=superseding,
        )

    def unmerged_versions(self) -> int:
        """Count the versions that have added folders since the last compaction."""
        return len(
            {
                version
                for version in map(version_of, self.rows + self.superseding)
                if version > self.settled
            }
        )

    def fragmented_months(self) -> set[date | None]:
        """Return the months that have multiple data folders, tombstones or adopted rows."""
        months = list(map(month_of, self.rows))
        multi_folder_months = {month for month in months if months.count(month) > 1}
        return (
            multi_folder_months
            | set(map(month_of, self.superseding))
            | ({None} if self.adopted else set())
        )


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of the store at one version. `commit` returns the next snapshot.

    `progress` holds metadata that must be committed atomically with the tables, such as a stream's last batch id.
    """

    folder: VersionedFolder
    version: int = 0
    layout: Mapping[str, TableFiles] = field(default_factory=dict)
    progress: Mapping[str, int | str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> Self:
        """Open the given `version` of the store at `path`, or the latest by default. A new folder is an empty store."""
        folder = VersionedFolder(spark, path)
        version = folder.latest_version() if version is None else version
        if version == 0:
            return cls(folder)
        manifest = folder.manifest(version)
        layout = {
            name: TableFiles(**table_entry)
            for name, table_entry in manifest["tables"].items()
        }
        return cls(folder, version, layout, manifest["progress"])

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, tables_folder: str) -> "Store":
        """Initialize a store at `path` from plain Parquet tables, which are referenced in place and never modified."""
        table_paths = {
            table.name: files.qualify_path(spark, table.path(tables_folder))
            for table in _IMPORTABLE_TABLES
        }
        layout = {
            name: TableFiles(uri)
            for name, uri in table_paths.items()
            if files.exists(spark, uri)
        }
        if not layout:
            raise FileNotFoundError(f"{tables_folder} holds none of the store's tables")
        return PendingVersion(
            cls(VersionedFolder(spark, path), layout=layout)
        ).publish()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def files_of(self, table: Table) -> TableFiles:
        """Return the file layout of `table` in this version."""
        return self.layout.get(table.name, TableFiles())

    def read(
        self, table: Table, only: DataFrame | None = None, months: Months | None = None
    ) -> DataFrame:
        """Read `table` at this version, optionally pruned to `months`. A table that was never written is empty.

        `only` filters the rows with a semi-join on all of its columns. The filter runs before tombstones are
        applied, so looking up a small batch does not shuffle the table.
        """
        table_files = self.files_of(table)
        if months is not None:
            table_files = table_files.narrowed(
                lambda folder: month_of(folder) in months, adopted=None in months
            )
        return self._current_rows(table, table_files, only).drop(_VERSION_COLUMN)

    def noting(self, key: str, value: int | str) -> Self:
        """Return a copy with a `progress` entry set, which its `commit` publishes along with the tables."""
        return replace(self, progress={**self.progress, key: value})

    def commit(self, months: Months | None = None, **changes: TableRows) -> "Store":
        """Atomically publish `changes` as the next version. See `PendingVersion.write` for the arguments."""
        pending = PendingVersion(self)
        pending.write(months=months, **changes)
        return pending.publish()

    def merge_increments(self, tables: Collection[Table]) -> "Store":
        """Compact each table's writes since its last compaction into one, and publish a version with the same rows.

        Older folders are not rewritten, so the cost is proportional to the changes since the last compaction.
        """
        pending = PendingVersion(self)
        run_concurrently(
            self.spark, [partial(pending.merge, table) for table in tables]
        )
        return pending.publish()

    def obsolete_folders(self) -> list[str]:
        """List the Parquet folders used only by earlier versions or failed jobs, for retention cleanup."""
        referenced = {
            path
            for table_files in self.layout.values()
            for path in table_files.rows + table_files.superseding
        }
        table_folders = [
            path
            for attempt in self.folder.data_folders(self.version)
            for path in self.folder.within(attempt)
        ]
        leaf_folders = [
            leaf
            for path in table_folders
            for leaf in self.folder.within(path) or [path]
        ]
        return [
            self.folder.resolve(leaf) for leaf in leaf_folders if leaf not in referenced
        ]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.ddl}, {_VERSION_COLUMN} long")
        if table.partition:
            reader = reader.option("basePath", self.folder.resolve("data"))
        return reader.parquet(*map(self.folder.resolve, folders)).drop(
            "attempt", "table"
        )

    def _current_rows(
        self, table: Table, table_files: TableFiles, only: DataFrame | None = None
    ) -> DataFrame:
        version_zero = {_VERSION_COLUMN: F.lit(0).cast("long")}
        null_partition = (
            {table.partition: F.lit(None).cast("date")} if table.partition else {}
        )
        lookup_df = None if only is None else disable_broadcast_if_large(only)

        def read_live_rows(
            selected_files: TableFiles, *extra_join_keys: str
        ) -> DataFrame:
            scans = (
                [self._scan(table, selected_files.rows)] if selected_files.rows else []
            )
            scans += (
                [
                    table.scan(self.spark, selected_files.adopted).withColumns(
                        version_zero | null_partition
                    )
                ]
                if selected_files.adopted
                else []
            )
            df = reduce(DataFrame.unionByName, scans)
            if lookup_df is not None:
                df = df.join(lookup_df, lookup_df.columns, "left_semi")
            if not selected_files.superseding:
                return df
            tombstones_df = disable_broadcast_if_large(
                self._scan(table, selected_files.superseding)
            ).alias("later")
            key_condition = " and ".join(
                f"stored.{name} = later.{name}"
                for name in (*table.key, *extra_join_keys)
            )
            is_superseded = F.expr(
                f"{key_condition} and stored.{_VERSION_COLUMN} < later.{_VERSION_COLUMN}"
            )
            return df.alias("stored").join(tombstones_df, is_superseded, "left_anti")

        undated_files = table_files.narrowed(
            lambda folder: month_of(folder) is None, adopted=True
        )
        dated_files = table_files.narrowed(
            lambda folder: month_of(folder) is not None, adopted=False
        )
        dfs = (
            [read_live_rows(undated_files)]
            if undated_files.adopted or undated_files.rows
            else []
        )
        # Joining on the partition column lets Spark push a reader's month filter down to the tombstone scan.
        dfs += (
            [read_live_rows(dated_files, table.partition)] if dated_files.rows else []
        )
        live_df = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else table.empty(self.spark).withColumns(version_zero)
        )
        return live_df.selectExpr(
            *(f"`{name}`" for name in table.schema.names), _VERSION_COLUMN
        )


class PendingVersion:
    """Staged, unpublished writes for the next version of a store. Supports writes from multiple threads."""

    def __init__(self, store: Store):
        self.store = store
        self._version = store.version + 1
        self._folder = store.folder.new_data_folder(self._version)
        self._layout = dict(store.layout)
        self._layout_lock = Lock()

    def write(
        self,
        *,
        upsert: TableRows | None = None,
        append: TableRows | None = None,
        delete: TableRows | None = None,
        rewrite: TableRows | None = None,
        months: Months | None = None,
    ) -> None:
        """Stage changes to multiple tables concurrently.

        `upsert` inserts or replaces rows by key, `append` adds rows, `delete` removes rows by key, and `rewrite`
        overwrites the whole table or only the partitions in `months`.
        Upserts and deletes also remove the key's existing child rows, so new child rows only need to be appended.
        """
        rewrite_months = partial(self._rewrite, months=months)
        operations = {
            self._upsert: upsert,
            self._append: append,
            self._delete: delete,
            rewrite_months: rewrite,
        }
        tasks = [
            partial(op, *change)
            for op, changes in operations.items()
            for change in (changes or {}).items()
        ]
        run_concurrently(self.store.spark, tasks)

    def merge(self, table: Table) -> None:
        """Compact the table's unmerged folders. Rows and tombstones keep their versions, so results are unchanged."""
        table_files = self.store.files_of(table)
        delta_files = table_files.narrowed(
            lambda folder: version_of(folder) > table_files.settled, adopted=False
        )
        base_files = table_files.narrowed(
            lambda folder: version_of(folder) <= table_files.settled, adopted=True
        )
        self._change(table, lambda _: replace(base_files, settled=self._version))
        compacted_df = _rebalance_for_write(
            table, self.store._current_rows(table, delta_files)
        )
        self._record(table, rows=self._save(table, "merged", compacted_df))
        if delta_files.superseding and (base_files.adopted or base_files.rows):
            tombstones_by_key = self.store._scan(
                table, delta_files.superseding
            ).groupBy(*table.located_key)
            latest_df = _rebalance_for_write(
                table,
                tombstones_by_key.agg(F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)),
            )
            self._record(table, superseding=self._save(table, "superseded", latest_df))

    def publish(self) -> Store:
        """Atomically publish all staged writes and return the new snapshot."""
        table_entries = {
            name: asdict(table_files)
            for name, table_files in sorted(self._layout.items())
        }
        self.store.folder.publish(
            self._version, {"tables": table_entries, "progress": self.store.progress}
        )
        return replace(self.store, version=self._version, layout=self._layout)

    def _upsert(self, table: Table, rows: DataFrame) -> None:
        if table.located_key == table.key:
            self._supersede(table, self._append(table, rows))
        else:
            run_concurrently(
                self.store.spark,
                [
                    partial(self._append, table, rows),
                    partial(self._delete, table, rows),
                ],
            )

    def _append(self, table: Table, rows: DataFrame) -> list[str]:
        rows = table.conform(rows)
        folders = self._save(
            table,
            "added",
            _rebalance_for_write(table, rows) if table.partition else rows,
        )
        self._record(table, rows=folders)
        return folders

    def _delete(self, table: Table, rows: DataFrame) -> None:
        if table.name not in self.store.layout:
            return
        keys_df = rows.select(*table.key)
        table_files = self.store.files_of(table)
        if table.located_key != table.key:
            # Keys missing from the store's folders may be in the adopted table, so tombstone them in the null partition.
            stored_keys_df = self.store._current_rows(
                table, replace(table_files, adopted=None), only=keys_df
            ).select(*table.located_key)
            tombstones_df = (
                keys_df.distinct().join(
                    disable_broadcast_if_large(stored_keys_df), list(table.key), "left"
                )
                if table_files.adopted
                else stored_keys_df
            )
            keys_df = _rebalance_for_write(table, tombstones_df.distinct())
        self._supersede(table, self._save(table, "superseded", keys_df))

    def _rewrite(self, table: Table, rows: DataFrame, months: Months | None) -> None:
        def drop_overwritten_folders(table_files: TableFiles) -> TableFiles:
            if months is None:
                return TableFiles(settled=self._version)
            retained_files = table_files.narrowed(
                lambda folder: month_of(folder) not in months,
                adopted=None not in months,
            )
            return replace(retained_files, settled=self._version)

        self._change(table, drop_overwritten_folders)
        self._record(table, rows=self._save(table, "rewritten", table.conform(rows)))

    def _save(self, table: Table, suffix: str, rows: DataFrame) -> list[str]:
        """Write `rows` and return the output folders. If the version column is missing, set it to this version."""
        path = f"{self._folder}/table={table.name}-{suffix}"
        if _VERSION_COLUMN not in rows.columns:
            rows = rows.selectExpr("*", f"{self._version}L as {_VERSION_COLUMN}")
        rows.write.parquet(self.store.folder.resolve(path), partitionBy=table.partition)
        return self.store.folder.within(path) if table.partition else [path]

    def _supersede(self, table: Table, folders: Sequence[str]) -> None:
        for affected_table in (table, *table.children):
            if affected_table.name in self.store.layout:
                self._record(affected_table, superseding=folders)

    def _record(
        self, table: Table, rows: Sequence[str] = (), superseding: Sequence[str] = ()
    ) -> None:
        def add_folders(table_files: TableFiles) -> TableFiles:
            return replace(
                table_files,
                rows=[*table_files.rows, *rows],
                superseding=[*table_files.superseding, *superseding],
            )

        self._change(table, add_folders)

    def _change(
        self, table: Table, update_fn: Callable[[TableFiles], TableFiles]
    ) -> None:
        with self._layout_lock:
            self._layout[table.name] = update_fn(
                self._layout.get(table.name, TableFiles())
            )


def _rebalance_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Add a rebalance hint, which, unlike a repartition, splits a skewed month across multiple tasks."""
    return (
        rows.hint("rebalance", table.partition)
        if table.partition
        else rows.hint("rebalance")
    )
