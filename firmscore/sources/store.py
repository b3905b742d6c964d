"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory is not atomic, and rewriting a whole table for every small load does
not scale. A `Store` therefore only writes new directories. A small versioned JSON manifest, written
last, lists the directories that make up each table. If a job fails before writing the manifest, the
previous version stays fully readable and a rerun starts from it. A store supports only one writer
at a time.

    <path>/versions/7.json
    <path>/<table>/<random name>/part-*.parquet

A job that commits many versions calls `prune` to delete the obsolete directories that it wrote.
Directories from earlier runs are never deleted; `folders_in_use` lists what cleanup must retain.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from firmscore.operators.frames import union_all
from firmscore.sources.buckets import (
    BUCKET,
    FOLDER,
    KeySet,
    write_partitioned,
    write_sorted,
)
from firmscore.sources.files import Location, UniqueFolder

logger = logging.getLogger(__name__)

# Boolean tombstone column: a row passed to `Store.merge` with this set deletes its key.
DELETED = "is_deleted"

# A table is compacted once it has more than this many delta directories.
MAX_ADDITIONS = 8

# Compaction merges the deltas into the base when they exceed this fraction of its size.
MAX_ADDED_SHARE = 0.25


@dataclass
class _TableLayout:
    """A table's base directory (`bulk`) and delta directories (`additions`), oldest first.

    Deltas hold upserts and deletes if the table has `keys`, and appended rows otherwise.
    If `found_by` is set, rows are bucketed by those columns, with `n_folders` base partitions.
    """

    schema: str
    keys: list[str]
    bulk: str
    additions: list[str] = field(default_factory=list)
    found_by: list[str] = field(default_factory=list)
    n_folders: int = 0


@dataclass(frozen=True)
class StagedSnapshot:
    """A point-in-time snapshot of a store's staged tables and properties."""

    layouts: dict[str, _TableLayout]
    properties: dict[str, Any]


class Store:
    """The latest version of the tables at `path`, plus the changes staged by this instance.

    Every write returns a DataFrame backed by the written files, avoiding recomputation downstream.
    The first write to a table may set `found_by`, the columns to bucket by for key lookups.
    `properties` holds small JSON metadata that is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._newest_version()
        self.properties: dict[str, Any] = {}
        self._layouts: dict[str, _TableLayout] = {}
        self._attachments: dict[str, str] = {}
        # Directories created by this instance, mapped to the last version that referenced them.
        self._made: dict[UniqueFolder, int] = {}
        if self.version:
            manifest = json.loads(self._version_file(self.version).read_text())
            self.properties = manifest["properties"]
            self._layouts = {
                name: _TableLayout(**layout)
                for name, layout in manifest["tables"].items()
            }
            self._attachments = manifest["attachments"]

    def __contains__(self, table: str) -> bool:
        return table in self._layouts

    def read(self, table: str, wanted: KeySet | None = None) -> DataFrame:
        """Read the table's current snapshot; later changes do not affect the returned DataFrame.

        If `wanted` is given, return only rows matching those keys and scan only their buckets.
        """
        if table not in self:
            raise FileNotFoundError(f"no table {table} has been stored at {self.path}")
        layout = self._layouts[table]
        if wanted and wanted.columns != layout.found_by:
            raise ValueError(
                f"table {table} is not laid out by {', '.join(wanted.columns)}"
            )
        base_df = self._scan(layout.schema, [layout.bulk], wanted, layout.n_folders)
        if not layout.additions:
            return base_df
        delta_df = self._added_rows(layout, wanted)
        if not layout.keys:
            return base_df.union(delta_df)
        changes_df = self._scan(layout.schema, layout.additions, wanted)
        unchanged_df = base_df.join(changes_df, layout.keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(delta_df.filter(f"NOT {DELETED}").drop(DELETED))

    def is_cheaper_to_rebuild(self, table: str, key_set: KeySet) -> bool:
        """Return whether a full rebuild is cheaper than an incremental update of `key_set`."""
        if key_set.is_small:
            return False
        layout = self._layouts[table]
        return (
            key_set.n_rows
            > MAX_ADDED_SHARE * self._scan(layout.schema, [layout.bulk]).count()
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        found_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> DataFrame:
        """Stage a full overwrite of the table. Pass `keys` if it will be a merge target.

        With `regroup`, rows are shuffled to colocate each bucket in one file. Otherwise they are
        only sorted by bucket within each file until the table is next compacted.
        """
        folder = self._new_folder(table)
        layout = _TableLayout(
            _get_schema_ddl(rows), list(keys), folder, found_by=list(found_by)
        )
        if found_by and regroup:
            layout.n_folders = write_partitioned(rows, self._absolute(folder), found_by)
        elif found_by:
            write_sorted(rows, self._absolute(folder), found_by)
        else:
            rows.write.parquet(self._absolute(folder))
        self._layouts[table] = layout
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, found_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage an append to a table without merge keys."""
        if table in self:
            return self._add(table, rows)
        return self.replace(table, rows, (), found_by, regroup=False)

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ) -> DataFrame:
        """Stage upserts and deletes. `keys` must be non-null and unique within `changes_df`."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, lit(False))
        if table in self:
            return self._add(table, changes_df)
        rows = changes_df.filter(~col(DELETED)).drop(DELETED)
        inserted_df = self.replace(table, rows, keys, found_by, regroup=False)
        return inserted_df.withColumn(DELETED, lit(False))

    def attach(self, name: str) -> str:
        """Stage a new directory for a non-table artifact and return its output path."""
        self._attachments[name] = self._new_folder(name)
        return self.attachment(name)

    def attachment(self, name: str) -> str:
        """Return the directory path of an attached artifact."""
        return self._absolute(self._attachments[name])

    def start_over(self) -> None:
        """Stage an empty version with no tables, properties or attachments."""
        self.properties, self._layouts, self._attachments = {}, {}, {}

    def draft(self) -> StagedSnapshot:
        """Snapshot the staged state for a later `restore`. Pruning may delete its files."""
        return deepcopy(StagedSnapshot(self._layouts, self.properties))

    def restore(self, snapshot: StagedSnapshot) -> None:
        """Stage the tables and properties in a snapshot of this store, leaving others unchanged."""
        self._layouts |= deepcopy(snapshot.layouts)
        self.properties |= deepcopy(snapshot.properties)

    def commit(self) -> None:
        """Atomically publish all staged changes as the next version."""
        for table, layout in list(self._layouts.items()):
            if len(layout.additions) > MAX_ADDITIONS:
                self._compact(table, layout)
        manifest = {
            "properties": self.properties,
            "tables": {name: asdict(layout) for name, layout in self._layouts.items()},
            "attachments": self._attachments,
        }
        self._version_file(self.version + 1).publish_text(
            json.dumps(manifest, indent=2)
        )
        self.version += 1
        active_paths = self.folders_in_use()
        self._made |= {
            folder: self.version for folder in self._made if folder.path in active_paths
        }
        logger.info("published version %d of %s", self.version, self.path)

    def prune(self, kept_versions: int) -> None:
        """Delete directories this instance created that none of the last `kept_versions` uses."""
        if kept_versions < 1:
            raise ValueError("the current version must be kept")
        for folder, last_used_version in list(self._made.items()):
            if last_used_version <= self.version - kept_versions:
                folder.remove()
                del self._made[folder]

    def folders_in_use(self) -> list[str]:
        """List this version's directories. Any others belong to older versions or aborted runs."""
        folders = list(self._attachments.values())
        for layout in self._layouts.values():
            folders += [layout.bulk, *layout.additions]
        return sorted(map(self._absolute, folders))

    def _add(self, table: str, rows: DataFrame) -> DataFrame:
        folder = self._new_folder(table)
        layout = self._layouts[table]
        if layout.found_by:
            write_sorted(rows, self._absolute(folder), layout.found_by)
        else:
            rows.write.parquet(self._absolute(folder))
        layout.additions.append(folder)
        return self._scan(_get_schema_ddl(rows), [folder])

    def _added_rows(
        self, layout: _TableLayout, wanted: KeySet | None = None
    ) -> DataFrame:
        """Union the table's deltas, keeping only the latest change per key if it has keys."""
        if not layout.keys:
            return self._scan(layout.schema, layout.additions, wanted)
        schema = f"{layout.schema}, {DELETED} BOOLEAN"
        delta_dfs = [
            self._scan(schema, [folder], wanted) for folder in layout.additions
        ]
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        changes_df = union_all(
            df.withColumn("_position", lit(position))
            for position, df in enumerate(delta_dfs)
        )
        latest_change = max_by(struct(*delta_dfs[0].columns), "_position")
        return (
            changes_df.groupBy(*layout.keys)
            .agg(latest_change.alias("_last"))
            .select("_last.*")
        )

    def _compact(self, table: str, layout: _TableLayout) -> None:
        if sum(map(self._size, layout.additions)) > MAX_ADDED_SHARE * self._size(
            layout.bulk
        ):
            self.replace(table, self.read(table), layout.keys, layout.found_by)
        else:
            delta_df = self._added_rows(layout)
            layout.additions = []
            self._add(table, delta_df)

    def _newest_version(self) -> int:
        """Binary search for the latest version; contiguous numbering avoids a directory listing."""
        low, high = 0, 1
        while self._version_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._version_file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, self._absolute(f"versions/{version}.json"))

    def _scan(
        self,
        schema: str,
        folders: Sequence[str],
        wanted: KeySet | None = None,
        n_partitions: int = 0,
    ) -> DataFrame:
        paths = map(self._absolute, folders)
        if wanted is None:
            return self.spark.read.schema(schema).parquet(*paths).drop(FOLDER)
        df = self.spark.read.schema(f"{schema}, {BUCKET} INT, {FOLDER} INT").parquet(
            *paths
        )
        return wanted.select_from(wanted.prune(df, n_partitions).drop(BUCKET, FOLDER))

    def _size(self, folder: str) -> int:
        return Location(self.spark, self._absolute(folder)).size()

    def _absolute(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def _new_folder(self, name: str) -> str:
        folder = UniqueFolder(self.spark, self._absolute(name), f"v{self.version + 1}")
        self._made[folder] = self.version + 1
        return folder.path.removeprefix(f"{self.path}/")


def publish(rows: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite one table in the store at `path`, commit, and return the written rows."""
    store = Store(rows.sparkSession, path)
    written_df = store.replace(table, rows)
    store.commit()
    return written_df


def _get_schema_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()
