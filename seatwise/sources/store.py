"""Publish multiple Parquet tables atomically.

Plain Parquet has no transactions and no ``MERGE``, so every write goes to a new folder and a JSON
manifest lists the folders and files that make up each table. Renaming the next manifest into place
commits the release: a job that fails before the commit leaves the previous release intact and can
safely be rerun. Nothing is ever overwritten or deleted.

Upserts are copy-on-write and rewrite only the files whose key range contains an incoming key, so
every read is a plain scan.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import fits_broadcast, partitions_for
from seatwise.functions.columns import count_below
from seatwise.session import run_concurrently
from seatwise.sources.files import Files
from seatwise.sources.schemas import to_ddl
from seatwise.sources.tables import empty_table

# A table's latest folders are *loose* (unindexed): always scanned, and compacted by the next
# upsert. Once their total size exceeds this limit, their files are indexed by key range instead.
# Appends compact loose folders only when their count reaches MAX_LOOSE_FOLDERS.
MAX_LOOSE_BYTES = 32 << 20
MAX_LOOSE_FOLDERS = 24

Result = TypeVar("Result")


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published after this one opened its release. Safe to retry."""


def retry_on_publish_conflict(
    job: Callable[[], Result], max_attempts: int = 3
) -> Result:
    """Run an idempotent job, retrying if another job publishes first."""
    for _ in range(max_attempts - 1):
        with suppress(ConcurrentPublishError):
            return job()
    return job()


@dataclass(frozen=True)
class Table:
    """A published table's name, primary key and physical layout."""

    name: str
    # File pruning uses the min/max range of the first key column, which is never null.
    key: tuple[str, ...] = ()
    # Only for tables that are always fully replaced.
    partition_by: tuple[str, ...] = ()
    # Sorted files have narrow min/max statistics, which let scans skip most of them.
    sort_by: tuple[str, ...] = ()

    def replace(self, rows: DataFrame) -> "Write":
        """Replace the table's contents with ``rows``."""
        return Write(self, "replace", rows)

    def append(self, rows: DataFrame) -> "Write":
        """Append rows that are known to be new."""
        return Write(self, "append", rows)

    def upsert(self, rows: DataFrame) -> "Write":
        """Insert or replace rows by key. ``rows`` must be materialised and have unique keys."""
        return Write(self, "upsert", rows)

    def withdraw(self, keys: DataFrame) -> "Write":
        """Delete the rows whose key appears in ``keys``, which must be materialised."""
        return Write(self, "withdraw", keys)


class Write(NamedTuple):
    """A pending write operation on one table."""

    table: Table
    mode: Literal["replace", "append", "upsert", "withdraw"]
    rows: DataFrame


def _file_name() -> Column:
    """Return a row's source file as the relative path used in manifests."""
    return F.substring_index("_metadata.file_path", "/", -3)


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, how: str, is_large: bool
) -> DataFrame:
    """Semi or anti join on ``keys``, broadcasting them if small to avoid a large table shuffle."""
    if is_large and fits_broadcast(keys):
        keys = F.broadcast(keys)
    elif is_large:
        df = df.repartition(max(map(partitions_for, (df, keys))), *keys.columns)
    return df.join(keys, keys.columns, how).select(*df.columns)


class Release:
    """The latest published snapshot of the tables under ``root``, plus this object's writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._files = Files(spark)
        self.number = self._last_published()
        self._tables: dict[str, dict] = {}
        if self.number:
            self._tables = json.loads(
                self._files.read_text(self._manifest(self.number))
            )

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_releases/{number:012d}.json"

    def _last_published(self) -> int:
        """Find the latest release number by exponential search, as numbering has no gaps."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._manifest(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The names of the tables in this release."""
        return list(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders and files."""
        return [f"{self.root}/{part}" for part in self._tables[name]["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read a table from this release."""
        if name not in self:
            raise LookupError(f"no table {name!r} has been published under {self.root}")
        entry = self._tables[name]
        return self._scan(name, entry["parts"]).select(*entry["columns"])

    def _scan(self, name: str, parts: Collection[str]) -> DataFrame:
        columns = self._tables[name]["columns"]
        if not parts:
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *[f"{self.root}/{p}" for p in parts]
        )

    def _range_key(self, table: Table) -> tuple[Column, str]:
        """Cast the first key column to a JSON-safe type that sorts the same in Python and Spark."""
        dtype = (
            "bigint"
            if "int" in self._tables[table.name]["columns"][table.key[0]]
            else "string"
        )
        return F.col(table.key[0]).cast(dtype), dtype

    def _parts(self, table: Table) -> tuple[list[str], dict[str, list]]:
        """Return a table's loose folders and the key range of each indexed file.

        Loose folders are indexed first if their total size exceeds ``MAX_LOOSE_BYTES``.
        """
        entry = self._tables[table.name]
        key_ranges = {part: bounds for part, bounds in entry["parts"].items() if bounds}
        loose_dirs = [part for part in entry["parts"] if part not in key_ranges]
        if (
            sum(self._files.size(f"{self.root}/{part}") for part in loose_dirs)
            <= MAX_LOOSE_BYTES
        ):
            return loose_dirs, key_ranges
        key = self._range_key(table)[0]
        file = _file_name()
        stats_df = (
            self._scan(table.name, loose_dirs)
            .groupBy(file)
            .agg(F.array(F.min(key), F.max(key)))
        )
        entry["parts"] = key_ranges | dict(stats_df.collect())
        return [], entry["parts"]

    def _parts_with(self, table: Table, rows: DataFrame) -> tuple[list[str], list[str]]:
        """Return the loose folders and the files whose key range contains a key from ``rows``."""
        loose_dirs, key_ranges = self._parts(table)
        if not key_ranges:
            return loose_dirs, []
        (key, dtype), bounds = self._range_key(table), sorted(
            set().union(*key_ranges.values())
        )
        bounds_col = F.from_json(F.lit(json.dumps(bounds)), f"array<{dtype}>")
        # Bucket the keys by range boundary; each bucket's maximum represents all of its keys.
        buckets_df = rows.groupBy(count_below(bounds_col, key, len(bounds))).agg(
            F.max(key)
        )
        keys = sorted(max_key for _, max_key in buckets_df.collect())
        return loose_dirs, [
            file
            for file, (low, high) in key_ranges.items()
            if bisect_left(keys, low) < bisect_right(keys, high)
        ]

    def _sift(
        self, table: Table, rows: DataFrame, how: str
    ) -> tuple[DataFrame, list, list]:
        """Semi or anti join the pruned table by key; also return the folders and files scanned."""
        loose_dirs, files = self._parts_with(table, rows)
        existing_df = self._scan(table.name, loose_dirs + files)
        keys = rows.select(*table.key)
        return (
            _filter_by_keys(existing_df, keys, how, is_large=bool(files)),
            loose_dirs,
            files,
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys``, which must be materialised."""
        return self._sift(table, keys, "left_semi")[0]

    def create_views(self) -> None:
        """Register each table in this release as a temporary view with the same name."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(name)

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table, for idempotent appends on replay."""
        if table.name not in self:
            return rows
        loose_dirs, files = self._parts_with(table, rows)
        existing_df = self._scan(table.name, loose_dirs + files)
        return rows.join(existing_df, list(table.key), "left_anti").select(
            *rows.columns
        )

    def write(self, *writes: Write) -> "Release":
        """Write to distinct tables concurrently. Readers see no changes until :meth:`publish`."""
        entries = run_concurrently(
            self.spark, *[partial(self._write_folder, w) for w in writes]
        )
        self._tables |= {
            write.table.name: entry for write, entry in zip(writes, entries)
        }
        return self

    def _write_folder(self, write: Write) -> dict:
        table, mode, rows = write
        retained = {}
        if mode != "replace" and table.name in self:
            handlers = {
                "append": self._appended,
                "upsert": self._upserted,
                "withdraw": self._without,
            }
            rows, superseded = handlers[mode](table, rows)
            if mode == "withdraw" and not superseded:
                return self._tables[table.name]
            parts = self._tables[table.name]["parts"]
            retained = {
                part: bounds for part, bounds in parts.items() if part not in superseded
            }

        folder = f"{table.name}/{uuid4().hex}"
        if mode != "withdraw" and (sort_cols := [*table.partition_by, *table.sort_by]):
            rows = rows.sortWithinPartitions(*sort_cols)
        rows.write.partitionBy(*table.partition_by).parquet(f"{self.root}/{folder}")
        return {"columns": dict(rows.dtypes), "parts": retained | {folder: None}}

    def _upserted(self, table: Table, rows: DataFrame) -> tuple[DataFrame, set[str]]:
        unmatched_df, loose_dirs, files = self._sift(table, rows, "left_anti")
        merged_df = unmatched_df.unionByName(rows)
        return merged_df.repartitionByRange(*table.key) if files else merged_df, {
            *loose_dirs,
            *files,
        }

    def _without(self, table: Table, rows: DataFrame) -> tuple[DataFrame, set[str]]:
        """Plan a delete that rewrites only parts with a matching key, without range partitioning."""
        loose_dirs, files = self._parts_with(table, rows)
        keys, affected = rows.select(*table.key), set()
        if parts := loose_dirs + files:
            scan_df = self._scan(table.name, parts).select(
                *table.key, _file_name().alias("_file")
            )
            matched_df = (
                _filter_by_keys(scan_df, keys, "left_semi", bool(files))
                .select("_file")
                .distinct()
            )
            paths = {
                path
                for (file,) in matched_df.collect()
                for path in (file, file.rsplit("/", 1)[0])
            }
            affected = paths.intersection(parts)
        return (
            _filter_by_keys(
                self._scan(table.name, affected), keys, "left_anti", bool(affected)
            ),
            affected,
        )

    def _appended(self, table: Table, rows: DataFrame) -> tuple[DataFrame, set[str]]:
        loose_dirs, _ = self._parts(table)
        dirs_to_compact = loose_dirs if len(loose_dirs) >= MAX_LOOSE_FOLDERS else []
        return self._scan(table.name, dirs_to_compact).unionByName(rows), set(
            dirs_to_compact
        )

    def ensure(self, table: Table, template_df: DataFrame) -> None:
        """Publish an empty table with the schema of ``template_df`` if the table does not exist."""
        if table.name not in self:
            self._tables[table.name] = {
                "columns": dict(template_df.dtypes),
                "parts": {},
            }
            self.publish()

    def new_folder(self, name: str) -> str:
        """Point a table at a new folder and return its path, for writing non-Parquet formats."""
        self._tables[name] = {"parts": {f"{name}/{uuid4().hex}": None}}
        return self.paths(name)[0]

    def forget_all(self) -> "Release":
        """Drop all tables from the pending manifest without deleting their files."""
        self._tables = {}
        return self

    def publish(self) -> "Release":
        """Commit all pending writes atomically."""
        if not self._files.create_once(
            self._manifest(self.number + 1), json.dumps(self._tables)
        ):
            raise ConcurrentPublishError(
                f"release {self.number + 1} of {self.root} already exists"
            )
        self.number += 1
        return self

    def unused_paths(self) -> list[str]:
        """List the paths this release does not reference, for use by a retention policy.

        These include the output of earlier releases, failed jobs and jobs that are still running.
        """
        referenced = {
            part for entry in self._tables.values() for part in entry["parts"]
        }
        parent_dirs = {
            part.rsplit("/", depth)[0] for part in referenced for depth in (1, 2)
        }

        def find_unused(folder: str) -> list[str]:
            names = self._files.names_in(f"{self.root}/{folder}")
            paths = {
                f"{folder}/{name}".lstrip("/")
                for name in names
                if not name.startswith("_")
            }
            return [
                path
                for part in sorted(paths - referenced)
                for path in (
                    find_unused(part)
                    if part in parent_dirs
                    else [f"{self.root}/{part}"]
                )
            ]

        return find_unused("")
