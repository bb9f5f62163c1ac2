"""A store of month-partitioned Parquet tables with atomic updates.

Spark's built-in overwrite deletes before it writes, so a job that fails in between loses data. Here an
update only writes new directories, then commits a small manifest listing the active ones:

    <store>/<table>/write=<id>/part=<month>[~<subpartition>]/*.parquet
    <store>/_versions/<number>.json

Files are never modified or deleted, so a DataFrame read before an update keeps its snapshot. Jobs can
run concurrently if they write different tables; if two write the same table, the later commit fails.
Wherever partition names are accepted, a month name matches all of its subpartitions.
"""

import json
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pickrank.functions.months import is_valid_month
from pickrank.plans.joins import lookup_join
from pickrank.sources import catalog
from pickrank.sources.files import Folder
from pickrank.sources.inputs import empty_frame
from pickrank.sources.tables import PICKS, UNDATED, Table

# A partition is compacted once it exceeds this many appends, to limit the number of small files.
MAX_APPENDS = 64

_COMMIT_LOCK = threading.Lock()


class ConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed, so it is safe to retry."""


def partition_name(table: Table) -> Column:
    """Return an expression for each row's partition name in `table`."""
    return F.concat_ws("~", _month_partition(table), F.expr(table.piece))


def collect_partition_names(df: DataFrame, table: Table = PICKS) -> set[str]:
    """Collect the partitions of `table` that `df` maps to: at most a few per valid month and for `UNDATED`."""
    return {row[0] for row in df.select(partition_name(table)).distinct().collect()}


def month_part(partition: str) -> str:
    """Return the partition name without its subpartition suffix."""
    return partition.partition("~")[0]


def _month_partition(table: Table) -> Column:
    month = F.col("ref_month")
    return (
        F.when(is_valid_month(month), month).otherwise(UNDATED)
        if table.by_month
        else F.lit(UNDATED)
    )


def _matches_partitions(partition: str, names: Collection[str]) -> bool:
    return partition in names or month_part(partition) in names


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


class Store:
    """The versioned tables under `path`. A store or table that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._newest = 0

    def latest(self) -> "Version":
        """Return the latest committed version. Lists the manifests only if the last known one is missing."""
        number = self._newest
        if not self._versions.has(_version_filename(number)):
            number = max(
                (int(name.removesuffix(".json")) for name in self._version_names()),
                default=0,
            )
        while self._versions.has(_version_filename(number + 1)):
            number += 1
        self._newest = number
        return Version(
            self,
            number,
            (
                json.loads(self._versions.read_text(_version_filename(number)))
                if number
                else {}
            ),
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table's committed rows, optionally limited to the given partitions."""
        return self.latest().read(table, partitions)

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage changes to any tables and commit them atomically if the block exits without an error."""
        base_version = self.latest()
        update = Update(self, base_version.number, deepcopy(base_version.tables))
        yield update
        if changed_tables := {
            name: entry
            for name, entry in update.tables.items()
            if entry != base_version.tables.get(name)
        }:
            self._publish(base_version, changed_tables)

    def _version_names(self) -> list[str]:
        return [name for name in self._versions.names() if name.endswith(".json")]

    def _publish(
        self, base_version: "Version", changed_tables: dict[str, dict]
    ) -> None:
        with _COMMIT_LOCK:
            latest = self.latest()
            if conflicts := [
                name
                for name in changed_tables
                if latest.tables.get(name) != base_version.tables.get(name)
            ]:
                raise ConflictError(
                    f"Another job has changed {', '.join(conflicts)} in {self.path}"
                )
            self._versions.add_text(
                _version_filename(latest.number + 1),
                json.dumps(latest.tables | changed_tables),
            )
            if any(table.name in changed_tables for table in catalog.FILE_VIEWS):
                for database in catalog.list_attached_databases(self):
                    catalog.point_catalog_at_version(database, self.latest())

    def unused_paths(self) -> list[str]:
        """List paths orphaned by old versions and interrupted jobs. They are safe to delete while no job is running."""
        latest = self.latest()
        unused = [
            f"{self._versions.path}/{name}" for name in self._version_names()[:-1]
        ]
        for name in latest.tables:
            active_paths = set(latest.folders(name))
            for write_dir in Folder(self.spark, f"{self.path}/{name}").names():
                folder = Folder(self.spark, f"{self.path}/{name}/{write_dir}")
                partition_paths = [
                    f"{folder.path}/{part}"
                    for part in folder.names()
                    if part.startswith("part=")
                ]
                if write_dir.startswith("write="):
                    unused += (
                        [folder.path]
                        if active_paths.isdisjoint(partition_paths)
                        else sorted(set(partition_paths) - active_paths)
                    )
        return unused


class Version:
    """A snapshot of a store. In each table's manifest entry, `writes` maps partitions to their write IDs."""

    def __init__(self, store: Store, number: int, tables: dict[str, dict]):
        self.store = store
        self.number = number
        self.tables = tables

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this version."""
        return table.name in self.tables

    def adopted(self, table: Table) -> dict | None:
        """Return the `path` of the table's adopted external files and the months since `replaced`, or None."""
        return self.tables.get(table.name, {}).get("adopted")

    def written_partitions(self, table: Table) -> set[str]:
        """Return the partitions containing rows written to the table, excluding adopted files."""
        return set(self._writes(table.name))

    def folders(
        self, table_name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the Parquet directories containing rows written to the table."""
        return [
            f"{self.store.path}/{table_name}/write={write_id}/part={partition}"
            for partition, write_ids in self._writes(table_name).items()
            if partitions is None or _matches_partitions(partition, partitions)
            for write_id in write_ids
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table at this version, optionally limited to the given partitions."""
        spark = self.store.spark
        folders = self.folders(table.name, partitions)
        dfs = []
        undated_folders = [
            folder
            for folder in folders
            if month_part(folder.rpartition("=")[2]) == UNDATED
        ]
        if dated_folders := sorted(set(folders) - set(undated_folders)):
            reader = spark.read.schema(f"{table.schema}, write STRING, part STRING")
            df = reader.option("basePath", f"{self.store.path}/{table.name}").parquet(
                *dated_folders
            )
            # Derive the month from the directory name so that any filter on it can prune partitions.
            dfs.append(
                df.withColumn("ref_month", F.substring("part", 1, 7)).drop(
                    "write", "part"
                )
            )
        if undated_folders:
            dfs.append(spark.read.schema(table.schema).parquet(*undated_folders))
        if adopted := self.adopted(table):
            df = spark.read.schema(table.schema).parquet(adopted["path"])
            partition = _month_partition(table)
            if partitions is not None:
                df = df.filter(
                    (partition if UNDATED in partitions else F.col("ref_month")).isin(
                        *partitions
                    )
                )
            dfs.append(df.filter(~partition.isin(adopted["replaced"])))
        if not dfs:
            return empty_frame(spark, table.schema)
        columns = StructType.fromDDL(table.schema).names
        return reduce(DataFrame.union, [source_df.select(columns) for source_df in dfs])

    def _writes(self, table_name: str) -> dict[str, list[str]]:
        return self.tables.get(table_name, {}).get("writes", {})


class Update(Version):
    """An open transaction that stages the store's next version. Reads see its own uncommitted writes."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._entry(table)

    def notes(self, table: Table) -> dict:
        """Return the mutable metadata committed with the table, which jobs use to recover state after a restart."""
        return self._entry(table).setdefault("notes", {})

    def adopt(self, table: Table, path: str) -> None:
        """Initialize a table from external Parquet files, which are never copied or modified."""
        entry = self._entry(table)
        if entry["writes"] or "adopted" in entry:
            raise ValueError(f"The store already has rows of {table.name}")
        entry["adopted"] = {
            "path": Folder(self.store.spark, path).absolute_path(),
            "replaced": [],
        }

    def append(self, table: Table, df: DataFrame) -> set[str]:
        """Append `df` to the table and return the partitions that received rows."""
        new_writes = self._write(table, df)
        self._attach(table, new_writes)
        if to_compact := {
            name
            for name in new_writes
            if len(self._writes(table.name)[name]) > MAX_APPENDS
        }:
            self.replace_partitions(table, self.read(table, to_compact), to_compact)
        return set(new_writes)

    def overwrite(
        self, table: Table, df: DataFrame, unless_empty: bool = False
    ) -> None:
        """Overwrite the table with `df`. With `unless_empty`, an empty `df` leaves the table unchanged."""
        new_writes = self._write(table, df)
        if new_writes or not unless_empty:
            self.tables.pop(table.name, None)
            self._attach(table, new_writes)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with `df`."""
        if partitions:
            self._attach(table, self._write(table, df), replacing=partitions)

    def replace_months(self, table: Table, df: DataFrame) -> None:
        """Overwrite each month present in `df`, valid or not, leaving other months unchanged."""
        existing_undated = self.read(table, {UNDATED})
        new_writes = self._write(table, df)
        self._attach(table, new_writes, replacing=new_writes)
        if UNDATED in new_writes:
            replaced_months = self.read(table, {UNDATED}).select("ref_month").distinct()
            self.append(
                table,
                lookup_join(
                    existing_undated, replaced_months, ["ref_month"], "left_anti"
                ),
            )

    def merge(
        self,
        table: Table,
        df: DataFrame,
        key_columns: Sequence[str],
        keep: Column | None = None,
    ) -> set[str]:
        """Upsert `df` on `key_columns`, rewriting only the affected partitions.

        The key must determine the partition. Rows for which `keep` is false act as deletes. `df` is read
        several times, so materialize it first. Returns the rewritten partitions.
        """
        partitions = collect_partition_names(df, table)
        unmatched = lookup_join(
            self.read(table, partitions),
            df.select(*key_columns).distinct(),
            key_columns,
            "left_anti",
        )
        upserts = (df if keep is None else df.filter(keep)).select(unmatched.columns)
        self.replace_partitions(table, unmatched.union(upserts), partitions)
        return partitions

    def _entry(self, table: Table) -> dict:
        return self.tables.setdefault(
            table.name, {"schema": table.schema, "writes": {}}
        )

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new directory and return a mapping of each written partition to the write ID."""
        write_id = uuid.uuid4().hex
        folder = Folder(
            self.store.spark, f"{self.store.path}/{table.name}/write={write_id}"
        )
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        df = df.select(*columns, partition_name(table).alias("part"))
        if table.by_month or table.piece != Table.piece:
            # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
            df = df.hint("rebalance", "part")
        df.write.partitionBy("part").parquet(folder.path)
        return {
            name.removeprefix("part="): write_id
            for name in folder.names()
            if name.startswith("part=")
        }

    def _attach(
        self, table: Table, new_writes: dict[str, str], replacing: Collection[str] = ()
    ) -> None:
        entry = self._entry(table)
        entry["writes"] = {
            name: write_ids
            for name, write_ids in entry["writes"].items()
            if not _matches_partitions(name, replacing)
        }
        if adopted := entry.get("adopted"):
            adopted["replaced"] = sorted({*adopted["replaced"], *replacing})
        for partition, write_id in new_writes.items():
            entry["writes"].setdefault(partition, []).append(write_id)
