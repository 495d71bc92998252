"""Versioned Parquet tables with atomic multi-table commits.

Each commit writes only its new rows to a new version, and records a manifest of the folders that
make up every table.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from msgledger.operators import partitioning
from msgledger.session import run_in_parallel, listing_in_bulk, create_local_dataframe
from msgledger.sources.versions import Version, VersionedFolder

# Values of a table's partition column, as strings. None selects the whole table.
Partitions = Collection[str | None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An empty Parquet file is smaller than this.
_NON_EMPTY_THRESHOLD_BYTES = 4096


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``merge`` reduces rows to one per ``key``, and may use their commit ``version``. It is applied
    to each change on write, and to partitions with multiple changes on read (merge-on-read). A
    partition's first folder is its base, and the others are deltas. Once a partition reaches
    ``max_folders``, its small deltas are compacted together. Files are sorted by ``order``, so
    that Parquet can skip pages when filtering on those columns.
    """

    name: str
    schema: str
    partition: str | None = None
    order: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int = 64

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def append(self, df: DataFrame) -> "Change":
        return Change(self, df, replaced=())

    def replace(self, df: DataFrame, partitions: Partitions = None) -> "Change":
        """Return a change that overwrites the given partitions, or the whole table, with ``df``."""
        return Change(self, df, replaced=partitions)


@dataclass(frozen=True, eq=False)
class Change:
    """Rows to write to a table, and the partitions they overwrite."""

    table: Table
    rows: DataFrame
    replaced: Partitions


class Store:
    """A snapshot of the tables under ``path``, as of opening or this instance's last commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, path)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Store":
        """Open a store and fail if it is missing, so that a mistyped path is not read as empty."""
        store = cls(spark, path)
        if not store.version:
            raise FileNotFoundError(f"nothing is stored in {path}")
        return store

    @property
    def version(self) -> int:
        return self._versions.current.number if self._versions.current else 0

    @property
    def notes(self) -> dict:
        return self._versions.current.notes if self._versions.current else {}

    def folders(self, table: Table, partitions: Partitions = None) -> list[str]:
        """Return the folders of the table or the given partitions, relative to the store root."""
        names = self.notes.get("tables", {}).get(table.name, [])
        return [name for name in names if _is_in_partitions(name, partitions)]

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        no_merge_folders, bases, deltas = [], [], []
        for base, *partition_deltas in _group_by_partition(
            self.folders(table, partitions)
        ):
            if table.merge and partition_deltas:
                bases.append(base)
                deltas += partition_deltas
            else:
                no_merge_folders += [base, *partition_deltas]
        dfs = [self._scan(table, no_merge_folders)] if no_merge_folders else []
        if bases:
            dfs += _merge_increments(
                table, self._scan(table, bases), self._scan(table, deltas)
            )
        if not dfs:
            return create_local_dataframe(self.spark, [], table.schema)
        return reduce(DataFrame.union, (df.select(*table.columns) for df in dfs))

    def commit(self, *changes: Change, **notes) -> None:
        """Atomically apply changes to distinct tables and record ``notes`` as commit metadata."""
        self._publish({c: self.folders(c.table, c.replaced) for c in changes}, notes)
        for table in (change.table for change in changes):
            partitions = _group_by_partition(self.folders(table))
            to_compact = (
                names[1:] for names in partitions if len(names) >= table.max_folders
            )
            self._rewrite(
                table,
                [name for names in to_compact for name in self._small_tail(names)],
            )

    def compact(self, table: Table) -> None:
        """Merge every partition's deltas into its base."""
        partitions = _group_by_partition(self.folders(table))
        self._rewrite(
            table, [name for names in partitions if len(names) > 1 for name in names]
        )

    def _small_tail(self, deltas: list[str]) -> list[str]:
        """Select the newest deltas to compact, stopping at one larger than their combined size.

        Each rewrite roughly doubles the size of a row's folder, which limits write amplification.
        """
        selected, selected_bytes = [], 0
        for name in reversed(deltas):
            size = (self._versions.root / name).size()
            if len(selected) > 1 and size > selected_bytes:
                break
            selected.append(name)
            selected_bytes += size
        return selected

    def _rewrite(self, table: Table, folders: list[str]) -> None:
        if folders:
            self._publish(
                {table.append(self._scan(table, folders)): folders}, {}, rewrites=True
            )

    def _publish(
        self, superseded: dict[Change, list[str]], notes: dict, rewrites=False
    ) -> None:
        """Write each change and replace the folders it supersedes in the manifest."""
        manifest = dict(self.notes.get("tables", {}))
        with self._versions.publish() as version:
            writes = (
                partial(_write_change, change, version, rewrites)
                for change in superseded
            )
            for change, added in zip(superseded, run_in_parallel(self.spark, *writes)):
                removed = set(superseded[change])
                retained = [
                    name for name in self.folders(change.table) if name not in removed
                ]
                manifest[change.table.name] = retained + added
            version.notes.update(self.notes, **notes, tables=manifest)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        root = self._versions.root
        reader = self.spark.read.schema(f"{table.schema}, version bigint")
        paths = ((root / name).path for name in folders)
        with listing_in_bulk(self.spark):
            return reader.option("basePath", root.path).parquet(*paths)


def _merge_increments(
    table: Table, bases: DataFrame, deltas: DataFrame
) -> list[DataFrame]:
    """Merge deltas into bases. If the deltas are small, only the affected keys are shuffled."""
    threshold = min(
        partitioning.MAX_BROADCAST_BYTES, partitioning.estimated_bytes(bases) // 8
    )
    if not table.key or partitioning.estimated_bytes(deltas) > threshold:
        return [table.merge(bases.unionByName(deltas))]
    keys = broadcast(deltas.select(*table.key))
    matched_df, unmatched_df = (
        partitioning.lookup_join(bases, keys, table.key, how)
        for how in ("left_semi", "left_anti")
    )
    return [unmatched_df, table.merge(matched_df.unionByName(deltas))]


def _write_change(change: Change, version: Version, rewrites: bool) -> list[str]:
    """Write a change and return its folders, or an empty list if it has no rows."""
    table = change.table
    relative_path = f"version={version.number}/table={table.name}"
    folder = version.folder / f"table={table.name}"
    version_col = col("version") if rewrites else lit(version.number).alias("version")
    df = change.rows.select(*table.columns, version_col)
    if table.merge:
        df = table.merge(df)
    df = df.to(StructType.fromDDL(table.schema))
    if table.partition is None:
        df.write.parquet(folder.path)
        reader = df.sparkSession.read.schema(table.schema)
        is_empty = (
            folder.size() < _NON_EMPTY_THRESHOLD_BYTES
            and reader.parquet(folder.path).isEmpty()
        )
        return [] if is_empty else [relative_path]
    # Rebalancing writes one file per small partition and splits large ones across tasks.
    df = df.hint("rebalance", table.partition)
    df = df.sortWithinPartitions(table.partition, *table.order)
    df.write.partitionBy(table.partition).parquet(folder.path)
    return [f"{relative_path}/{name}" for name in folder.names(table.partition)]


def _group_by_partition(folders: list[str]) -> list[list[str]]:
    """Group folders by partition value, preserving oldest-first order."""
    groups = defaultdict(list)
    for folder in folders:
        groups[_parse_partition_value(folder)].append(folder)
    return list(groups.values())


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _is_in_partitions(folder: str, partitions: Partitions) -> bool:
    return partitions is None or _parse_partition_value(folder) in partitions
