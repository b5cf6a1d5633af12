"""Upserts and deletes on plain Parquet, for tables that feeds and streams update incrementally."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.operators.frames import union_by_name
from clubledger.operators.joins import hint_shuffle_if_large, null_safe_join
from clubledger.sources.paths import SharedPath
from clubledger.sources.schemas import column_names
from clubledger.sources.store import TableStore

# A partition is compacted after this many change sets to keep reads fast.
MAX_CHANGE_SETS = 24
# Number of recent versions kept readable for retries and in-flight readers.
RETAINED_VERSIONS = 12
MIN_KEY_BUCKETS = 16

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")

# Maps each partition to the versions that hold its data, oldest first.
VersionChains = dict[str, list[int]]


class VersionedTable:
    """A merge-on-read table in which each partition is a base snapshot followed by change sets.

    A version consists of a directory of added or deleted rows and a commit file, written last, that lists the
    versions making up each partition. Write cost is proportional to the changes, and earlier versions are never
    modified, so commits are atomic for readers. Rewriting the latest version replaces it. Together with
    ``read(before=version)``, this lets an interrupted job retry its last step idempotently across several tables.

    ``partition`` is an integer expression derived from ``keys``. A table without keys is append-only and is never
    compacted. Directories that no retained version references are deleted if this instance wrote them. Those from
    earlier runs are left in place and listed by :meth:`superseded`.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.keys = list(keys)
        self.columns = column_names(schema)
        self._is_partitioned = partition is not None
        self._partition = F.zeroifnull(partition) if self._is_partitioned else F.lit(0)
        self._written: set[str] = set()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has never been written."""
        return self._newest()[0] + 1

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partitions that the rows of ``df`` map to."""
        if not self._is_partitioned:
            return [0]
        return [
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        ]

    def read(
        self, before: int | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table or selected partitions as of the latest version, or the latest one below ``before``."""
        _, chains = self._newest(before)
        selected_partitions = (
            chains.keys()
            if partitions is None
            else chains.keys() & set(map(str, partitions))
        )
        return self._assemble(
            {partition: chains[partition] for partition in selected_partitions}
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the contents of the table with ``df``."""
        self._commit(self._as_changes(df), self._writable(version), {})

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the existing rows for every key in ``df`` or ``removed``, then insert ``df``.

        A key may have multiple rows.
        """
        version = self._writable(version)
        _, chains = self._newest(version)
        changes = self._as_changes(df)
        if removed is not None and chains:
            changes = union_by_name(
                [changes, removed.select(*self.keys, F.lit(True).alias("_removed"))]
            )
        to_compact = {
            part: chain
            for part, chain in chains.items()
            if self.keys and len(chain) > MAX_CHANGE_SETS
        }
        if to_compact:
            needs_compaction = self._partition.isin(*map(int, to_compact))
            incoming = changes.filter(needs_compaction).withColumn(
                "_version", F.lit(version)
            )
            changes = changes.filter(~needs_compaction).union(
                self._as_changes(self._apply(self._assemble(to_compact), incoming))
            )
        self._commit(
            changes,
            version,
            {part: chain for part, chain in chains.items() if part not in to_compact},
        )

    def superseded(self) -> list[str]:
        """List the directories and commit files that no retained version references, for a cleanup job."""
        table_dir = self.store.root / self.name
        versions = [name for name in table_dir.children() if name.isdigit()]
        paths = [path for version in versions for path in self._paths(int(version))]
        return [
            (self.store.root / path).uri
            for path in self._unneeded(paths, self._newest()[0])
        ]

    def _apply(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        if self.keys:
            table = null_safe_join(
                table,
                hint_shuffle_if_large(changes.select(*self.keys)),
                self.keys,
                "left_anti",
            )
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            changes = changes.withColumn("_age", version_rank).filter(
                (F.col("_age") == 1) & ~F.col("_removed")
            )
        return table.unionByName(changes.select(*self.columns))

    def _as_changes(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, F.lit(False).alias("_removed"))

    def _assemble(self, chains: VersionChains) -> DataFrame:
        schema = f"{self.schema}, _removed boolean, _version bigint"
        base_dirs = [
            self._folder(chain[0], partition) for partition, chain in chains.items()
        ]
        change_dirs = [
            self._folder(version, partition)
            for partition, chain in chains.items()
            for version in chain[1:]
        ]
        table = (
            self.store.read_all(base_dirs, schema)
            .filter(~F.col("_removed"))
            .select(*self.columns)
        )
        return (
            self._apply(table, self.store.read_all(change_dirs, schema))
            if change_dirs
            else table
        )

    def _commit(self, changes: DataFrame, version: int, chains: VersionChains) -> None:
        """Commit a version on top of ``chains``, then delete the expired paths that this instance wrote."""
        if self._note(version).exists():
            self._note(version).write_json(None)
        versioned_changes = changes.withColumn(
            "_version", F.lit(version).cast("bigint")
        )
        if self._is_partitioned:
            self.store.save(
                self._folder(version),
                versioned_changes.withColumn("_part", self._partition),
                "_part",
            )
        else:
            self.store.save(self._folder(version), versioned_changes)
        updated_chains = {
            partition: [*chains.get(partition, []), version]
            for partition in self._touched(version)
        }
        self._note(version).write_json(chains | updated_chains)

        self._written.update(self._paths(version))
        for path in self._unneeded(self._written, version):
            fs, hadoop_path = (self.store.root / path).hadoop()
            fs.delete(hadoop_path, True)
            self._written.remove(path)

    def _unneeded(self, paths: Iterable[str], latest_version: int) -> list[str]:
        """Return the paths that predate the oldest retained version and are not referenced by it."""
        oldest_retained, chains = self._newest(
            before=latest_version - RETAINED_VERSIONS + 2
        )
        refs = [
            (version, partition)
            for partition, chain in chains.items()
            for version in chain
        ]
        referenced_paths = {self._folder(*ref) for ref in refs} | {
            self._folder(version) for version, _ in refs
        }
        older_paths = (
            path
            for path in paths
            if oldest_retained >= 0 and path < self._folder(oldest_retained)
        )
        return sorted(
            path
            for path in older_paths
            if path.removesuffix(".json") not in referenced_paths
        )

    def _paths(self, version: int) -> set[str]:
        folder = self._folder(version)
        return {
            folder,
            f"{folder}.json",
            *(self._folder(version, partition) for partition in self._touched(version)),
        }

    def _touched(self, version: int) -> list[str]:
        if not self._is_partitioned:
            return ["0"]
        names = (self.store.root / self._folder(version)).children()
        return [
            name.removeprefix("_part=") for name in names if name.startswith("_part=")
        ]

    def _folder(self, version: int, partition: str | None = None) -> str:
        return f"{self.name}/{version:010d}" + (
            f"/_part={partition}" if partition and self._is_partitioned else ""
        )

    def _note(self, version: int) -> SharedPath:
        return self.store.root / f"{self._folder(version)}.json"

    def _newest(self, before: int | None = None) -> tuple[int, VersionChains]:
        """Return the latest committed version and its version chains, or ``(-1, {})`` if there is none."""
        commit_matches = filter(
            None,
            map(
                _COMMIT_FILE_PATTERN.fullmatch, (self.store.root / self.name).children()
            ),
        )
        for version in sorted(
            (int(match[1]) for match in commit_matches), reverse=True
        ):
            if (before is None or version < before) and (
                chains := self._note(version).read_json()
            ) is not None:
                return version, chains
        return -1, {}

    def _writable(self, version: int | None) -> int:
        next_version = self.next_version()
        if version is not None and version < next_version - 1:
            raise ValueError(
                f"{self.name} is already past version {version}; has its checkpoint been lost?"
            )
        return next_version if version is None else version


class RunningTotals(VersionedTable):
    """A table of sums, minima and maxima per key. Partial aggregates are appended on write and merged on read.

    ``aggregations`` maps each aggregated column to its aggregate function. All other columns are keys.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        aggregations: Mapping[str, Callable],
        partition: Column,
    ):
        super().__init__(
            store,
            name,
            schema,
            [key for key in column_names(schema) if key not in aggregations],
            partition,
        )
        self._totals = [
            agg_func(column).alias(column) for column, agg_func in aggregations.items()
        ]

    def add(self, increments: DataFrame, version: int | None = None) -> None:
        self.upsert(self._combined(increments), version)

    def _apply(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        return self._combined(table.unionByName(changes.select(*self.columns)))

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self._totals).select(*self.columns)


def key_bucket(store: TableStore, key: str) -> Column:
    """Return the hash bucket of ``key``. A store's bucket count is fixed on first use: one per core, at least 16."""
    metadata_path = store.root / "_buckets.json"
    num_buckets = metadata_path.read_json()
    if num_buckets is None:
        metadata_path.write_json(
            num_buckets := max(
                MIN_KEY_BUCKETS, store.spark.sparkContext.defaultParallelism
            )
        )
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), num_buckets)
