"""Read the input tables in a data folder using their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clubledger.sources.csv_files import find_csv_export, read_csv
from clubledger.sources.merged import INPUT_TO_MERGED_TABLE, read_merged
from clubledger.sources.paths import SharedPath
from clubledger.sources.releases import live_folder
from clubledger.sources.schemas import INPUT_TABLES, RAW_TABLES
from clubledger.sources.store import MissingTableError, TableStore

# Downstream jobs can use a warehouse folder as input: its staging tables serve as the typed input tables.
INPUT_TO_STAGING_TABLE = {
    "gym_users": "stg_users",
    "gym_subscriptions": "stg_subscriptions",
    "gym_workouts": "stg_workouts",
}

# By default a file stream ignores files over a week older than the newest one, which could skip backfills.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class InputReader:
    """Reads each table from ``<name>.parquet`` or ``<name>``, either a single file or a folder of files.

    A raw table may also be a CSV export. A missing typed table falls back to the folder's staging tables,
    then to the merged tables that the feeds maintain there.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = live_folder(SharedPath(spark, data_dir))
        self._store = TableStore(spark, self.root.uri)

    def locate(self, name: str) -> SharedPath:
        """Return the Parquet file or folder that contains exactly this table."""
        path = self._find(name)
        if path is None:
            staging_hint = (
                f" and no complete {INPUT_TO_STAGING_TABLE[name]}"
                if name in INPUT_TO_STAGING_TABLE
                else ""
            )
            raise MissingTableError(f"{self.root} has no table {name}{staging_hint}")
        return path

    def table(self, name: str) -> DataFrame:
        if name in RAW_TABLES and (export_path := find_csv_export(self.root, name)):
            return read_csv(self.spark, export_path.uri, RAW_TABLES[name])
        path = self._find(name)
        if path is None and (merged_df := read_merged(self._store, name)) is not None:
            return merged_df
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            (path or self.locate(name)).uri
        )

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of these tables' files change."""
        return " ".join(
            f"{path.absolute()}:{path.fingerprint()}"
            for path in map(self._files, names)
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the table's existing and newly arriving Parquet files, regardless of modification time."""
        return self._file_stream(
            self.locate(name), "parquet", INPUT_TABLES[name], files_per_batch
        )

    def csv_arrivals(self, name: str, files_per_batch: int) -> DataFrame | None:
        """Stream the ``path`` of each file in a raw table's CSV export, or return None if there is no export."""
        export_path = find_csv_export(self.root, name)
        return export_path and self._file_stream(
            export_path, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
        ).select("path")

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """The three all-string raw tables, keyed by name."""
        return {name: self.table(name) for name in RAW_TABLES}

    @cached_property
    def users(self) -> DataFrame:
        return self.table("gym_users")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("gym_subscriptions")

    @cached_property
    def workouts(self) -> DataFrame:
        return self.table("gym_workouts")

    def _file_stream(
        self, path: SharedPath, file_format: str, schema: str, files_per_batch: int
    ) -> DataFrame:
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        source = path.uri if path.is_folder() else f"{path.uri[:-1]}[{path.uri[-1]}]"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.load(source, file_format, schema)

    def _find(self, name: str) -> SharedPath | None:
        for path in (self.root / f"{name}.parquet", self.root / name):
            if path.exists():
                return path
        return (
            self.root / INPUT_TO_STAGING_TABLE[name]
            if name in INPUT_TO_STAGING_TABLE
            and self._store.has(INPUT_TO_STAGING_TABLE[name])
            else None
        )

    def _files(self, name: str) -> SharedPath:
        if name in RAW_TABLES and (export_path := find_csv_export(self.root, name)):
            return export_path
        if self._find(name) is None and read_merged(self._store, name) is not None:
            return self.root / INPUT_TO_MERGED_TABLE[name]
        return self.locate(name)
