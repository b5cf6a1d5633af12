"""A directory of named Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clubledger.sources.paths import SharedPath
from clubledger.sources.scratch import create_scratch_folder


class MissingTableError(LookupError):
    """Raised when a required table is missing or only partially written."""


class TableStore:
    """Reads and writes tables under one root location. Table names are relative paths and may contain slashes.

    If no location is given, tables are written to a scratch directory that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, location or create_scratch_folder(spark))
        self._schemas: dict[str, StructType] = {}

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return (self.root / name / "_SUCCESS").exists()

    def require(self, *names: str) -> None:
        """Raise a single error listing every table that is missing or incomplete."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTableError(
                f"Missing or incomplete in {self.root}: {', '.join(missing)}"
            )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a complete table. Pass a schema for an empty partitioned table, which has no files to infer it from."""
        self.require(name)
        return self.scan(name, schema or self._schemas.get(name))

    def scan(self, name: str, schema: StructType | str | None) -> DataFrame:
        """Read a table without checking for ``_SUCCESS``, for tables whose completeness is tracked elsewhere."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet((self.root / name).uri)

    def save(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the whole table."""
        self._save(name, df, "overwrite", partition_by)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return a DataFrame that reads the written files."""
        self.save(name, df, partition_by)
        self._schemas[name] = df.schema
        return self.scan(name, df.schema)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows without modifying existing files."""
        self._save(name, df, "append", partition_by)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        has_partitions = any("=" in child for child in (self.root / name).children())
        self._save(name, df, "overwrite", partition_by, keep_others=has_partitions)

    def read_all(self, names: list[str], schema: StructType | str) -> DataFrame:
        """Read several tables with the same schema into one DataFrame."""
        paths = [(self.root / name).uri for name in names]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.empty(schema)
        )

    def empty(self, schema: StructType | str) -> DataFrame:
        """Return an empty DataFrame that the optimiser prunes from any plan that uses it."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _save(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        partition_by: str | None,
        keep_others: bool = False,
    ) -> None:
        options = {
            "partitionOverwriteMode": "dynamic" if keep_others else "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        _rebalance_for_write(df, partition_by).write.options(**options).parquet(
            (self.root / name).uri, mode, partition_by
        )


def _rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance to avoid small files. Unlike repartitioning, this splits a large partition across many tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df
