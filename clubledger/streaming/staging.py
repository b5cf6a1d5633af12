"""Staging of raw check-in files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.operators.frames import union_by_name
from clubledger.session import run_in_parallel
from clubledger.sources.csv_files import escape_glob_path, read_csv
from clubledger.sources.schemas import RAW_TABLES, WORKOUTS_SCHEMA
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.streaming.base import TableStream
from clubledger.warehouse import staging


class WorkoutStaging(TableStream):
    """Appends valid rows to a staging table and invalid rows to a quarantine table, one directory per batch.

    Validation rules match the bulk load, and surrogate keys are contiguous across batches.
    """

    name = "streamed_workouts"
    stores_batch = False

    def __init__(self, store: TableStore, raw_users: DataFrame):
        super().__init__(store)
        self.users = materialize(staging.accepted_user_ids(raw_users))
        self._quarantine = f"quarantine/{self.name}"
        self._last_keys = store.root / "_progress" / self.name

    def updates(self, raw_workouts: DataFrame) -> DataFrame:
        return raw_workouts

    def apply(self, batch: DataFrame, version: int) -> None:
        last_key = (
            (self._last_keys / f"{version - 1}.json").read_json() if version > 1 else 0
        )
        staged, rejected = staging.validate_records(
            staging.WORKOUTS, batch, self.users
        ).split(keys_after=last_key)
        staged_count, _ = run_in_parallel(
            self.store.spark,
            lambda: self.store.write(f"{self.name}/batch={version}", staged).count(),
            lambda: self.store.write(f"{self._quarantine}/batch={version}", rejected),
        )
        (self._last_keys / f"{version}.json").write_json(last_key + staged_count)

    def staged(self) -> DataFrame:
        """Return the typed workouts from all completed batches."""
        return self._finished_batches(self.name, WORKOUTS_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return the quarantined rows from all completed batches."""
        schema = (
            "table_name string, raw_values array<string>, bad_columns array<string>"
        )
        return self._finished_batches(self._quarantine, schema)

    def result(self) -> DataFrame:
        """Return staged row and distinct user counts per day, plus the rejected row count if it is nonzero."""
        row_count = F.count("*").alias("row_count")
        per_day = self.staged().groupBy(
            F.lit("staged").alias("outcome"), "workout_date"
        )
        rejected = self.rejected().groupBy(F.lit("rejected").alias("outcome"))
        return union_by_name(
            [
                per_day.agg(row_count, F.count_distinct("user_id").alias("users")),
                rejected.agg(row_count),
            ]
        )

    def _finished_batches(self, table_name: str, schema: str) -> DataFrame:
        versions = [
            name.removesuffix(".json")
            for name in self._last_keys.children()
            if name.endswith(".json")
        ]
        return self.store.read_all(
            [f"{table_name}/batch={version}" for version in versions], schema
        )


class CsvWorkoutStaging(WorkoutStaging):
    """Stages CSV files from a stream of file paths.

    Spark's streaming CSV source assumes the same line ending for all files. Here each batch holds file paths, bounded
    by the source's per-batch limit, and the files are read with the same reader as the bulk load.
    """

    def apply(self, batch: DataFrame, version: int) -> None:
        paths = [escape_glob_path(row.path) for row in batch.collect()]
        schema = RAW_TABLES[staging.WORKOUTS.raw_name]
        super().apply(
            (
                read_csv(batch.sparkSession, paths, schema)
                if paths
                else self.store.empty(schema)
            ),
            version,
        )
