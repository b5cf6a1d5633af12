"""A persisted warehouse: build its tables in dependency order, publish its datasets and summarise them."""

import uuid
from collections.abc import Collection
from datetime import date
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.config import SNAPSHOT_DATE
from clubledger.functions.numbers import to_money
from clubledger.plans.journal import BuildJournal
from clubledger.plans.raw import import_csv
from clubledger.session import run_in_parallel
from clubledger.sources.csv_files import find_csv_export
from clubledger.sources.inputs import InputReader
from clubledger.sources.releases import live_folder
from clubledger.sources.schemas import RAW_TABLES
from clubledger.sources.store import MissingTableError, TableStore
from clubledger.warehouse import staging
from clubledger.warehouse.datasets import (
    CORE_DATASETS,
    DATASETS,
    STAGING_TO_INPUT_TABLE,
    REPORT_DATASETS,
)

_DESCRIPTION = "_warehouse.json"
_LOAD = "_load.json"
_STAGING_TABLES = {table.name: table for table in staging.TABLES}
_CONTROL_TOTAL_EXPRS = {
    "stg_subscriptions": "price",
    **{name: dataset.control for name, dataset in DATASETS.items()},
}

# Maps each persisted warehouse table to its upstream dependencies.
STORED_TABLES = {
    **dict.fromkeys(RAW_TABLES, ()),
    "stg_users": ("raw_users",),
    "stg_subscriptions": ("raw_subscriptions", "stg_users"),
    "stg_workouts": ("raw_workouts", "stg_users"),
    **{
        name: dataset.inputs
        for name, dataset in DATASETS.items()
        if not dataset.is_view
    },
}
DERIVED_TABLES = [name for name in STORED_TABLES if name in DATASETS]
REPORT_NAMES = [report.name for report in REPORT_DATASETS]
ALL_DATASETS = [
    *RAW_TABLES,
    *_STAGING_TABLES,
    *(table.name for table in CORE_DATASETS),
    *REPORT_NAMES,
]


class Warehouse:
    """The tables stored at one location, plus external tables read in place from a data folder.

    ``given`` maps each external table (one that isn't built here) to the input table that backs it.
    """

    def __init__(
        self,
        inputs: InputReader,
        store: TableStore,
        snapshot: date,
        given: dict[str, str],
    ):
        self.inputs = inputs
        self.store = store
        self.snapshot = snapshot
        self.given = given

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        data_dir: str,
        location: str | None,
        snapshot: date = SNAPSHOT_DATE,
    ) -> "Warehouse":
        """Create a warehouse from the raw layer. CSV exports are imported; raw Parquet tables are read in place."""
        inputs = InputReader(spark, data_dir)
        external_tables = {
            name: name for name in RAW_TABLES if not find_csv_export(inputs.root, name)
        }
        return cls(inputs, _open_live_store(spark, location), snapshot, external_tables)

    @classmethod
    def from_staging(
        cls,
        spark: SparkSession,
        data_dir: str,
        location: str | None,
        snapshot: date = SNAPSHOT_DATE,
    ) -> "Warehouse":
        """Create a warehouse from users, subscriptions and workouts tables that are already typed."""
        inputs = InputReader(spark, data_dir)
        store = _open_live_store(spark, location)
        metadata = (store.root / _DESCRIPTION).read_json()
        if (
            metadata
            and inputs.root.absolute() == store.root.absolute()
            and not metadata["given"].keys() & _STAGING_TABLES.keys()
        ):
            # Preserve the other layers when building from the warehouse's own staging tables.
            return cls.open(spark, location, snapshot, unfinished=True)
        return cls(inputs, store, snapshot, STAGING_TO_INPUT_TABLE)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        snapshot: date | None = None,
        unfinished: bool = False,
    ) -> "Warehouse":
        """Open an existing warehouse, defaulting to the snapshot date it was built with.

        Raises ``MissingTableError`` if its last build or update is incomplete, unless the caller sets
        ``unfinished`` in order to complete it.
        """
        store = _open_live_store(spark, location)
        metadata = (store.root / _DESCRIPTION).read_json()
        if not metadata or not (metadata["finished"] or unfinished):
            raise MissingTableError(
                f"{store.root} holds no warehouse, or one whose last build is incomplete"
            )
        snapshot = snapshot or date.fromisoformat(metadata["snapshot"])
        return cls(
            InputReader(spark, metadata["data_dir"]), store, snapshot, metadata["given"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a dataset by name: an external table, a stored table or a view."""
        if name in self.given:
            return self.inputs.table(self.given[name])
        return (
            DATASETS[name].compute(self.read)
            if get_dataset_kind(name) == "view"
            else self.store.read(name)
        )

    def read_all(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read several datasets by name, reporting all missing stored tables in a single error."""
        self.store.require(
            *(
                name
                for name in names
                if get_dataset_kind(name) == "table" and name not in self.given
            )
        )
        return dict(
            zip(
                names,
                run_in_parallel(
                    self.store.spark, *(partial(self.read, name) for name in names)
                ),
            )
        )

    def copy_records(self) -> None:
        """Copy the external staging tables into the store so that they can be modified."""
        tables_to_copy = [name for name in self.given if name in _STAGING_TABLES]
        if tables_to_copy:
            self._begin_load()
            run_in_parallel(
                self.store.spark,
                *(
                    partial(self.store.write, name, self.read(name))
                    for name in tables_to_copy
                ),
            )
            self.given = {
                name: source
                for name, source in self.given.items()
                if name not in tables_to_copy
            }
            self.mark_unfinished()

    def feed_store(self) -> TableStore:
        """Return the feed state store. Each new load of the staging tables starts with empty state."""
        return TableStore(
            self.store.spark,
            f"{self.store.root}/feeds/{(self.store.root / _LOAD).read_json()}",
        )

    def mark_unfinished(self) -> None:
        """Prevent readers from opening the warehouse until its next build completes."""
        self._describe(finished=False)

    def build(
        self, tables: Collection[str] = STORED_TABLES, resume: bool = False
    ) -> None:
        """Overwrite ``tables`` in dependency order, building independent tables in parallel.

        With ``resume``, skip the tables that the last build completed if the inputs and snapshot are unchanged.
        Fails before writing anything if an upstream table is missing.
        """
        targets = {
            name: STORED_TABLES[name] for name in tables if name not in self.given
        }
        upstream_tables = {dep for deps in targets.values() for dep in deps}
        self.store.require(
            *sorted(upstream_tables - targets.keys() - self.given.keys())
        )
        journal = BuildJournal(
            self.store, self._recipe(upstream_tables | targets.keys()), resume
        )
        # Reports don't depend on the snapshot date, so a report-only build leaves the metadata unchanged.
        update_metadata = not targets.keys() <= set(REPORT_NAMES)
        if update_metadata:
            self.mark_unfinished()
        if targets.keys() & _STAGING_TABLES.keys():
            self._begin_load()

        def build_table(name: str) -> None:
            if name in targets and not journal.is_finished(name):
                self._write(name)
                journal.record(name)

        sorter = TopologicalSorter(targets)
        sorter.prepare()
        while ready := sorter.get_ready():
            run_in_parallel(
                self.store.spark, *(partial(build_table, name) for name in ready)
            )
            sorter.done(*ready)
        if update_metadata:
            self._describe(finished=True)

    def publish(
        self, database: str | None = None, datasets: Collection[str] = REPORT_NAMES
    ) -> dict[str, str]:
        """Register datasets as SQL views without copying data, and return the view name for each dataset.

        Without ``database``, create session-scoped temporary views. Otherwise create permanent views in that
        catalog database, visible to every session that shares the metastore.
        """
        spark = self.store.spark
        dfs = self.read_all(datasets)
        view_names = {
            name: f"{_quote_identifier(database)}.{name}" if database else name
            for name in datasets
        }
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        for name, view_name in view_names.items():
            if database:
                spark.sql(
                    f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {self._relation(name)}"
                )
            else:
                dfs[name].createOrReplaceTempView(view_name)
        return view_names

    def _describe(self, finished: bool) -> None:
        sources = {"data_dir": self.inputs.root.absolute(), "given": self.given}
        (self.store.root / _DESCRIPTION).write_json(
            {**sources, "snapshot": str(self.snapshot), "finished": finished}
        )

    def _begin_load(self) -> None:
        (self.store.root / _LOAD).write_json(uuid.uuid4().hex)

    def _write(self, name: str) -> None:
        if name in RAW_TABLES:
            import_csv(self.inputs.root, name, self.store)
        elif name == staging.USERS.name:
            staging.validate_users(self.read(staging.USERS.raw_name)).load(self.store)
        elif name in _STAGING_TABLES:
            staging.validate_records(
                _STAGING_TABLES[name], *map(self.read, STORED_TABLES[name])
            ).load(self.store)
        else:
            self.store.write(name, DATASETS[name].compute(self.read, self.snapshot))

    def _recipe(self, table_names: Collection[str]) -> dict[str, str]:
        source_by_table = {name: name for name in RAW_TABLES} | self.given
        sources = [
            source for name, source in source_by_table.items() if name in table_names
        ]
        return {
            "snapshot": self.snapshot.isoformat(),
            "inputs": self.inputs.fingerprint(*sources),
        }

    def _relation(self, name: str) -> str:
        if name not in STORED_TABLES:
            view = DATASETS[name]
            return f"({view.definition.sql(*map(self._relation, view.inputs))})"
        path = (
            self.inputs.locate(self.given[name])
            if name in self.given
            else self.store.root / name
        )
        return f"parquet.{_quote_identifier(path.absolute())}"


def get_layer(name: str) -> str:
    """Return the warehouse layer that a dataset belongs to."""
    if name in RAW_TABLES:
        return "raw"
    if name in _STAGING_TABLES:
        return "staging"
    return "core" if DATASETS[name] in CORE_DATASETS else "reporting"


def get_dataset_kind(name: str) -> str:
    """Return the dataset's kind: ``table`` or ``view``."""
    return "view" if name in DATASETS and DATASETS[name].is_view else "table"


def build_manifest_row(name: str, df: DataFrame, **labels: str) -> DataFrame:
    """Build a manifest row with the dataset's name, ``labels``, row count and control total (null if undefined)."""
    control_expr = _CONTROL_TOTAL_EXPRS.get(name)
    control_total = (
        to_money(F.sum(F.expr(control_expr)), 38)
        if control_expr
        else F.lit(None).cast("decimal(38,2)")
    )
    return df.select(
        F.lit(name).alias("table_name"),
        *(F.lit(value).alias(label) for label, value in labels.items()),
        F.count("*").alias("row_count"),
        control_total.alias("control_total"),
    )


def _open_live_store(spark: SparkSession, location: str | None) -> TableStore:
    return TableStore(spark, live_folder(TableStore(spark, location).root).uri)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
