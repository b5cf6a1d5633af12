"""Erase users from every table in a warehouse directory, including quarantines, old versions and uncommitted files."""

import re
import uuid
import warnings
from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.text import parse_integer
from clubledger.operators.frames import lookup_by_name
from clubledger.operators.joins import salted_join
from clubledger.plans.layers import DERIVED_TABLES, Warehouse
from clubledger.plans.restatement import restate
from clubledger.session import run_in_parallel
from clubledger.sources.schemas import FEEDS, RAW_TABLES, column_names
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.warehouse.datasets import DATASETS, STAGING_TO_INPUT_TABLE

T = TypeVar("T")

MAX_CONCURRENT_TABLES = 16

_ERASURE_TEMP_DIR = "_erasure"
# Directories where Spark stages output files until a write is committed.
_TEMP_PATH_PATTERN = re.compile(r"(^|/)(_temporary|\.spark-staging[^/]*)(/|$)")
_OPTIONAL_TABLES = (*FEEDS, *RAW_TABLES, "staging_quarantine")


def erase_and_restate(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the requested users from the warehouse in ``store``, restate it, and return before and after row counts.

    External tables that the warehouse reads in place aren't modified. Typed ones are copied into the warehouse first.
    """
    eraser = UserEraser(store, requests)
    eraser.finish_stopped_rewrites()
    warehouse = Warehouse.open(store.spark, store.root.uri, unfinished=True)
    warehouse.copy_records()
    derived_uris = {(warehouse.store.root / name).uri for name in DERIVED_TABLES}
    non_derived_tables = [
        name for name in eraser.tables() if (store.root / name).uri not in derived_uris
    ]
    optional_tables = [
        name
        for name in _OPTIONAL_TABLES
        if name not in warehouse.given and warehouse.store.has(name)
    ]
    report = restate(
        warehouse,
        "erasure",
        [*STAGING_TO_INPUT_TABLE, *optional_tables],
        partial(eraser.remove_from, non_derived_tables),
    )
    eraser.remove_from_leftovers()
    eraser.verify()
    return report.withColumn(
        "control_total",
        F.when(F.col("table_name").isin(*DATASETS), F.col("control_total")),
    )


class UserEraser:
    """Rewrites the tables under a directory to delete the requested users' rows.

    A table's retained rows are first written to a temporary copy, with a marker file naming the target table. If a
    run is interrupted while overwriting the table, the next run restores it from that copy.
    """

    def __init__(self, store: TableStore, requests: DataFrame):
        self.store = store
        self._erased = materialize(
            requests.select(F.col("user_id").alias("_user")).dropna().distinct()
        )

    def tables(self) -> list[str]:
        return [
            name
            for name in self._folders_with_rows()
            if not _TEMP_PATH_PATTERN.search(name)
        ]

    def remove_from(self, names: list[str]) -> None:
        self._for_each(self._rewrite, names)

    def remove_from_leftovers(self) -> None:
        """Erase users from uncommitted files left by failed writes. Truncated files are unreadable, so only warn."""
        for name in filter(_TEMP_PATH_PATTERN.search, list(self._folders_with_rows())):
            try:
                self._holds_erased(name)
            except (Py4JJavaError, PySparkException):
                warnings.warn(
                    f"{self.store.root / name} is unreadable and may hold erased users",
                    stacklevel=2,
                )
            else:
                self._rewrite(name)

    def verify(self) -> None:
        names = list(self.tables())
        failed = [
            name
            for name, has_erased_users in zip(
                names, self._for_each(self._holds_erased, names)
            )
            if has_erased_users
        ]
        if failed:
            raise RuntimeError(f"Erased users remain in {', '.join(failed)}")

    def finish_stopped_rewrites(self) -> None:
        for marker in (self.store.root / _ERASURE_TEMP_DIR).children():
            if marker.endswith(".json"):
                self._put_back(f"{_ERASURE_TEMP_DIR}/{marker.removesuffix('.json')}")

    def _rewrite(self, name: str) -> None:
        if not self._holds_erased(name):
            return
        temp_table = f"{_ERASURE_TEMP_DIR}/{uuid.uuid4().hex}"
        folders = (self.store.root / name).subfolders()
        self.store.save(temp_table, self._matching(name, "left_anti"))
        partition_by = next(
            (folder.partition("=")[0] for folder in folders if "=" in folder), None
        )
        (self.store.root / f"{temp_table}.json").write_json(
            {"table": name, "partition_by": partition_by}
        )
        self._put_back(temp_table)
        for temp_path in (f"{temp_table}.json", temp_table):
            fs, path = (self.store.root / temp_path).hadoop()
            fs.delete(path, True)

    def _put_back(self, temp_table: str) -> None:
        marker = self.store.root / f"{temp_table}.json"
        if pending := marker.read_json():
            self.store.save(
                pending["table"], self.store.read(temp_table), pending["partition_by"]
            )
            marker.write_json(None)

    def _holds_erased(self, name: str) -> bool:
        return self._has_rows(name) and not self._matching(name, "left_semi").isEmpty()

    def _matching(self, name: str, how: str) -> DataFrame:
        df = self.store.scan(name, None)
        return salted_join(
            df.withColumn("_user", _extract_user_id(df)), self._erased, ["_user"], how
        ).drop("_user")

    def _folders_with_rows(self, parent: str = "") -> Iterator[str]:
        """Recursively yield directories that contain data. Partition directories aren't listed separately."""
        for child in (self.store.root / parent).subfolders():
            name = f"{parent}/{child}".lstrip("/")
            if child == "_checkpoints":
                raise ValueError(
                    f"{self.store.root / name} holds the state of streams, which can't be edited"
                )
            if "=" not in child and self._has_rows(name):
                yield name
            yield from self._folders_with_rows(name)

    def _has_rows(self, name: str) -> bool:
        children = (self.store.root / name).children()
        has_files = any(
            child.startswith("part-") and child.endswith(".parquet")
            for child in children
        )
        return has_files or any(
            self._has_rows(f"{name}/{child}") for child in children if "=" in child
        )

    def _for_each(self, action: Callable[[str], T], names: list[str]) -> list[T]:
        batches = (
            names[start : start + MAX_CONCURRENT_TABLES]
            for start in range(0, len(names), MAX_CONCURRENT_TABLES)
        )
        results = (
            run_in_parallel(
                self.store.spark, *(partial(action, name) for name in batch)
            )
            for batch in batches
        )
        return [result for batch in results for result in batch]


def _extract_user_id(df: DataFrame) -> Column:
    """Return the user id of a typed, raw or quarantined row. Strings are parsed the same way as in staging."""
    dtypes = dict(df.dtypes)
    if "raw_values" in dtypes:
        user_id_indexes = {
            name: column_names(schema).index("user_id")
            for name, schema in RAW_TABLES.items()
        }
        return parse_integer(
            F.get("raw_values", lookup_by_name("table_name", user_id_indexes))
        )
    if "user_id" not in dtypes:
        return F.lit(None).cast("bigint")
    return (
        parse_integer(F.col("user_id"))
        if dtypes["user_id"] == "string"
        else F.col("user_id").cast("bigint")
    )
