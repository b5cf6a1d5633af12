"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clubledger.sources.paths import SharedPath

_scoped_folders: ContextVar[list[SharedPath]] = ContextVar("scratch_folders")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = SharedPath(spark, Path(tempfile.mkdtemp(prefix="clubledger-")).as_uri())
    sc.setCheckpointDir(temp_dir.uri)
    fs, path = temp_dir.hadoop()
    fs.deleteOnExit(path)
    return sc.getCheckpointDir()


def create_app_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = (
        SharedPath(spark, _get_checkpoint_root(spark))
        / f"clubledger-{uuid.uuid4().hex}"
    )
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder.uri


def create_scratch_folder(spark: SparkSession) -> str:
    """Like :func:`create_app_scratch_folder`, but an enclosing :func:`scratch_scope` deletes the folder on exit."""
    folder = SharedPath(spark, create_app_scratch_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they don't accumulate in long-running streams."""
    created_folders: list[SharedPath] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = folder.hadoop()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage, freezes nondeterministic columns, and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
