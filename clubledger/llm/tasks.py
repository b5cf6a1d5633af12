"""Apply vectorised functions to a DataFrame's text column in size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clubledger
from clubledger.sources.paths import SharedPath
from clubledger.sources.scratch import create_app_scratch_folder

# Approximate bytes of text passed to a batch function per call, to limit its memory use. A single text is never
# split, even if it exceeds this size.
SLICE_BYTES = 1 << 19
# Spark's default Arrow batches can reach 64 MB, and the executor and each of its workers hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Takes a slice of the text column and matching slices of any other input columns. Returns output columns by name.
BatchFunction = Callable[..., Mapping[str, Any]]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to every row, replacing any with the same names. Does not shuffle.

    ``batch_fn`` receives ``columns``, the first of which must be text. Null text is passed as an empty string.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _compute_batches(
                batch_fn, batch.flatten(), arrow_schema, slice_bytes
            ):
                yield result.to_struct_array()

    # The UDF is deterministic. The flag only stops the optimiser from re-evaluating it for each filter on its output.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = get_unused_column_name(df)
    result_df = df.withColumn(
        result_col, batch_udf(F.struct(*_alias_input_columns(columns)))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def flat_map(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`with_computed_columns`, but return only the output of ``batch_fn``, which may have any row count."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_batches(
                batch_fn, batch.columns, arrow_schema, slice_bytes
            )

    return df.select(*_alias_input_columns(columns)).mapInArrow(process_batches, schema)


def get_unused_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors and lower the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application, unless it already runs from an archive."""
    sc = spark.sparkContext
    package_dir = Path(clubledger.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = (
        SharedPath(spark, create_app_scratch_folder(spark))
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.absolute())
    _contexts_with_library.add(sc)


def _alias_input_columns(columns: tuple[Column | str, ...]) -> list[Column]:
    text_col, *other_cols = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    input_cols = [F.make_valid_utf8(F.coalesce(text_col, F.lit(""))), *other_cols]
    return [input_col.alias(f"_{index}") for index, input_col in enumerate(input_cols)]


def _compute_batches(
    batch_fn: BatchFunction,
    columns: list[pa.Array],
    schema: pa.Schema,
    slice_bytes: int,
) -> Iterator[pa.RecordBatch]:
    slice_ids = (
        np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(slice_ids)]):
        result = batch_fn(*(column[start:end] for column in columns))
        yield pa.record_batch(
            [pa.array(result[field.name], field.type) for field in schema],
            schema=schema,
        )
