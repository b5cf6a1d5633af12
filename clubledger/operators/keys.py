"""Row ids and gap-free surrogate keys, without a global sort."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.sources.scratch import materialize

# At under 100 bytes per file, a broadcast list of key ranges stays below 100 MB.
MAX_BROADCAST_FILES = 1_000_000


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a row id to a file scan by hashing the file path and row index, so even duplicate rows get distinct ids.

    The ids don't depend on how the files are split into tasks. Only Parquet exposes a row index, so any other
    format is materialized first.
    """
    files = df.inputFiles()
    parquet_df = (
        df
        if files and all(file.endswith(".parquet") for file in files)
        else materialize(df)
    )
    return parquet_df.withColumn(
        id_column, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def with_dense_keys(df: DataFrame, key_column: str, after: int = 0) -> DataFrame:
    """Prepend a surrogate key column that counts up from ``after + 1`` without gaps or duplicates.

    ``df`` must be a scan of whole Parquet files, such as ``materialize`` returns. Each file is assigned a key
    range, and the row index is the offset into that range. No rows are shuffled, and a retried task assigns the
    same keys. Rows that were sorted when written are numbered in that order.
    """
    indexed = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    file_stats = (
        indexed.groupBy("_file")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last"))
        .collect()
    )
    file_stats.sort(key=lambda file: (len(file["_file"]), file["_file"]))
    if any(file.size != file.last + 1 for file in file_stats):
        raise ValueError(
            "Dense keys need whole files: materialize the rows after filtering them"
        )

    first_keys = list(
        accumulate((file.size for file in file_stats), initial=after + 1)
    )[:-1]
    key_ranges = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array([file["_file"] for file in file_stats], pa.string()),
                "_first_key": pa.array(first_keys, pa.int64()),
            }
        )
    )
    if len(file_stats) <= MAX_BROADCAST_FILES:
        key_ranges = F.broadcast(key_ranges)
    return indexed.join(key_ranges, "_file").select(
        (F.col("_first_key") + F.col("_row")).alias(key_column), *df.columns
    )
