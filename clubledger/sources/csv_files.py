"""Lossless CSV: RFC 4180 quoting, a header in every file, null as an empty field and the empty string as ``""``."""

import re
import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.sources.paths import SharedPath

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder of CSV files. Array columns are serialised as JSON."""
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_columns).write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read CSV files or folders verbatim, failing if a header or field count doesn't match the schema.

    Each file may use LF or CRLF line endings. Multiline values make files non-splittable (one task per file), so
    export large tables as many files.
    """

    def read_files(line_sep: str, files: str | list[str]) -> DataFrame:
        return spark.read.options(**_CSV_OPTIONS).csv(
            files,
            schema=schema,
            mode="FAILFAST",
            enforceSchema=False,
            multiLine=True,
            lineSep=line_sep,
            # Use a sentinel that matches no real value. By default, a quoted empty string would also read as null.
            nullValue=uuid.uuid4().hex,
        )

    files_by_line_sep = _group_files_by_line_ending(spark, path)
    if len(files_by_line_sep) <= 1:
        return read_files(next(iter(files_by_line_sep), "\n"), path)
    return reduce(
        DataFrame.union,
        (read_files(*group) for group in sorted(files_by_line_sep.items())),
    )


def find_csv_export(folder: SharedPath, name: str) -> SharedPath | None:
    """Find a raw table's export, if any: ``<name>.csv``, or a ``<name>`` folder of optionally compressed CSV files."""
    file_path = folder / f"{name}.csv"
    folder_path = folder / name
    if file_path.exists():
        return file_path
    return (
        folder_path
        if any(".csv" in child for child in folder_path.children())
        else None
    )


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def _group_files_by_line_ending(
    spark: SparkSession, path: str | list[str]
) -> dict[str, list[str]]:
    """Group files by their header's line ending. The parser's auto-detection would rewrite line breaks in values."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    line_endings_df = lines_df.select(
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").endswith("\r").alias("has_return"),
    )
    files_by_line_sep = defaultdict(list)
    for file_path, is_crlf in sorted(
        line_endings_df.groupBy("file_path")
        .agg(F.min_by("has_return", "place"))
        .collect()
    ):
        files_by_line_sep["\r\n" if is_crlf else "\n"].append(
            escape_glob_path(unquote(file_path))
        )
    return files_by_line_sep
