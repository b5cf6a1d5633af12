"""The raw layer: import CSV exports as all-string tables, and profile tables for reconciliation with the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.operators.frames import lookup_by_name
from clubledger.sources.csv_files import find_csv_export, read_csv
from clubledger.sources.paths import SharedPath
from clubledger.sources.schemas import RAW_TABLES
from clubledger.sources.store import MissingTableError, TableStore


def import_csv(folder: SharedPath, name: str, store: TableStore) -> DataFrame:
    """Overwrite a raw table with its CSV export in ``folder``. No value is trimmed, cast or dropped."""
    export_path = find_csv_export(folder, name)
    if export_path is None:
        raise MissingTableError(f"{folder} has no CSV export of {name}")
    if export_path.absolute() == (store.root / name).absolute():
        raise ValueError(
            f"Importing {name} into {store.root} would overwrite its own export"
        )
    return store.write(name, read_csv(store.spark, export_path.uri, RAW_TABLES[name]))


def profile(name: str, table: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings, distinct values and characters for each column of an all-string table."""
    value, frequency = F.col("value"), F.col("copies")
    unpivoted_df = table.unpivot([], table.columns, "column_name", "value").withColumn(
        "copies", F.lit(1)
    )
    # Add a zero-count placeholder row per column so that an empty table's columns still appear in the profile.
    placeholder_df = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(table.columns)).alias("column_name"),
        F.lit(None).alias("value"),
        F.lit(0).alias("copies"),
    )
    value_counts_df = (
        unpivoted_df.unionByName(placeholder_df)
        .groupBy("column_name", "value")
        .agg(F.sum(frequency).alias("copies"))
    )
    return value_counts_df.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.sum(F.zeroifnull(F.length(value)) * frequency).alias("char_count"),
    )


def profile_columns(name: str, table: DataFrame, **labels: str) -> DataFrame:
    """Return one row per column of any table, with its position, data type and row, null and distinct counts."""
    positions = {column: position for position, column in enumerate(table.columns, 1)}
    return profile(
        name, table.select(*(F.col(column).cast("string") for column in table.columns))
    ).select(
        "table_name",
        *(F.lit(value).alias(label) for label, value in labels.items()),
        "column_name",
        lookup_by_name("column_name", positions).alias("position"),
        lookup_by_name("column_name", dict(table.dtypes)).alias("data_type"),
        "row_count",
        "null_count",
        "distinct_count",
    )
