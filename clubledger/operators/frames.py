"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import epoch_month


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_by_name(column: str, mapping: Mapping[str, int | str]) -> Column:
    """Look up a column's value in a small literal map, returning null if the key is missing."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        F.col(column)
    ]


def distinct_months(df: DataFrame, date_column: str) -> list[int]:
    """Collect the distinct epoch months in a date column, for pruning a larger table.

    The result size is bounded by the number of calendar months, so it is safe to collect.
    """
    return [
        month for (month,) in df.select(epoch_month(date_column)).distinct().collect()
    ]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Unlike a ranking window, this reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
