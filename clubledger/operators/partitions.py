"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes. Ids and dates compress so well that one task can receive many millions of
rows, and then needs gigabytes to sort or group them.
"""

from math import ceil

from pyspark.sql import Column, DataFrame

# This only affects partitioning, never results.
ROWS_PER_TASK = 500_000


def estimate_task_count(*dfs: DataFrame) -> int:
    """Eagerly count the DataFrames and return the number of tasks needed for their combined rows."""
    return ceil(sum(df.count() for df in dfs) / ROWS_PER_TASK)


def repartition_by_keys(
    df: DataFrame, num_tasks: int, *keys: Column | str
) -> DataFrame:
    """Hash-partition by key into at least ``num_tasks`` partitions, which Spark won't coalesce. No-op for one task.

    A grouping or window that includes the keys needs no further shuffle. Repartition both sides of a join, or Spark
    may adopt the other side's partitioning.
    """
    return (
        df.repartition(
            max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
        )
        if num_tasks > 1
        else df
    )
