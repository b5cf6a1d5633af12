"""Window operations over each key's ordered rows: previous values, as-of lookups and running counts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RunningAggregate(NamedTuple):
    """An aggregate over preceding (or following) rows that can be computed by merging partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over all preceding rows. For a struct that starts with the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over all following rows."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    block: Column,
    heavy: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``key``, without sending all rows of a hot key to one task.

    Keys that match the ``heavy`` predicate are split into time blocks, such as hours; ``block`` must be non-null
    and non-decreasing along ``order``. Each block is windowed separately, and a second window over one summary
    row per block adds the contribution of the other blocks. All other keys use a single window partition.
    """
    df = df.withColumn("_block", F.when(heavy, block))
    block_summaries = (
        df.filter(heavy)
        .groupBy(key, "_block")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    across_blocks = block_summaries.select(
        key,
        "_block",
        *(
            measure.over(F.col(name), [key], ["_block"]).alias(f"_outside_{name}")
            for name, measure in measures.items()
        ),
    )
    within_block = df.withColumns(
        {
            name: measure.over(measure.value, [key, "_block"], order)
            for name, measure in measures.items()
        }
    )
    combined = {
        name: measure.combine(F.col(name), F.col(f"_outside_{name}"))
        for name, measure in measures.items()
    }
    return (
        within_block.join(across_blocks, [key, "_block"], "left")
        .withColumns(combined)
        .drop(*across_blocks.columns[1:])
    )


def month_over_month(monthly: DataFrame, key: str, value_column: str) -> DataFrame:
    """Pair each key's monthly value with its value for the previous month.

    ``monthly`` has one row per key and ``month`` with a positive ``value_column``; other columns are passed through.
    The result adds ``previous`` (0 after an inactive month) and ``is_first``, plus a row with value 0 for each month
    in which the key becomes inactive.
    """
    window = Window.partitionBy(key).orderBy("month")
    previous_month = F.lag("month").over(window)
    next_month = F.lead("month").over(window)
    active_row = F.struct(
        "month",
        value_column,
        F.when(
            previous_month == F.add_months("month", -1),
            F.lag(value_column).over(window),
        )
        .otherwise(0)
        .alias("previous"),
        previous_month.isNull().alias("is_first"),
    )
    inactive_row = F.struct(
        F.add_months("month", 1).alias("month"),
        F.lit(0).alias(value_column),
        F.col(value_column).alias("previous"),
        F.lit(False).alias("is_first"),
    )
    output_rows = F.when(
        next_month == F.add_months("month", 1), F.array(active_row)
    ).otherwise(F.array(active_row, inactive_row))
    passthrough_columns = [
        column for column in monthly.columns if column not in ("month", value_column)
    ]
    return monthly.select(*passthrough_columns, output_rows.alias("_steps")).select(
        *passthrough_columns, F.inline("_steps")
    )
