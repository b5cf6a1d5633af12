"""Count and merge intervals by their endpoints, instead of joining every interval to a calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import (
    DateLike,
    explode_range,
    from_epoch_month,
    epoch_month,
)


def monthly_roll_forward(
    spans: DataFrame,
    keys: Sequence[str],
    start: DateLike,
    end: DateLike,
    through: DateLike,
) -> DataFrame:
    """Count spans month by month: ``opening + joined - lost = closing`` for each group of ``keys``.

    A span counts as ``joined`` in the month of ``start`` and as ``lost`` in the month of ``end``, or stays open if
    ``end`` is null. Spans that end in an earlier month than they start are ignored. The result has a row for each
    month, up to the month of ``through``, that overlaps at least one of the group's spans.

    Each span becomes two events, which are summed before the shuffle. The window therefore processes one row per
    group and month, regardless of the number or length of the spans.
    """
    start_month = F.col("_first")
    end_month = F.col("_last")
    events = (
        spans.select(
            *keys, epoch_month(start).alias("_first"), epoch_month(end).alias("_last")
        )
        .filter(end_month.isNull() | (start_month <= end_month))
        .select(
            *keys,
            F.posexplode(F.array(start_month, end_month)).alias("_is_end", "_month"),
        )
        .filter(F.col("_month").isNotNull())
        .groupBy(*keys, "_month")
        .agg(
            F.sum(1 - F.col("_is_end")).alias("joined"), F.sum("_is_end").alias("lost")
        )
    )
    window = Window.partitionBy(*keys).orderBy("_month")
    balances = events.withColumns(
        {
            "closing": F.sum(F.col("joined") - F.col("lost")).over(window),
            "_next_event": F.lead("_month").over(window),
            "_horizon": epoch_month(through),
        }
    )
    next_event = F.col("_next_event")
    horizon = F.col("_horizon")
    fill_end_month = F.least(
        F.when(F.col("closing") == 0, F.col("_month")).otherwise(next_event - 1),
        horizon,
    )
    monthly = balances.filter(horizon.isNotNull()).withColumn(
        "_step", explode_range(F.col("_month"), fill_end_month)
    )
    joined, lost = (
        F.when(F.col("_step") == F.col("_month"), F.col(name)).otherwise(0)
        for name in ("joined", "lost")
    )
    return monthly.select(
        from_epoch_month("_step").alias("month"),
        *keys,
        (F.col("closing") - joined + lost).alias("opening"),
        joined.alias("joined"),
        lost.alias("lost"),
        "closing",
    )


def assign_run_numbers(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: Column
) -> DataFrame:
    """Add a ``run`` column that numbers each key's groups of spans from 1 in time order (gaps and islands).

    A span starts a new run if it begins at least ``gap`` after all earlier spans have ended. All spans of a key
    share one window partition, so pre-aggregate them to one per day or time slot.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.when(F.col(start) < previous_max_end + gap, 0).otherwise(1)
    run_number = F.sum("_opens_run").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("_opens_run", is_run_start)
        .withColumn("run", run_number.cast("int"))
        .drop("_opens_run")
    )


def merge_day_spans(
    spans: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Merge overlapping and adjacent ``start_date`` to ``end_date`` spans into numbered runs.

    Each of ``measures`` is summed per run. Spans with the same start date are aggregated before the shuffle, so
    the window processes at most one row per key and day.
    """
    daily = spans.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )
    return (
        assign_run_numbers(daily, keys, "start_date", "end_date", gap=F.lit(2))
        .groupBy(*keys, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
