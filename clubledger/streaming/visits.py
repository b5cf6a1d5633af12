"""Sessionisation of check-ins into visits.

Spark's ``session_window`` needs a watermark to emit sessions and sorts all of a user's events in one task. Here
check-ins are pre-aggregated into time slots, and a late check-in reopens only the stored visits it could merge with.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import epoch_day, epoch_month
from clubledger.operators.frames import union_by_name
from clubledger.operators.intervals import assign_run_numbers
from clubledger.session import run_in_parallel
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable
from clubledger.streaming.base import (
    TableStream,
    expand_day_numbers,
    deduplicate_checkins,
)

GAP_HOURS = 2
_GAP = timedelta(hours=GAP_HOURS)
# Visit state is partitioned by start day. The few visits that last beyond the next day use this sentinel partition.
_ENDLESS = -(10**9)


class VisitSessions(TableStream):
    """Maintains one row per visit: a sequence of a user's check-ins with gaps of less than two hours.

    A state table splits each visit by class type, so that the distinct type count stays exact when visits merge.
    """

    name = "visits"

    def __init__(self, store: TableStore):
        super().__init__(store)
        schema = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, checkins bigint"
        keys = ["user_id", "visit_start", "visit_end"]
        start_day = epoch_day("visit_start")
        partition = F.when(
            epoch_day("visit_end") <= start_day + 1, start_day
        ).otherwise(_ENDLESS)
        self.table = VersionedTable(
            store,
            self.name,
            f"{schema}, class_types int",
            keys,
            epoch_month("visit_start"),
        )
        self.by_class = VersionedTable(
            store,
            f"_state/{self.name}",
            f"{schema}, workout_type string",
            keys,
            partition,
        )

    def updates(self, feed: DataFrame) -> DataFrame:
        return deduplicate_checkins(
            feed.filter(F.col("user_id").isNotNull()).drop("received_at")
        ).drop("message_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        earliest = F.min("checked_in_at")
        latest = F.max("checked_in_at")
        new_segments = batch.groupBy(
            "user_id", _time_slot("checked_in_at").alias("slot"), "workout_type"
        ).agg(
            earliest.alias("visit_start"),
            latest.alias("visit_end"),
            F.count("*").alias("checkins"),
        )
        merge_bounds = batch.groupBy("user_id").agg(
            (earliest - _GAP).alias("after"), (latest + _GAP).alias("until")
        )
        checkin_days = [
            day
            for (day,) in batch.select(epoch_day("checked_in_at")).distinct().collect()
        ]
        reopened_segments = (
            self.by_class.read(
                version,
                {_ENDLESS, *expand_day_numbers(checkin_days, before=2, after=1)},
            )
            .join(merge_bounds, "user_id")
            .filter(
                (F.col("visit_end") > F.col("after"))
                & (F.col("visit_start") < F.col("until"))
            )
            .withColumns(
                {
                    "slot": _time_slot("visit_start"),
                    "stored_as": F.struct(*self.table.keys),
                }
            )
            .drop("after", "until")
        )
        segments = materialize(
            _merge_visit_bounds(union_by_name([new_segments, reopened_segments]))
        )

        stale_keys = segments.select("stored_as.*").dropna()
        keys = self.table.keys
        checkin_count = F.sum("checkins").alias("checkins")
        by_class = segments.groupBy(*keys, "workout_type").agg(checkin_count)
        visits = by_class.groupBy(*keys).agg(
            checkin_count, F.count("workout_type").cast("int").alias("class_types")
        )
        run_in_parallel(
            self.store.spark,
            lambda: self.by_class.upsert(by_class, version, removed=stale_keys),
            lambda: self.table.upsert(visits, version, removed=stale_keys),
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _time_slot(timestamp_col: str) -> Column:
    """Bucket timestamps into slots no longer than the session gap, so a user's check-ins in a slot share a visit."""
    return (
        epoch_day(timestamp_col) * 24
        + F.hour(timestamp_col)
        - F.hour(timestamp_col) % GAP_HOURS
    )


def _merge_visit_bounds(segments: DataFrame) -> DataFrame:
    """Replace each segment's start and end with those of the merged visit it belongs to."""
    slots = segments.groupBy("user_id", "slot").agg(
        F.min("visit_start").alias("first"), F.max("visit_end").alias("last")
    )
    visit_window = Window.partitionBy("user_id", "run")
    visits = assign_run_numbers(
        slots, ["user_id"], "first", "last", F.lit(_GAP)
    ).select(
        "user_id",
        "slot",
        F.min("first").over(visit_window).alias("visit_start"),
        F.max("last").over(visit_window).alias("visit_end"),
    )
    return (
        segments.drop("visit_start", "visit_end")
        .join(visits, ["user_id", "slot"])
        .drop("slot")
    )
