"""Matching of new bills to subsequent check-ins."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import epoch_day, minute_key
from clubledger.operators.frames import union_by_name
from clubledger.operators.joins import detect_hot_keys, salted_join
from clubledger.operators.timelines import (
    min_after,
    sum_before,
    with_running_aggregates,
)
from clubledger.session import run_in_parallel
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable
from clubledger.streaming.base import (
    TableStream,
    expand_day_numbers,
    deduplicate_stream,
)

FIRST_WEEK = timedelta(days=7)
_BILL_COLUMNS = ["change_id", "subscription_id", "user_id", "changed_at"]


class RenewalActivation(TableStream):
    """Counts the user's check-ins in the seven days from each new bill, regardless of arrival order.

    A stream-stream join would emit every pair of a bill and a check-in, which is quadratic for a shared account.
    Instead, both streams are stored partitioned by day, and a batch recomputes only the bills whose week it overlaps.
    """

    name = "renewal_activation"

    def __init__(self, store: TableStore):
        super().__init__(store)
        schema = (
            "change_id bigint, subscription_id bigint, user_id bigint, changed_at timestamp_ntz, "
            "checkins bigint, first_checkin timestamp_ntz"
        )
        self.table = VersionedTable(
            store,
            self.name,
            schema,
            ["change_id", "changed_at"],
            epoch_day("changed_at"),
        )
        schema = "user_id bigint, moment timestamp_ntz"
        self.checkins = VersionedTable(
            store, f"_state/{self.name}", schema, partition=epoch_day("moment")
        )

    def updates(self, changes: DataFrame, feed: DataFrame) -> DataFrame:
        bills = changes.filter(F.col("op") == "insert").select(*_BILL_COLUMNS)
        checkins = feed.select(
            "message_id", "user_id", F.col("checked_in_at").alias("moment")
        ).dropna()
        return deduplicate_stream(
            union_by_name([bills, checkins]).filter(F.col("user_id").isNotNull())
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_checkins = batch.filter(F.col("message_id").isNotNull())
        checkin_days, _ = run_in_parallel(
            self.store.spark,
            lambda: self.checkins.partitions_of(new_checkins),
            lambda: self.checkins.upsert(new_checkins, version),
        )

        time_ranges = new_checkins.groupBy("user_id").agg(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        )
        stored_bills = self.table.read(
            version, expand_day_numbers(checkin_days, before=FIRST_WEEK.days, after=0)
        )
        affected_bills = salted_join(stored_bills, time_ranges, ["user_id"]).filter(
            (F.col("changed_at") <= F.col("last"))
            & (F.col("first") < F.col("changed_at") + FIRST_WEEK)
        )
        bills = materialize(
            batch.filter(F.col("change_id").isNotNull())
            .select(*_BILL_COLUMNS)
            .union(affected_bills.select(*_BILL_COLUMNS))
        )
        window_days = expand_day_numbers(
            self.table.partitions_of(bills), before=0, after=FIRST_WEEK.days
        )
        billed_users = bills.select("user_id").distinct()
        checkins = salted_join(
            self.checkins.read(partitions=window_days),
            billed_users,
            ["user_id"],
            "left_semi",
        )
        self.table.upsert(
            with_checkins_after_bills(bills, checkins, FIRST_WEEK), version
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("changed_at")


def with_checkins_after_bills(
    bills: DataFrame, checkins: DataFrame, period: timedelta
) -> DataFrame:
    """Add to each bill its user's check-in count and first check-in within ``[changed_at, changed_at + period)``.

    The count is the difference between the user's running totals at the two bounds of the period.
    """
    period_end = F.col("changed_at") + period
    bounds = bills.select(
        "*", F.posexplode(F.array("changed_at", period_end)).alias("closing", "moment")
    )
    events = union_by_name([checkins, bounds.select("user_id", "moment", "closing")])
    event_counts = events.groupBy("user_id", "moment").agg(
        F.count_if(F.col("closing").isNull()).alias("arrivals"),
        F.count("closing").alias("edges"),
    )
    checkin_time = F.when(F.col("arrivals") > 0, F.col("moment"))
    timeline = with_running_aggregates(
        event_counts,
        "user_id",
        ["moment"],
        block=minute_key("moment"),
        heavy=detect_hot_keys(events, "user_id"),
        so_far=sum_before(F.col("arrivals")),
        later=min_after(checkin_time),
    )
    totals_at_bounds = timeline.filter(F.col("edges") > 0).select(
        "user_id",
        "moment",
        "so_far",
        F.coalesce(checkin_time, "later").alias("next_checkin"),
    )
    return (
        salted_join(bounds, totals_at_bounds, ["user_id", "moment"])
        .groupBy(*bills.columns)
        .agg(
            F.sum(
                F.when(F.col("closing") == 1, F.col("so_far")).otherwise(
                    -F.col("so_far")
                )
            ).alias("checkins"),
            F.min(
                F.when(F.col("next_checkin") < period_end, F.col("next_checkin"))
            ).alias("first_checkin"),
        )
    )
