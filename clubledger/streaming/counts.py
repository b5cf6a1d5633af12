"""Running counts of check-ins and distinct users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.config import LATE_ARRIVAL_THRESHOLD
from clubledger.functions.dates import hour_start, epoch_month, month_start
from clubledger.functions.numbers import ratio
from clubledger.operators.joins import null_safe_join
from clubledger.session import run_in_parallel
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import RunningTotals, VersionedTable
from clubledger.streaming.base import (
    TableStream,
    deduplicate_checkins,
    deduplicate_stream,
)
from clubledger.streaming.lookups import UserLookup
from clubledger.warehouse.memberships import (
    member_spans,
    member_workouts,
    with_home_branch,
)


class MonthlyActivity(TableStream):
    """Counts check-ins per user and month. Each batch writes only its increments."""

    name = "streamed_activity"
    stores_batch = False

    def __init__(self, store: TableStore):
        super().__init__(store)
        schema = (
            "user_id bigint, activity_month date, workouts_done bigint, "
            "first_checkin timestamp_ntz, last_checkin timestamp_ntz"
        )
        aggregations = {
            "workouts_done": F.sum,
            "first_checkin": F.min,
            "last_checkin": F.max,
        }
        self.table = RunningTotals(
            store, self.name, schema, aggregations, epoch_month("activity_month")
        )

    def updates(self, feed: DataFrame) -> DataFrame:
        return deduplicate_checkins(
            feed.select("message_id", "user_id", "checked_in_at")
        ).select(
            "user_id",
            month_start("checked_in_at").alias("activity_month"),
            F.lit(1).alias("workouts_done"),
            *(
                F.col("checked_in_at").alias(name)
                for name in ("first_checkin", "last_checkin")
            ),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.add(batch, version)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyCheckins(TableStream):
    """Counts on-time check-ins (received within a day), late check-ins and distinct on-time users per hour and branch.

    Each message emits a row keyed by message ID and, if on time, a row keyed only by user and hour.
    Deduplicating these rows makes all three counts additive across batches.
    """

    name = "hourly_checkins"
    _COUNTS = ("on_time", "late", "users")

    def __init__(self, store: TableStore, users: DataFrame, origin: str | None = None):
        super().__init__(store)
        self.users = UserLookup(
            store, self.name, users.select("user_id", "branch_id"), origin
        )
        schema = "hour_start timestamp_ntz, branch_id bigint, on_time bigint, late bigint, users bigint"
        aggregations = dict.fromkeys(self._COUNTS, F.sum)
        self.table = RunningTotals(
            store, self.name, schema, aggregations, epoch_month("hour_start")
        )

    def updates(self, feed: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.col("checked_in_at") + LATE_ARRIVAL_THRESHOLD
        message_key = F.struct(
            F.when(is_late, "late").otherwise("on_time").alias("adds_to"), "message_id"
        )
        user_key = F.struct(
            F.lit("users").alias("adds_to"),
            F.lit(None).cast("bigint").alias("message_id"),
        )
        dedup_keys = F.when(
            is_late | F.col("user_id").isNull(), F.array(message_key)
        ).otherwise(F.array(message_key, user_key))
        metric_rows = feed.filter(F.col("checked_in_at").isNotNull()).select(
            hour_start("checked_in_at").alias("hour_start"),
            "user_id",
            F.inline(dedup_keys),
        )
        return deduplicate_stream(metric_rows)

    def apply(self, batch: DataFrame, version: int) -> None:
        user_counts = batch.groupBy("hour_start", "user_id").agg(
            *(F.count_if(F.col("adds_to") == name).alias(name) for name in self._COUNTS)
        )
        self.table.add(
            with_home_branch(user_counts, self.users.near(batch), "left"), version
        )

    def result(self) -> DataFrame:
        return self.table.read()


class MonthlyActiveUsers(TableStream):
    """Counts active members and their workouts per month, branch and plan.

    Each batch is aggregated to one row per user and day before joining to memberships, which a stream-static join
    can't do. A state table tracks the users already counted in each month, and a batch reads only its own months.
    """

    name = "monthly_active_users"
    stores_batch = False

    def __init__(
        self,
        store: TableStore,
        subscriptions: DataFrame,
        users: DataFrame,
        snapshot: date,
        origin: str | None = None,
    ):
        super().__init__(store)
        spans = member_spans(
            subscriptions, users.select("user_id", "branch_id"), snapshot
        ).drop("ltv")
        self.spans = UserLookup(
            store, self.name, spans, origin and f"{origin} {snapshot}"
        )
        schema = "month date, branch_id bigint, plan string, active_users bigint, total_workouts bigint"
        month_partition = epoch_month("month")
        aggregations = {"active_users": F.sum, "total_workouts": F.sum}
        self.table = RunningTotals(
            store, self.name, schema, aggregations, month_partition
        )
        schema = "month date, plan string, user_id bigint"
        self.counted = VersionedTable(
            store, f"_state/{self.name}", schema, partition=month_partition
        )

    def updates(self, workouts: DataFrame) -> DataFrame:
        return workouts.select("user_id", "workout_date")

    def apply(self, batch: DataFrame, version: int) -> None:
        months, spans = run_in_parallel(
            self.store.spark,
            lambda: self.counted.partitions_of(
                batch.withColumnRenamed("workout_date", "month")
            ),
            lambda: self.spans.near(batch),
        )
        counted = self.counted.read(version, months).join(
            batch.select("user_id").distinct(), "user_id", "left_semi"
        )
        seen_users = counted.withColumn("seen", F.lit(True))
        activity = materialize(
            null_safe_join(
                member_workouts(batch, spans), seen_users, self.counted.columns, "left"
            )
        )
        is_new = F.col("seen").isNull()
        increments = activity.withColumns(
            {"active_users": is_new.cast("bigint"), "total_workouts": F.col("workouts")}
        )
        run_in_parallel(
            self.store.spark,
            lambda: self.counted.upsert(activity.filter(is_new), version),
            lambda: self.table.add(increments, version),
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "avg_workouts", ratio("total_workouts", "active_users")
        )
