"""The workout table and its monthly counts under the door feed. Both are partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.feeds.changes import Quarantine
from clubledger.functions.dates import epoch_month, month_start, time_of_day
from clubledger.operators.frames import distinct_months
from clubledger.operators.joins import hint_shuffle_if_large, null_safe_join
from clubledger.operators.keys import with_dense_keys
from clubledger.session import run_in_parallel
from clubledger.sources.merged import INPUT_TO_MERGED_TABLE, seed_marker_path
from clubledger.sources.schemas import WORKOUTS_SCHEMA, column_names
from clubledger.sources.scratch import materialize
from clubledger.sources.store import MissingTableError, TableStore
from clubledger.warehouse import rules
from clubledger.warehouse.core import activity_by_month

_WORKOUT_COLUMNS = [field.name for field in rules.WORKOUT_FIELDS]


class StoredWorkouts:
    """An append-only workout table whose ids only ever rise."""

    name = INPUT_TO_MERGED_TABLE["gym_workouts"]

    def __init__(self, store: TableStore):
        self.store = store
        self.quarantine = Quarantine(store, "checkin_feed", "message_id")
        self._seeded = seed_marker_path(store, self.name)

    def seed(self, workouts: DataFrame) -> None:
        """Store the initial workouts, unless that has been done."""
        if not self._seeded.read_json():
            self.store.save(self.name, with_month(workouts), "month")
            self._seeded.write_json(True)

    def append(self, feed: DataFrame, users: DataFrame) -> DataFrame:
        """Append the valid check-ins that the table lacks, quarantine the invalid ones, and return the new rows.

        A workout is recognised by its content and not by its message. So redelivery, a second run, and a run after
        a partly committed one all append nothing twice. Only the months that the feed touches are compared.
        """
        new, highest_id = new_workouts(feed, self.read(), users, self.quarantine)
        self.store.append(self.name, with_month(new), "month")
        return (
            self.read()
            .filter(F.col("workout_id") > highest_id)
            .select(*column_names(WORKOUTS_SCHEMA))
        )

    def read(self) -> DataFrame:
        if not self._seeded.read_json():
            raise MissingTableError(
                f"Missing or incomplete in {self.store.root}: {self.name}"
            )
        return self.store.scan(self.name, f"{WORKOUTS_SCHEMA}, month date")


class MonthlyActivityTable:
    """Workouts per user and month, with a note of the highest workout id that has been counted."""

    name = "activity_by_month"

    def __init__(self, workouts: StoredWorkouts):
        self.workouts = workouts
        self.store = workouts.store
        self._progress = self.store.root / "_progress" / f"{self.name}.json"

    def seed(self) -> None:
        """Count all stored workouts, unless that has been done."""
        if self._progress.read_json() is None:
            workouts = self.workouts.read()
            self.store.save(self.name, activity_by_month(workouts), "activity_month")
            self._progress.write_json(
                {"counted_through": _get_max_workout_id(workouts)}
            )

    def refresh(self) -> DataFrame:
        """Rewrite the months that have gained workouts, and return the counts that changed.

        Those months are counted afresh from the workouts, both as they were and as they are. Repeating an
        interrupted refresh therefore stores and returns what a clean one would have.
        """
        workouts = self.workouts.read()
        is_counted = (
            F.col("workout_id") <= self._progress.read_json()["counted_through"]
        )
        highest_by_month = dict(
            workouts.filter(~is_counted)
            .groupBy(epoch_month("month"))
            .max("workout_id")
            .collect()
        )
        recounted = materialize(
            workouts.filter(epoch_month("month").isin(list(highest_by_month)))
            .groupBy("user_id", F.col("month").alias("activity_month"))
            .agg(
                F.count_if(is_counted).alias("workouts_before"),
                F.count("*").alias("workouts_done"),
            )
        )
        if highest_by_month:
            self.store.replace_partitions(
                self.name, recounted.drop("workouts_before"), "activity_month"
            )
            self._progress.write_json(
                {"counted_through": max(highest_by_month.values())}
            )
        return recounted.filter(F.col("workouts_before") != F.col("workouts_done"))

    def read(self) -> DataFrame:
        if self._progress.read_json() is None:
            raise MissingTableError(
                f"Missing or incomplete in {self.store.root}: {self.name}"
            )
        return self.store.scan(
            self.name, "user_id bigint, workouts_done bigint, activity_month date"
        )


def with_month(workouts: DataFrame) -> DataFrame:
    return workouts.withColumn("month", month_start("workout_date"))


def new_workouts(
    feed: DataFrame, stored: DataFrame, users: DataFrame, quarantine: Quarantine
) -> tuple[DataFrame, int]:
    """The valid check-ins that the ``stored`` workouts lack, under new ids, and the highest id before those.

    ``stored`` has a ``month`` column, by which it is narrowed to the feed's months. Invalid messages are quarantined.
    """
    typed = feed.withColumns(
        {
            "workout_date": F.col("checked_in_at").cast("date"),
            "workout_time": time_of_day("checked_in_at"),
        }
    )
    checked = materialize(
        rules.validate_user_ids(
            rules.validate_typed_rows(typed, rules.WORKOUT_FIELDS), users
        )
    )
    arrived = checked.filter(rules.is_clean(rules.WORKOUT_FIELDS)).select(
        *_WORKOUT_COLUMNS
    )

    def find_missing() -> DataFrame:
        months = distinct_months(arrived, "workout_date")
        present = (
            stored.filter(epoch_month("month").isin(months))
            .select(*_WORKOUT_COLUMNS)
            .distinct()
        )
        return materialize(
            null_safe_join(
                arrived.distinct(),
                hint_shuffle_if_large(present, "merge"),
                _WORKOUT_COLUMNS,
                "left_anti",
            )
        )

    missing, highest_id, _ = run_in_parallel(
        feed.sparkSession,
        find_missing,
        lambda: _get_max_workout_id(stored),
        lambda: quarantine.add(checked, rules.WORKOUT_FIELDS),
    )
    return with_dense_keys(missing, "workout_id", after=highest_id), highest_id


def _get_max_workout_id(workouts: DataFrame) -> int:
    return workouts.select(F.zeroifnull(F.max("workout_id"))).first()[0]
