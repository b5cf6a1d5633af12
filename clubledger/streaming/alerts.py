"""Inactivity alerts for users who have stopped working out."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable
from clubledger.streaming.base import TableStream


class InactivityAlerts(TableStream):
    """Maintains one alert per workout followed by ``idle_days`` of inactivity, with the date the user returned.

    Each user's state is their set of workout dates. It is partially aggregated before the shuffle and bounded by the
    number of calendar days, regardless of workout volume. A batch rewrites only its own users' alerts, which
    retracts or moves an alert when a late-arriving workout falls within its gap.
    """

    name = "inactivity_alerts"

    def __init__(self, store: TableStore, snapshot: date, idle_days: int = 30):
        super().__init__(store)
        self.snapshot = snapshot
        self.idle_days = idle_days
        schema = "user_id bigint, last_workout date, alert_date date, returned_on date"
        self.table = VersionedTable(store, self.name, schema, ["user_id"])

    def updates(self, workouts: DataFrame) -> DataFrame:
        workout_dates = F.sort_array(F.collect_set("workout_date"))
        return (
            workouts.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(workout_dates.alias("days"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        gaps = batch.select(
            "user_id", "days", F.posexplode("days").alias("position", "last_workout")
        ).withColumns(
            {
                "alert_date": F.date_add("last_workout", self.idle_days),
                "returned_on": F.get("days", F.col("position") + 1),
            }
        )
        alerts = gaps.filter(
            F.col("returned_on").isNull() | (F.col("returned_on") > F.col("alert_date"))
        )
        self.table.upsert(alerts, version, removed=batch)

    def result(self) -> DataFrame:
        """Return the alerts as of the snapshot date.

        The table also holds future-dated alerts, so advancing the snapshot raises them without any new input.
        """
        due_alerts = self.table.read().filter(F.col("alert_date") <= self.snapshot)
        return due_alerts.withColumn(
            "returned_on",
            F.when(F.col("returned_on") <= self.snapshot, F.col("returned_on")),
        )
