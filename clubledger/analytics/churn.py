"""Churn analysis: monthly membership roll-forward and churn by member demographics and behaviour."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.config import PLANS
from clubledger.functions.dates import explode_range, from_epoch_month, epoch_month
from clubledger.functions.numbers import percent
from clubledger.operators.intervals import monthly_roll_forward
from clubledger.operators.joins import null_safe_join
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.warehouse.core import MONTHLY_KEYS, activity_by_month
from clubledger.warehouse.memberships import (
    memberships_as_of,
    covers_day,
    member_spans,
    memberships,
)

PLAN_SWITCH_WINDOW_DAYS = 30


def membership_roll_forward(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Count opening, joined, lost and closing memberships per month, branch and plan."""
    spans = member_spans(subscriptions, users, snapshot)
    return monthly_roll_forward(
        spans, ["branch_id", "plan"], "start_date", "end_date", snapshot
    )


def compute_churn_by_demographics(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute monthly churn by gender and age group. A null in either column marks a subtotal over that column."""
    spans = member_spans(subscriptions, users, snapshot)
    grouping_sets = [
        ["month", "gender", "age_group"],
        ["month", "gender"],
        ["month", "age_group"],
        ["month"],
    ]
    return _with_churn_rate(
        monthly_roll_forward(
            spans, ["gender", "age_group"], "start_date", "end_date", snapshot
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("opening").alias("opening"), F.sum("lost").alias("lost"))
    )


def compute_churn_net_of_switches(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute monthly churn per branch and plan, along with ``exit_churn``, which excludes plan switches.

    A lost membership counts as ``switched`` if the user's bill for another plan covers any of the 30 days after it
    ends. Refunds provide no coverage, and an open-ended bill ends with its membership. If the user kept paying but
    either plan is not in ``PLANS``, the switch cannot be confirmed: the membership counts as ``unknown_plan`` and
    remains in exit churn.
    """
    spans = materialize(
        member_spans(subscriptions, users.select("user_id", "branch_id"), snapshot)
    )
    paid_periods = (
        subscriptions.filter(covers_day("start_date") & (F.zeroifnull("price") >= 0))
        .groupBy("user_id", "plan", F.col("start_date").alias("paid_from"))
        .agg(
            F.max("end_date").alias("paid_to"),
            F.bool_or(F.col("end_date").isNull()).alias("is_open"),
        )
    )
    paid_to = F.when(
        F.col("is_open"), F.coalesce("end_date", F.lit(date.max))
    ).otherwise(F.col("paid_to"))
    bills = null_safe_join(paid_periods, spans, ["user_id", "plan"]).select(
        "user_id",
        F.col("plan").alias("other_plan"),
        "paid_from",
        paid_to.alias("paid_to"),
    )
    overlap_start = F.greatest("paid_from", F.date_add("end_date", 1))
    overlap_end = F.least("paid_to", F.date_add("end_date", PLAN_SWITCH_WINDOW_DAYS))
    has_other_plan = (
        ~F.col("other_plan").eqNullSafe(F.col("plan"))
        & F.col("paid_from").isNotNull()
        & (overlap_start <= overlap_end)
    )
    both_plans_known = F.col("plan").isin(*PLANS) & F.col("other_plan").isin(*PLANS)
    switch_status = F.when(
        F.bool_or(has_other_plan & both_plans_known), "switched"
    ).when(F.bool_or(has_other_plan), "unknown_plan")
    classified_spans = (
        spans.join(bills, "user_id", "left")
        .groupBy("user_id", "branch_id", "plan", "start_date", "end_date")
        .agg(switch_status.alias("sequel"))
    )
    monthly_counts = (
        monthly_roll_forward(
            classified_spans,
            ["branch_id", "plan", "sequel"],
            "start_date",
            "end_date",
            snapshot,
        )
        .groupBy(*MONTHLY_KEYS)
        .agg(
            F.sum("opening").alias("opening"),
            F.sum("lost").alias("lost"),
            *(
                F.sum(
                    F.when(F.col("sequel") == status, F.col("lost")).otherwise(0)
                ).alias(status)
                for status in ("switched", "unknown_plan")
            ),
        )
    )
    return _with_churn_rate(monthly_counts).withColumn(
        "exit_churn", percent("lost - switched", "opening")
    )


def build_at_risk_months(
    spans: DataFrame, workouts: DataFrame, snapshot: date
) -> DataFrame:
    """Return one row per membership and active month after its start month, up to the snapshot month.

    Each row has the ``tenure`` in months, the user's workout count for the previous month (``recent_workouts``),
    and whether the membership ``ends`` in that row's month.
    """
    first_month = epoch_month("start_date")
    last_month = epoch_month(F.coalesce("end_date", F.lit(snapshot)))
    at_risk_months = spans.withColumn(
        "number", explode_range(first_month + 1, last_month)
    ).select(
        "user_id",
        "plan",
        from_epoch_month("number").alias("month"),
        (F.col("number") - first_month).alias("tenure"),
        (F.col("end_date").isNotNull() & (F.col("number") == last_month)).alias("ends"),
    )
    prev_month_activity = activity_by_month(workouts).select(
        "user_id",
        F.add_months("activity_month", 1).alias("month"),
        F.col("workouts_done").alias("recent_workouts"),
    )
    return at_risk_months.join(
        prev_month_activity, ["user_id", "month"], "left"
    ).fillna(0, ["recent_workouts"])


def compute_churn_by_engagement(
    subscriptions: DataFrame, workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute monthly churn per plan and engagement band (0, 1-3, 4-7 or 8+ workouts in the previous month)."""
    spans = memberships(subscriptions, snapshot).join(users, "user_id", "left_semi")
    workout_count = F.col("recent_workouts")
    band = (
        F.when(workout_count == 0, "none")
        .when(workout_count <= 3, "low")
        .when(workout_count <= 7, "medium")
        .otherwise("high")
    )
    return _with_churn_rate(
        build_at_risk_months(spans, workouts, snapshot)
        .groupBy("month", "plan", band.alias("band"))
        .agg(F.count("*").alias("opening"), F.count_if("ends").alias("lost"))
    )


def compute_churn_as_of(
    subscriptions: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Compute monthly churn history per plan as of each date in ``snapshots``, in a single pass over the bills.

    A returning member extends their earlier membership, so a later snapshot shows less churn for the same month.
    """
    end_dates_by_snapshot = [
        F.struct(
            F.lit(snapshot).alias("snapshot_date"),
            F.max(F.when(F.col("start_date") <= snapshot, F.col("end_date"))).alias(
                "end_date"
            ),
        )
        for snapshot in sorted(set(snapshots))
    ]
    snapshot_spans = (
        subscriptions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "plan")
        .agg(
            F.min("start_date").alias("start_date"),
            F.array(*end_dates_by_snapshot).alias("known_ends"),
        )
        .select("plan", "start_date", F.inline("known_ends"))
        .filter(F.col("start_date") <= F.col("snapshot_date"))
    )
    # A membership that ends before it starts never appears in the opening count, but still counts as lost.
    effective_start = F.least("start_date", "end_date")
    history = monthly_roll_forward(
        memberships_as_of(snapshot_spans, "snapshot_date"),
        ["snapshot_date", "plan"],
        effective_start,
        "end_date",
        "snapshot_date",
    )
    return _with_churn_rate(
        history.select("snapshot_date", "month", "plan", "opening", "lost")
    )


def backfill_churn_snapshots(
    subscriptions: DataFrame, snapshots: Sequence[date], store: TableStore
) -> DataFrame:
    """Overwrite only the partitions for ``snapshots`` with :func:`compute_churn_as_of` results and return them."""
    table = "churn_snapshots"
    history = materialize(compute_churn_as_of(subscriptions, snapshots))
    store.replace_partitions(table, history, "snapshot_date")
    written_snapshots = {
        row.snapshot_date
        for row in history.select("snapshot_date").distinct().collect()
    }
    for snapshot in set(snapshots) - written_snapshots:
        partition_path = f"{table}/snapshot_date={snapshot}"
        if (store.root / partition_path).exists():
            store.write(partition_path, history.drop("snapshot_date").limit(0))
    stored_history = store.read(table, history.schema)
    return stored_history.filter(F.col("snapshot_date").isin(*snapshots)).select(
        *history.columns
    )


def _with_churn_rate(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("opening") > 0).withColumn(
        "churn", percent("lost", "opening")
    )
