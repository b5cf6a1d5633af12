"""User branch history. The initially loaded branch applies until the first change with a non-null branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import minute_key, month_start
from clubledger.operators.frames import union_by_name
from clubledger.operators.joins import detect_hot_keys
from clubledger.operators.timelines import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)


def build_branch_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one versioned row per continuous assignment of a user to a branch.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded on that side.
    """
    assignments = (
        changes.filter(F.col("branch_id").isNotNull())
        .groupBy("user_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by("branch_id", "change_id").alias("branch_id"))
    )
    window_kwargs = {
        "key": "user_id",
        "order": ["valid_from"],
        "block": minute_key("valid_from"),
        "heavy": detect_hot_keys(changes, "user_id"),
    }
    timeline = with_running_aggregates(
        union_by_name([users.select("user_id", "branch_id"), assignments]),
        **window_kwargs,
        before=max_before(F.struct("valid_from", "branch_id")),
    )
    branch_changes = timeline.filter(
        ~F.col("branch_id").eqNullSafe(F.col("before.branch_id"))
    )
    history = with_running_aggregates(
        branch_changes,
        **window_kwargs,
        earlier=sum_before(F.lit(1)),
        valid_to=min_after(F.col("valid_from")),
    )
    version = (F.col("earlier") + 1).cast("int").alias("version")
    return history.select("user_id", version, "branch_id", "valid_from", "valid_to")


def count_checkins_by_branch(
    feed: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count monthly check-ins by the user's branch as of the check-in time.

    The as-of lookup unions check-ins and branch changes into one timeline per user to avoid a range join.
    """
    checkins = (
        feed.filter(F.col("checked_in_at").isNotNull())
        .select("message_id", "user_id", F.col("checked_in_at").alias("moment"))
        .distinct()
    )
    branch_changes = changes.filter(F.col("branch_id").isNotNull()).select(
        "user_id", F.col("changed_at").alias("moment"), "change_id", "branch_id"
    )
    events = (
        union_by_name([checkins, branch_changes])
        .groupBy("user_id", "moment")
        .agg(
            F.count("message_id").alias("checkins"),
            F.max_by("branch_id", "change_id").alias("moved_to"),
        )
    )
    timeline = with_running_aggregates(
        events,
        "user_id",
        ["moment"],
        block=minute_key("moment"),
        heavy=detect_hot_keys(
            feed.select("user_id").union(changes.select("user_id")), "user_id"
        ),
        last_move=max_before(
            F.when(F.col("moved_to").isNotNull(), F.struct("moment", "moved_to"))
        ),
    )
    checkins_per_user = (
        timeline.filter(F.col("checkins") > 0)
        .groupBy(
            "user_id",
            month_start("moment").alias("month"),
            F.coalesce("moved_to", "last_move.moved_to").alias("moved_to"),
        )
        .agg(F.sum("checkins").alias("checkins"))
        .join(
            users.select("user_id", F.col("branch_id").alias("home")), "user_id", "left"
        )
    )
    return checkins_per_user.groupBy(
        "month", F.coalesce("moved_to", "home").alias("branch_id")
    ).agg(
        F.sum("checkins").alias("checkins"),
        F.count_distinct("user_id").alias("users"),
        F.sum(
            F.when(F.col("moved_to") != F.col("home"), F.col("checkins")).otherwise(0)
        ).alias("moved_checkins"),
    )
