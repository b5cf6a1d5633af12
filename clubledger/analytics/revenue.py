"""Revenue analysis: monthly revenue bridge, revenue retention and revenue recognition."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import (
    explode_range,
    from_epoch_month,
    epoch_month,
    month_start,
)
from clubledger.functions.numbers import to_money, percent, ratio
from clubledger.operators.joins import salted_join
from clubledger.operators.timelines import month_over_month
from clubledger.warehouse.memberships import billed_by_month, with_home_branch


def compute_revenue_bridge(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Break down each branch's monthly change in billed revenue by movement type. A net refund counts as 0."""
    user_revenue = with_home_branch(
        billed_by_month(subscriptions).filter(F.col("amount") > 0), users
    )
    amount = F.col("amount")
    prev_amount = F.col("previous")
    is_first = F.col("is_first")
    is_retained = (amount > 0) & (prev_amount > 0)
    components = {
        "previous_revenue": prev_amount,
        "new_revenue": F.when(is_first, amount),
        "returning_revenue": F.when(~is_first & (prev_amount == 0), amount),
        "expansion": F.when(is_retained & (amount > prev_amount), amount - prev_amount),
        "contraction": F.when(
            is_retained & (amount < prev_amount), prev_amount - amount
        ),
        "lost_revenue": F.when(amount == 0, prev_amount),
        "revenue": amount,
    }
    return (
        month_over_month(user_revenue, "user_id", "amount")
        .filter(F.col("month") <= snapshot)
        .groupBy("month", "branch_id")
        .agg(
            *(
                to_money(F.sum(component)).alias(name)
                for name, component in components.items()
            )
        )
    )


def compute_revenue_retention(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute revenue retention per month and branch, for users who paid in the same month a year earlier.

    Net retention includes all their current revenue. Gross retention caps each user at their prior-year amount.
    Comparing the same calendar month aligns annual bills with their renewals. A net refund counts as 0.
    """
    user_revenue = with_home_branch(
        billed_by_month(subscriptions).filter(F.col("amount") > 0), users
    )
    next_year_window = (
        Window.partitionBy("user_id").orderBy(epoch_month("month")).rangeBetween(12, 12)
    )
    return (
        user_revenue.withColumn(
            "later", F.zeroifnull(F.max("amount").over(next_year_window))
        )
        .groupBy(F.add_months("month", 12).alias("month"), "branch_id")
        .agg(
            F.count("*").alias("base_users"),
            F.count_if(F.col("later") > 0).alias("retained_users"),
            to_money(F.sum("amount")).alias("base_revenue"),
            to_money(F.sum("later")).alias("retained_revenue"),
            percent("sum(later)", "sum(amount)").alias("net_retention"),
            percent("sum(least(later, amount))", "sum(amount)").alias(
                "gross_retention"
            ),
        )
        .filter(F.col("month") <= snapshot)
    )


def compute_revenue_recognition(
    subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute billed and earned revenue per month, branch and plan, prorating each bill by day.

    The rounding difference is allocated to the bill's last month, so earned and billed totals reconcile to the cent.
    A bill with a missing or invalid end date is recognised in full on its start date.
    """
    priced_bills = subscriptions.filter(F.col("price").isNotNull())
    # Bills with the same terms are prorated identically, so group them and explode each group into months only once.
    bill_groups = (
        salted_join(
            priced_bills, users.select("user_id", "branch_id"), ["user_id"], "left"
        )
        .groupBy(
            "branch_id",
            "plan",
            "price",
            "start_date",
            F.greatest("start_date", "end_date").alias("end_date"),
        )
        .agg(F.count("*").alias("bills"))
    )
    allocations = (
        bill_groups.withColumn(
            "number", explode_range(epoch_month("start_date"), epoch_month("end_date"))
        )
        .withColumn("month", from_epoch_month("number"))
        .withColumn(
            "days",
            F.datediff(
                F.least("end_date", F.last_day("month")),
                F.greatest("start_date", "month"),
            )
            + 1,
        )
        .withColumn(
            "share",
            ratio("price * days", "datediff(end_date, start_date) + 1", precision=10),
        )
        .withColumn(
            "billed",
            F.when(F.col("month") <= F.col("start_date"), F.col("price")).otherwise(0),
        )
    )
    # Book the full price to the last month and subtract each month's share, leaving the rounding difference there.
    monthly_entry = F.struct("month", "billed", F.col("share").alias("earned"))
    adjustment_entry = F.struct(
        month_start("end_date").alias("month"),
        F.lit(0).alias("billed"),
        (F.col("billed") - F.col("share")).alias("earned"),
    )
    return (
        allocations.select(
            "branch_id",
            "plan",
            "bills",
            F.inline(F.array(monthly_entry, adjustment_entry)),
        )
        .groupBy("month", "branch_id", "plan")
        .agg(
            *(
                to_money(F.sum(F.col(name) * F.col("bills"))).alias(name)
                for name in ("billed", "earned")
            )
        )
    )
