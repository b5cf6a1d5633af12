"""Row-level comparison of the reports in two warehouses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.operators.frames import union_by_name
from clubledger.plans.layers import Warehouse
from clubledger.session import run_in_parallel
from clubledger.sources.store import TableStore
from clubledger.warehouse.core import COHORT_KEYS, MONTHLY_KEYS

_BY_COHORT = ("cohort", [*COHORT_KEYS, "cohort_period"])

# For each report: the period column that its diff counts are grouped by, and the key columns that identify a row.
REPORT_KEYS = {
    "rep_churn_monthly": ("month", MONTHLY_KEYS),
    "rep_average_workouts_active_user": ("month", MONTHLY_KEYS),
    "rep_cohort_retention": ("cohort", ["user_id", "plan", "activity_month"]),
    "rep_cohort_ltv_user": _BY_COHORT,
    "rep_cohort_churned_users": _BY_COHORT,
    "rep_cohort_engagement": _BY_COHORT,
}


def compare_reports(old: Warehouse, new: Warehouse, store: TableStore) -> DataFrame:
    """Write each report's :func:`diff_rows` result to ``differences/<name>`` and return change counts per period."""

    def compare_report(name: str) -> DataFrame:
        (period, keys), new_report = REPORT_KEYS[name], new.read(name)
        diff = store.write(
            f"differences/{name}",
            diff_rows(old.read(name), new_report, [period, *keys]),
        )
        change = F.col("change")
        return (
            union_by_name([diff.select(period, "change"), new_report.select(period)])
            .groupBy(F.lit(name).alias("table_name"), F.col(period).alias("period"))
            .agg(
                *(
                    F.count_if(change == change_type).alias(change_type)
                    for change_type in ("added", "removed", "changed")
                ),
                (F.count_if(change.isNull()) - F.count_if(change != "removed")).alias(
                    "unchanged"
                ),
            )
        )

    return union_by_name(
        run_in_parallel(
            store.spark, *(partial(compare_report, name) for name in REPORT_KEYS)
        )
    )


def diff_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` rows, with non-key columns in ``old`` and ``new`` structs.

    The keys must be unique on each side. Comparison is null-safe for both keys and values.
    """
    keys = list(dict.fromkeys(keys))
    values = F.struct(*(column for column in new.columns if column not in keys))
    unioned = union_by_name(
        [old.select(*keys, values.alias("old")), new.select(*keys, values.alias("new"))]
    )
    paired = unioned.groupBy(*keys).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    )
    before, after = F.col("old"), F.col("new")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before != after, "changed")
    )
    return paired.select(*keys, change.alias("change"), "old", "new").filter(
        F.col("change").isNotNull()
    )
