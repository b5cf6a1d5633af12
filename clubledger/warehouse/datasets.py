"""Registry of core and reporting datasets, with their names, dependencies and control totals."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from clubledger.sources.inputs import INPUT_TO_STAGING_TABLE, InputReader
from clubledger.sources.scratch import materialize
from clubledger.warehouse import core, memberships, reporting


@dataclass(frozen=True)
class Dataset:
    """A derived dataset. ``control`` is the SQL expression summed as the control total in the build manifest."""

    name: str
    definition: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control: str
    takes_snapshot: bool = False

    @property
    def is_view(self) -> bool:
        return isinstance(self.definition, reporting.SqlView)

    def compute(
        self, read_dataset: Callable[[str], DataFrame], snapshot: date | None = None
    ) -> DataFrame:
        """Read each input by name with ``read_dataset`` and apply the dataset definition."""
        input_dfs = map(read_dataset, self.inputs)
        return (
            self.definition(*input_dfs, snapshot)
            if self.takes_snapshot
            else self.definition(*input_dfs)
        )


_MEMBERSHIP_INPUTS = ("core_memberships", "stg_users", "calendar_months")

# Unpublished intermediate tables. They pre-aggregate workouts so that no other core table or report has to scan them.
TRAINING_MONTHS_DATASET = Dataset(
    "work/training_months", memberships.training_months, ("stg_workouts",), "workouts"
)
WORKOUTS_BY_PLAN = Dataset(
    "work/workouts_by_plan",
    core.workouts_by_plan,
    ("stg_workouts", "core_memberships", "stg_users"),
    "workouts",
)
INTERMEDIATE_DATASETS = (TRAINING_MONTHS_DATASET, WORKOUTS_BY_PLAN)

CORE_DATASETS = (
    Dataset(
        "calendar_months",
        core.calendar_months,
        ("stg_subscriptions",),
        "year",
        takes_snapshot=True,
    ),
    Dataset(
        "core_memberships",
        memberships.memberships,
        ("stg_subscriptions",),
        "ltv",
        takes_snapshot=True,
    ),
    Dataset(
        "core_activity_by_month",
        core.as_activity,
        (TRAINING_MONTHS_DATASET.name,),
        "workouts_done",
    ),
    Dataset(
        "core_active_memberships_monthly",
        core.opening_memberships,
        _MEMBERSHIP_INPUTS,
        "active_memberships",
    ),
    Dataset(
        "core_lost_memberships_monthly",
        core.lost_memberships,
        _MEMBERSHIP_INPUTS,
        "lost_memberships",
    ),
    Dataset(
        "core_active_memberships_during_month",
        core.memberships_during_month,
        _MEMBERSHIP_INPUTS,
        "active_memberships",
    ),
    Dataset(
        "core_cohorts", core.cohorts, ("core_memberships", "stg_users"), "year(cohort)"
    ),
    Dataset(
        "core_mau_monthly",
        core.monthly_active_users,
        (
            TRAINING_MONTHS_DATASET.name,
            *_MEMBERSHIP_INPUTS,
            "core_active_memberships_during_month",
        ),
        "active_users",
    ),
    Dataset(
        "core_cohort_workouts_users",
        core.cohort_workouts,
        ("core_activity_by_month", "core_cohorts"),
        "total_workouts",
    ),
    Dataset(
        "core_active_cohorts_monthly",
        core.active_cohorts,
        ("core_cohorts", "core_memberships", "calendar_months"),
        "active_users",
    ),
)

REPORT_DATASETS = (
    Dataset(
        "rep_cohort_retention",
        reporting.cohort_retention,
        ("core_activity_by_month", "core_cohorts"),
        "cohort_period",
    ),
    Dataset(
        "rep_cohort_ltv_user",
        reporting.cohort_lifetime_value,
        ("stg_subscriptions", "core_cohorts"),
        "cumulative_cohort_revenue",
    ),
    Dataset(
        "rep_churn_monthly",
        reporting.churn_monthly,
        ("core_active_memberships_monthly", "core_lost_memberships_monthly"),
        "churn",
    ),
    Dataset(
        "rep_average_workouts_active_user",
        reporting.workouts_per_active_user,
        (WORKOUTS_BY_PLAN.name, "calendar_months"),
        "avg_workouts",
    ),
    Dataset(
        "rep_cohort_churned_users",
        reporting.cohort_churned_users,
        ("core_cohorts", "core_memberships", "core_active_cohorts_monthly"),
        "users_churned",
    ),
    Dataset(
        "rep_cohort_engagement",
        reporting.cohort_engagement,
        ("core_cohorts", "core_cohort_workouts_users"),
        "avg_workouts_per_initial_user",
    ),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (*INTERMEDIATE_DATASETS, *CORE_DATASETS, *REPORT_DATASETS)
}

# Maps each staging table to the input table that is read in its place.
STAGING_TO_INPUT_TABLE = {
    staging_name: input_name
    for input_name, staging_name in INPUT_TO_STAGING_TABLE.items()
}


def derive_datasets(
    names: Sequence[str], reader: InputReader, snapshot: date
) -> list[DataFrame]:
    """Compute datasets directly from the input tables, materializing shared dependencies once."""
    ref_counts = Counter()
    pending = list(names)
    while pending:
        name = pending.pop()
        ref_counts[name] += 1
        if ref_counts[name] == 1 and name in DATASETS:
            pending += DATASETS[name].inputs

    @cache
    def read_dataset(name: str) -> DataFrame:
        if name in STAGING_TO_INPUT_TABLE:
            return reader.table(STAGING_TO_INPUT_TABLE[name])
        df = DATASETS[name].compute(read_dataset, snapshot)
        return materialize(df) if ref_counts[name] > 1 else df

    return [read_dataset(name) for name in names]
