"""Project retention with the shifted beta-geometric model (Fader and Hardie, 2007).

Each member has a constant monthly churn probability, drawn from a beta distribution with parameters a and b.
High-risk members churn first, so a cohort's churn rate falls over time.
"""

import sys
from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.warehouse.memberships import memberships

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_PERIOD = 31
MIN_ENDED_MEMBERSHIPS = 30
PARAMETER_RANGE = (0.01, 1000.0)

# Each refinement narrows the search range eightfold, for a final relative precision of about 1e-6.
_GRID_POINTS = 17
_GRID_REFINEMENTS = 8


def fit_retention_curves(
    subscriptions: DataFrame, snapshot: date, periods: int = 60
) -> DataFrame:
    """Estimate the share of each plan's memberships that survive each period, omitting plans with too few churn events.

    Spark aggregates the memberships to counts per plan and duration, then fits each plan with ``applyInPandas``.
    """
    duration_days = F.datediff(F.coalesce("end_date", F.lit(snapshot)), "start_date")
    duration_counts = (
        memberships(subscriptions.dropna(subset=["user_id", "plan"]), snapshot)
        .where(duration_days >= 0)
        .groupBy("plan", F.floor(duration_days / DAYS_PER_PERIOD).alias("length"))
        .agg(F.count("*").alias("memberships"), F.count("end_date").alias("ended"))
    )
    schema = "plan string, period int, memberships bigint, retention double"
    return duration_counts.groupBy("plan").applyInPandas(
        lambda counts: _fit_plan_curve(counts, periods), schema
    )


def _fit_plan_curve(counts: pd.DataFrame, periods: int) -> pd.DataFrame:
    if counts["ended"].sum() < MIN_ENDED_MEMBERSHIPS:
        return pd.DataFrame()
    total = counts["memberships"].sum()
    a, b = _fit_max_likelihood(
        left=np.bincount(counts["length"], counts["ended"]),
        stayed=total - np.bincount(counts["length"], counts["memberships"]).cumsum(),
    )
    period = np.arange(1, periods + 1)
    retention = np.cumprod((b + period - 1) / (a + b + period - 1))
    return pd.DataFrame(
        {
            "plan": counts["plan"][0],
            "period": period,
            "memberships": total,
            "retention": retention,
        }
    )


def _fit_max_likelihood(
    left: np.ndarray, stayed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum likelihood estimates of a and b from per-period counts of churned and retained members."""

    def log_likelihood(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        hazard = a[..., None] / ((a + b)[..., None] + np.arange(len(left)))
        return np.log(hazard) @ left + np.log1p(-hazard) @ stayed

    def optimise_a(b: np.ndarray) -> np.ndarray:
        return _maximise_by_grid_search(
            lambda a: log_likelihood(a, b[..., None]), b.shape
        )

    # The likelihood has a narrow ridge along constant a/b, so use the profile likelihood: re-optimise a for every b.
    b = _maximise_by_grid_search(lambda b: log_likelihood(optimise_a(b), b))
    return optimise_a(b), b


def _maximise_by_grid_search(
    objective: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...] = ()
) -> np.ndarray:
    """Maximise ``objective`` by iteratively refining a log-spaced grid, vectorised over a batch of problems."""
    low, high = (np.full(shape, bound) for bound in PARAMETER_RANGE)
    for _ in range(_GRID_REFINEMENTS):
        grid = np.geomspace(low, high, _GRID_POINTS, axis=-1)
        best_index = objective(grid).argmax(axis=-1, keepdims=True)
        neighbours = np.take_along_axis(
            grid, (best_index + [-1, 1]).clip(0, _GRID_POINTS - 1), axis=-1
        )
        low = neighbours[..., 0]
        high = neighbours[..., 1]
    return np.sqrt(low * high)
