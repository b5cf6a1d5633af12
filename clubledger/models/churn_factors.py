"""Estimate the drivers of membership churn with a discrete-time hazard model."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.analytics.churn import build_at_risk_months
from clubledger.config import PLANS
from clubledger.sources.scratch import materialize
from clubledger.warehouse.memberships import memberships

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


def churn_odds_ratios(
    subscriptions: DataFrame, workouts: DataFrame, snapshot: date
) -> DataFrame:
    """Estimate monthly churn odds ratios for plan, log tenure and log recent workouts.

    The cheapest plan is the reference category. Membership months are pre-aggregated by feature values, so the
    fit iterates over a table that barely grows with the number of members.
    """
    spans = memberships(
        subscriptions.filter(F.col("user_id").isNotNull() & F.col("plan").isin(*PLANS)),
        snapshot,
    )
    terms = {
        "intercept": F.lit(1.0),
        **{
            f"plan_{plan.lower()}": (F.col("plan") == plan).cast("double")
            for plan in PLANS[1:]
        },
        "log_tenure": F.log("tenure"),
        "log_workouts": F.log1p("recent_workouts"),
    }
    counts = materialize(
        build_at_risk_months(spans, workouts, snapshot)
        .groupBy("plan", "tenure", "recent_workouts")
        .agg(F.count("*").alias("trials"), F.count_if("ends").alias("events"))
        .withColumns(terms)
    )
    odds_ratios = (
        F.struct(
            F.lit(term).alias("term"), F.lit(math.exp(coefficient)).alias("odds_ratio")
        )
        for term, coefficient in zip(
            terms, fit_ridge_logistic(counts, list(terms)), strict=True
        )
    )
    total = counts.select(F.zeroifnull(F.sum("trials")).alias("observations"))
    return total.select(F.inline(F.array(*odds_ratios)), "observations")


def fit_ridge_logistic(counts: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Fit an L2-regularised logistic regression of ``events`` out of ``trials`` and return the coefficients.

    The penalty is half the sum of all squared coefficients. Spark ML never penalises the intercept, so this uses
    Newton's method with one Spark aggregation per iteration.
    """
    coefs = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            counts, terms, coefs + step
        )
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefs = coefs + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _TOLERANCE:
            return coefs + step
    raise RuntimeError(f"The logistic fit did not converge in {_MAX_ITERATIONS} passes")


def _compute_loss_and_derivatives(
    counts: DataFrame, terms: Sequence[str], coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    n_terms = len(terms)
    # Pass the coefficients as one array literal so that Spark reuses its generated code across iterations.
    products = F.zip_with(
        F.array(*terms),
        F.lit(coefs.tolist()),
        lambda term, coefficient: term * coefficient,
    )
    scored = counts.withColumn(
        "score", F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    )
    exprs = [
        "trials * (greatest(score, 0) + log1p(exp(-abs(score)))) - events * score",
        *(f"(trials * chance - events) * {term}" for term in terms),
        *(
            f"trials * chance * (1 - chance) * {row} * {column}"
            for row in terms
            for column in terms
        ),
    ]
    totals = scored.withColumn("chance", F.expr("1 / (1 + exp(-score))")).selectExpr(
        *(f"zeroifnull(sum({expr}))" for expr in exprs)
    )
    loss, gradient, hessian = np.split(np.array(totals.first()), [1, 1 + n_terms])
    return (
        loss[0] + coefs @ coefs / 2,
        gradient + coefs,
        hessian.reshape(n_terms, n_terms) + np.eye(n_terms),
    )
