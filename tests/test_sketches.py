"""Sketch estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from clubledger.definitions import definition
from clubledger.sketches import distinct_users, distributions, jobs
from tests.support import connect_duckdb

pytestmark = pytest.mark.usefixtures("scalable_plans")


def close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute("""
        SELECT grain, date_trunc(grain, workout_date)::DATE AS period, branch_id, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM gym_workouts JOIN gym_users USING (user_id))
        GROUP BY grain, period, ROLLUP (branch_id)
    """)
    exact_counts = {row[:3]: row[3:] for row in cursor.fetchall()}
    estimates = jobs.approx_active_users(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        workout_count, user_count = exact_counts[row[:3]]
        assert row.workouts == workout_count and close(
            row.approx_users, user_count, user_count
        )


def test_month_overlap(spark, data_dir):
    users_by_month = {}
    for user_id, month, _ in (
        connect_duckdb(data_dir)
        .execute(definition("core_activity_by_month"))
        .fetchall()
    ):
        if user_id is not None:
            users_by_month.setdefault(month, set()).add(user_id)
    estimates = jobs.approx_month_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in users_by_month for b in users_by_month if a < b
    )
    for row in estimates:
        first_users = users_by_month[row.first_month]
        second_users = users_by_month[row.second_month]
        assert close(row.approx_first_users, len(first_users), len(first_users))
        assert close(
            row.approx_both_users,
            len(first_users & second_users),
            len(first_users | second_users),
        )


def test_lifetime_value_quantiles(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(f"""
        SELECT branch_id, plan, list(ltv) FROM ({definition("core_memberships")}) JOIN gym_users USING (user_id)
        WHERE ltv IS NOT NULL GROUP BY ALL
    """)
    ltv_by_group = {row[:2]: row[2] for row in cursor.fetchall()}
    estimates = jobs.approx_ltv_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(ltv_by_group) * len(distributions.PERCENTILES)
    for row in estimates:
        values = ltv_by_group[row[:2]]
        assert row.memberships == len(values)
        assert (
            sum(value < row.approx_ltv for value in values)
            <= len(values) * (row.percentile + 1) / 100 + 1
        )
        assert (
            sum(value <= row.approx_ltv for value in values)
            >= len(values) * (row.percentile - 1) / 100 - 1
        )


def test_month_overlap_with_saturated_sketches(spark):
    workouts_df = spark.range(1_000_000).selectExpr(
        "if(id < 500000, id, id - 200000) AS user_id",
        "if(id < 500000, DATE '2024-01-05', DATE '2024-03-05') AS workout_date",
    )
    (row,) = distinct_users.estimate_month_overlap(workouts_df).collect()
    assert row.months_apart == 2
    assert close(row.approx_first_users, 500_000, 500_000) and close(
        row.approx_both_users, 200_000, 800_000
    )


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, order):
    # One user has a third of the rows, 100 have 0.2% each, 100 have just under 0.1% each, and the rest appear once.
    user_id_expr = """
        CASE WHEN id < 100000 THEN -1 WHEN id < 160000 THEN (id - 100000) DIV 600
             WHEN id < 189900 THEN 100 + (id - 160000) DIV 299 ELSE id END AS user_id
    """
    workouts_df = (
        spark.range(300_000)
        .repartition(4, F.expr(order))
        .sortWithinPartitions(F.expr(order))
    )
    heavy_hitters = distributions.find_heavy_hitters(
        workouts_df.selectExpr(user_id_expr, "DATE '2024-01-05' AS workout_date")
    ).collect()
    assert sorted(row.user_id for row in heavy_hitters) == list(range(-1, 100))
    for row in heavy_hitters:
        assert row.year_workouts == 300_000
        assert abs(row.approx_workouts - (100_000 if row.user_id == -1 else 600)) <= 300


def test_heavy_users(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute("""
        SELECT year(workout_date) AS year, user_id, count(*) / sum(count(*)) OVER (PARTITION BY year)
        FROM gym_workouts WHERE user_id IS NOT NULL GROUP BY year, user_id
    """)
    exact_shares = {row[:2]: row[2] for row in cursor.fetchall()}
    estimates = jobs.approx_heavy_users(spark, data_dir).collect()
    approx_shares = {
        row[:2]: row.approx_workouts / row.year_workouts for row in estimates
    }
    assert {
        key for key, share in exact_shares.items() if share >= 0.002
    } <= approx_shares.keys()
    assert all(
        exact_shares[key] >= 0.001 and abs(share - exact_shares[key]) <= 0.001
        for key, share in approx_shares.items()
    )
