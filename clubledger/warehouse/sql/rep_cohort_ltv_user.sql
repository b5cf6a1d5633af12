-- uses: core_cohorts
SELECT *,
       sum(total_revenue_period) OVER so_far AS cumulative_cohort_revenue,
       (sign(total_revenue_period) * (((200 * abs(total_revenue_period))::HUGEINT + 100 * active_users)
                                      // (200 * active_users)))::DECIMAL(38, 0) AS average_revenue_per_user
FROM (
    SELECT cohort, branch_id, entry.plan, date_diff('month', cohort, start_date)::INT AS cohort_period,
           sum(price)::DECIMAL(30, 2) AS total_revenue_period, count(DISTINCT user_id) AS active_users
    FROM gym_subscriptions JOIN core_cohorts AS entry USING (user_id)
    WHERE start_date >= cohort
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY cohort, branch_id, plan ORDER BY cohort_period)
