-- uses: entrant_months
SELECT *,
       (sign(cumulative_revenue) * (((200 * abs(cumulative_revenue))::BIGINT + cohort_size) // (2 * cohort_size))
        * 0.01)::DECIMAL(18, 2) AS ltv_per_user
FROM (
    SELECT cohort, branch_id, cohort_period, count(DISTINCT user_id) AS cohort_size,
           ifnull(sum(price) FILTER (start_date >= month), 0)::DECIMAL(30, 2) AS revenue,
           ifnull(sum(price), 0)::DECIMAL(38, 2) AS cumulative_revenue
    FROM entrant_months JOIN gym_subscriptions USING (user_id)
    WHERE start_date <= last_day(month)
    GROUP BY ALL
)
