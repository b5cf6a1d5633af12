-- Each known subscriber in every month from their first through the snapshot's.
SELECT *, date_diff('month', cohort, month)::INT AS cohort_period
FROM (
    SELECT *, unnest(generate_series(cohort, DATE '2025-02-28', INTERVAL 1 MONTH))::DATE AS month
    FROM (
        SELECT user_id, branch_id, date_trunc('month', min(start_date))::DATE AS cohort
        FROM gym_subscriptions JOIN gym_users USING (user_id)
        GROUP BY ALL
    )
)
