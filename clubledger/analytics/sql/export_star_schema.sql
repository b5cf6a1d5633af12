WITH covered AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS covered_days,
           first(plan ORDER BY start_date DESC, subscription_id DESC) AS plan
    FROM (
        SELECT *, unnest(generate_series(start_date, least(end_date, DATE '2025-02-28'), INTERVAL 1 DAY)) AS day
        FROM gym_subscriptions
    )
    GROUP BY ALL
),
billed AS (
    SELECT user_id, date_trunc('month', start_date)::DATE AS month, sum(price) AS revenue
    FROM gym_subscriptions GROUP BY ALL
),
trained AS (
    SELECT user_id, date_trunc('month', workout_date)::DATE AS month, count(*) AS workouts
    FROM gym_workouts GROUP BY ALL
)
SELECT user_id, month, branch_id, cohort, plan, ifnull(covered_days, 0)::INT AS covered_days,
       ifnull(workouts, 0) AS workouts, ifnull(revenue, 0)::DECIMAL(20, 2) AS revenue
FROM covered FULL JOIN billed USING (user_id, month) FULL JOIN trained USING (user_id, month)
JOIN gym_users USING (user_id)
LEFT JOIN (SELECT user_id, min(month) AS cohort FROM billed GROUP BY ALL) USING (user_id)
