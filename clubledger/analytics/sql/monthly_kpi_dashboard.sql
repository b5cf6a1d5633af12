-- uses: member_months
WITH used AS (
    SELECT *, (SELECT count(*) FROM gym_workouts AS w
               WHERE w.user_id = held.user_id
                 AND workout_date BETWEEN greatest(start_date, month) AND least(end_date, last_day(month))) AS workouts
    FROM member_months AS held
    WHERE plan IS NOT NULL
),
billed AS (
    SELECT date_trunc('month', start_date)::DATE AS month, branch_id, plan, sum(price) AS amount
    FROM gym_subscriptions JOIN gym_users USING (user_id)
    GROUP BY ALL
)
SELECT month, branch_id, plan, count(*) AS memberships,
       count(*) FILTER (carried_in) AS opening, count(*) FILTER (ends) AS lost,
       ((20000 * lost + opening) // nullif(2 * opening, 0) * 0.01)::DECIMAL(18, 2) AS churn,
       sum(workouts)::BIGINT AS total_workouts, count(*) FILTER (workouts > 0) AS active_users,
       ((200 * total_workouts + active_users) // nullif(2 * active_users, 0) * 0.01)::DECIMAL(18, 2) AS avg_workouts,
       ifnull(any_value(amount), 0)::DECIMAL(30, 2) AS revenue
FROM used LEFT JOIN billed USING (month, branch_id, plan)
GROUP BY month, branch_id, plan
