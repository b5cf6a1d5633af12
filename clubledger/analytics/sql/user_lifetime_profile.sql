WITH billing AS (
    SELECT user_id, min(start_date) AS first_start,
           first(plan ORDER BY start_date DESC, subscription_id DESC) AS latest,
           count(DISTINCT plan) AS held, sum(price) AS paid
    FROM gym_subscriptions
    GROUP BY ALL
),
training AS (
    SELECT user_id, count(*) AS done, count(DISTINCT last_day(workout_date)) AS months,
           max(workout_date) AS last_workout,
           first(workout_type ORDER BY times DESC, workout_type) FILTER (workout_type <> '') AS favourite_type
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, workout_type) AS times FROM gym_workouts)
    GROUP BY ALL
)
SELECT user_id, branch_id, first_start, latest AS latest_plan, ifnull(held, 0)::INT AS plans,
       ifnull(paid, 0)::DECIMAL(20, 2) AS ltv, ifnull(done, 0) AS workouts, ifnull(months, 0)::INT AS active_months,
       last_workout, favourite_type
FROM gym_users LEFT JOIN billing USING (user_id) LEFT JOIN training USING (user_id)
