SELECT 'gym_subscriptions' AS table_name, subscription_id AS row_id, min(subscription_id) OVER alike AS kept_id,
       count(*) OVER alike AS copies
FROM gym_subscriptions
WINDOW alike AS (PARTITION BY user_id, plan, start_date, end_date, price)
QUALIFY row_id > kept_id
UNION ALL
SELECT 'gym_workouts', workout_id, min(workout_id) OVER same AS kept_id, count(*) OVER same
FROM gym_workouts
WINDOW same AS (PARTITION BY user_id, workout_date, workout_time, workout_type)
QUALIFY workout_id > kept_id
