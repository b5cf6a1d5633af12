SELECT user_id, workout_date AS last_workout, workout_date + 30 AS alert_date,
       lead(workout_date) OVER (PARTITION BY user_id ORDER BY workout_date) AS returned_on
FROM (SELECT DISTINCT user_id, workout_date FROM gym_workouts)
WHERE user_id IS NOT NULL AND workout_date <= DATE '2025-02-28'
QUALIFY alert_date < ifnull(returned_on, DATE '2025-02-28' + 1)
