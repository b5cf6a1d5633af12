SELECT user_id, make_date(year(workout_date), month(workout_date), 1) AS activity_month, count(*) AS workouts_done
FROM gym_workouts
GROUP BY ALL
