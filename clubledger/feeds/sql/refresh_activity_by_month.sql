-- uses: new_workouts
SELECT user_id, date_trunc('month', workout_date)::DATE AS activity_month,
       count(workout_id) AS workouts_before, count(*) AS workouts_done
FROM (FROM gym_workouts UNION ALL BY NAME FROM new_workouts)
GROUP BY ALL
HAVING workouts_done > workouts_before
