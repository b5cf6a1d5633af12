SELECT branch_id, isodow(workout_date)::INT AS weekday,
       if(workout_time SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){2}', TRY_CAST(workout_time[:2] AS INT), NULL) AS hour,
       nullif(translate(trim(workout_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
           AS class_type,
       count(*) AS workouts, count(DISTINCT user_id) AS users, count(DISTINCT workout_date) AS days
FROM gym_workouts LEFT JOIN gym_users USING (user_id)
GROUP BY ALL
