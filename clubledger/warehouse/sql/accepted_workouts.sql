-- The staged workouts without their keys, whose order is free.
-- uses: checked_workouts
SELECT user_id, workout_date, workout_time, workout_type FROM checked_workouts WHERE list_count(findings) = 0
