-- The workouts that the door feed adds, without their keys, whose order is free.
SELECT user_id, checked_in_at::DATE AS workout_date, strftime(checked_in_at, '%H:%M:%S') AS workout_time, workout_type
FROM checkin_feed
WHERE checked_in_at IS NOT NULL AND ifnull(length(workout_type), 0) <= 50
  AND (user_id IS NULL OR user_id IN (SELECT user_id FROM gym_users))
EXCEPT
SELECT * EXCLUDE (workout_id) FROM gym_workouts
