-- The workouts after the door feed. The new ones all get the same id, since ids are only ever counted.
-- uses: new_workouts
SELECT * FROM gym_workouts UNION ALL SELECT 0, * FROM new_workouts
