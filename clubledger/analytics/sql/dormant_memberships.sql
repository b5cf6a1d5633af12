-- uses: member_spans
SELECT user_id, plan, branch_id, email, start_date, last_workout,
       (DATE '2025-02-28' - ifnull(last_workout, start_date))::INT AS idle_days, ltv
FROM (
    SELECT *, (SELECT max(workout_date) FROM gym_workouts
               WHERE user_id = held.user_id AND workout_date BETWEEN start_date AND DATE '2025-02-28') AS last_workout
    FROM member_spans AS held
)
WHERE end_date IS NULL AND idle_days >= 30
