WITH visits AS (
    SELECT DISTINCT branch_id, user_id, workout_date AS day FROM gym_workouts JOIN gym_users USING (user_id)
)
SELECT branch_id, workout_date,
       count(DISTINCT user_id) FILTER (day = workout_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > workout_date - 7) AS active_7d, count(DISTINCT user_id) AS active_30d,
       ((20000 * active_1d + active_30d) // (2 * active_30d) * 0.01)::DECIMAL(18, 2) AS stickiness
FROM (SELECT *, day + unnest(range(30))::INT AS workout_date FROM visits)
GROUP BY branch_id, workout_date
HAVING active_1d > 0
