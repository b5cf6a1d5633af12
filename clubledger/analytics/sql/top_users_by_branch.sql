SELECT month, branch_id,
       (row_number() OVER (peers ORDER BY training_days DESC, workouts DESC, user_id))::INT AS position,
       user_id, training_days, workouts,
       ((20000 * workouts // (sum(workouts) OVER peers)::BIGINT + 1) // 2 * 0.01)::DECIMAL(18, 2) AS share_pct
FROM (
    SELECT date_trunc('month', workout_date)::DATE AS month, branch_id, user_id,
           count(DISTINCT workout_date)::INT AS training_days, count(*) AS workouts
    FROM gym_workouts JOIN gym_users USING (user_id)
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY month, branch_id)
QUALIFY position <= 10
