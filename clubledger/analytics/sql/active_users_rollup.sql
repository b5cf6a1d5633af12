-- uses: member_spans
SELECT date_trunc('month', workout_date)::DATE AS month,
       ['branch_plan', 'branch', 'plan', 'chain'][grouping(branch_id, plan) + 1] AS level, branch_id, plan,
       count(DISTINCT user_id) AS active_users, count(DISTINCT workout_id) AS total_workouts,
       ((200 * total_workouts + active_users) // (2 * active_users) * 0.01)::DECIMAL(18, 2) AS avg_workouts
FROM gym_workouts JOIN member_spans USING (user_id)
WHERE plan IS NOT NULL AND workout_date BETWEEN start_date AND ifnull(end_date, 'infinity')
GROUP BY month, CUBE (branch_id, plan)
