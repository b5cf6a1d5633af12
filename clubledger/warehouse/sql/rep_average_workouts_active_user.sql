-- uses: calendar_months, core_memberships
WITH placed AS (
    SELECT date_trunc('month', workout_date)::DATE AS month, branch_id, plan, w.user_id, workout_date
    FROM gym_workouts AS w
    LEFT JOIN gym_users USING (user_id)
    LEFT JOIN (FROM core_memberships SEMI JOIN gym_users USING (user_id)) AS held
        ON held.user_id = w.user_id AND workout_date BETWEEN start_date AND ifnull(end_date, 'infinity')
)
SELECT month, branch_id, plan, count(workout_date) AS total_workouts,
       if(plan IS NULL, NULL, count(DISTINCT user_id)) AS active_users,
       ((200 * total_workouts + active_users) // (2 * active_users) * 0.01)::DECIMAL(18, 2) AS avg_workouts
FROM calendar_months LEFT JOIN placed USING (month)
GROUP BY month, branch_id, plan
