-- uses: core_cohorts
SELECT *,
       ((200 * total_workouts + active_users_in_period) // (2 * active_users_in_period) * 0.01)::DECIMAL(18, 2)
           AS avg_workouts_per_active_user,
       ((200 * total_workouts + initial_users) // (2 * initial_users) * 0.01)::DECIMAL(18, 2)
           AS avg_workouts_per_initial_user
FROM (
    SELECT cohort, branch_id, plan, date_diff('month', cohort, workout_date)::INT AS cohort_period,
           count(*) AS total_workouts, count(DISTINCT user_id) AS active_users_in_period, initial_users
    FROM gym_workouts
    JOIN (SELECT *, count(*) OVER (PARTITION BY cohort, branch_id, plan) AS initial_users FROM core_cohorts)
        USING (user_id)
    WHERE plan IS NOT NULL
    GROUP BY ALL
)
