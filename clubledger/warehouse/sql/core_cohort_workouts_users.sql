-- uses: core_cohorts
SELECT cohort, plan, branch_id, date_diff('month', cohort, workout_date)::INT AS cohort_period,
       count(*) AS total_workouts, count(DISTINCT user_id) AS total_users
FROM gym_workouts LEFT JOIN core_cohorts USING (user_id)
GROUP BY ALL
