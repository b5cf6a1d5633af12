-- uses: core_cohorts
SELECT DISTINCT user_id, plan, branch_id, cohort, date_trunc('month', workout_date)::DATE AS activity_month,
       date_diff('month', cohort, workout_date)::INT AS cohort_period
FROM gym_workouts LEFT JOIN core_cohorts USING (user_id)
