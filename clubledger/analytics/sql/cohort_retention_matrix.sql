-- uses: entrant_months, core_activity_by_month
SELECT cohort, branch_id, cohort_period, count(*) AS cohort_size, count(workouts_done) AS active_users,
       ((20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2) AS retention_pct
FROM entrant_months AS e LEFT JOIN core_activity_by_month AS a ON a.user_id = e.user_id AND activity_month = month
GROUP BY cohort, branch_id, cohort_period
