-- uses: core_cohorts, membership_months
SELECT cohort, entry.branch_id, entry.plan, date_diff('month', cohort, month)::INT AS cohort_period,
       count(*) AS active_users
FROM core_cohorts AS entry JOIN membership_months USING (user_id)
WHERE month >= greatest(cohort, start_date)
GROUP BY ALL
