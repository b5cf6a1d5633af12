-- uses: core_cohorts, core_memberships
WITH paired AS (
    SELECT entry.*, start_date, end_date
    FROM core_cohorts AS entry JOIN core_memberships USING (user_id)
    WHERE entry.plan IS NOT NULL
)
SELECT cohort, branch_id, plan, date_diff('month', cohort, month)::INT AS cohort_period,
       count(DISTINCT user_id) FILTER (end_date BETWEEN month AND last_day(month)) AS users_churned,
       count(*) FILTER (month BETWEEN start_date AND ifnull(end_date, month)) AS active_users
FROM paired JOIN (SELECT DISTINCT date_trunc('month', end_date)::DATE AS month FROM paired) ON month >= cohort
GROUP BY ALL
HAVING users_churned > 0 AND active_users > 0
