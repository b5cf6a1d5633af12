-- uses: rep_cohort_retention, rep_cohort_ltv_user, rep_churn_monthly, rep_average_workouts_active_user
-- uses: rep_cohort_churned_users, rep_cohort_engagement
SELECT table_name, kind, row_count, ifnull(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'rep_churn_monthly' AS table_name, 'view' AS kind, count(*) AS row_count, sum(churn) AS total
        FROM rep_churn_monthly
    UNION ALL SELECT 'rep_average_workouts_active_user', 'view', count(*), sum(avg_workouts)
        FROM rep_average_workouts_active_user
    UNION ALL SELECT 'rep_cohort_churned_users', 'view', count(*), sum(users_churned)::BIGINT
        FROM rep_cohort_churned_users
    UNION ALL SELECT 'rep_cohort_engagement', 'view', count(*), sum(avg_workouts_per_initial_user)
        FROM rep_cohort_engagement
    UNION ALL SELECT 'rep_cohort_retention', 'table', count(*), sum(cohort_period)::BIGINT FROM rep_cohort_retention
    UNION ALL SELECT 'rep_cohort_ltv_user', 'table', count(*), sum(cumulative_cohort_revenue) FROM rep_cohort_ltv_user
)
