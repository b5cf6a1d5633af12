-- uses: core_active_memberships_monthly, core_lost_memberships_monthly, core_active_memberships_during_month
-- uses: core_mau_monthly, core_activity_by_month, core_cohort_workouts_users, core_active_cohorts_monthly
SELECT table_name, row_count, ifnull(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'core_memberships' AS table_name, count(*) AS row_count, sum(ltv) AS total FROM core_memberships
    UNION ALL SELECT 'calendar_months', count(*), sum(year)::BIGINT FROM calendar_months
    UNION ALL SELECT 'core_active_memberships_monthly', count(*), sum(active_memberships)::BIGINT
        FROM core_active_memberships_monthly
    UNION ALL SELECT 'core_lost_memberships_monthly', count(*), sum(lost_memberships)::BIGINT
        FROM core_lost_memberships_monthly
    UNION ALL SELECT 'core_active_memberships_during_month', count(*), sum(active_memberships)::BIGINT
        FROM core_active_memberships_during_month
    UNION ALL SELECT 'core_mau_monthly', count(*), sum(active_users)::BIGINT FROM core_mau_monthly
    UNION ALL SELECT 'core_cohorts', count(*), sum(year(cohort))::BIGINT FROM core_cohorts
    UNION ALL SELECT 'core_activity_by_month', count(*), sum(workouts_done)::BIGINT FROM core_activity_by_month
    UNION ALL SELECT 'core_cohort_workouts_users', count(*), sum(total_workouts)::BIGINT FROM core_cohort_workouts_users
    UNION ALL SELECT 'core_active_cohorts_monthly', count(*), sum(active_users)::BIGINT FROM core_active_cohorts_monthly
)
