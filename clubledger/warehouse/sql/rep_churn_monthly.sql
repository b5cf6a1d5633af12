-- Here and elsewhere, ratios are rounded in whole numbers because DuckDB divides decimals as doubles.
-- uses: core_active_memberships_monthly, core_lost_memberships_monthly
SELECT *,
       ((20000 * ifnull(lost_memberships, 0) + active_memberships) // nullif(2 * active_memberships, 0)
        * 0.01)::DECIMAL(18, 2) AS churn
FROM core_active_memberships_monthly NATURAL LEFT JOIN core_lost_memberships_monthly
