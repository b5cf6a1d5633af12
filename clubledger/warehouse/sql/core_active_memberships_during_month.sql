-- uses: membership_months
SELECT month, branch_id, plan, count(DISTINCT user_id) AS active_memberships
FROM calendar_months LEFT JOIN membership_months USING (month)
GROUP BY ALL
