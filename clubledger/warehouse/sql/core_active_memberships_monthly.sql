-- uses: membership_months
SELECT month, branch_id, plan, count(DISTINCT user_id) AS active_memberships
FROM calendar_months LEFT JOIN (FROM membership_months WHERE start_date < month) USING (month)
GROUP BY ALL
