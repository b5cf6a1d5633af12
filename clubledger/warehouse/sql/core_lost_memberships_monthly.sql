-- uses: calendar_months, core_memberships
SELECT month, branch_id, plan, count(DISTINCT user_id) AS lost_memberships
FROM core_memberships
LEFT JOIN gym_users USING (user_id)
RIGHT JOIN calendar_months ON end_date BETWEEN month AND last_day(month)
GROUP BY ALL
