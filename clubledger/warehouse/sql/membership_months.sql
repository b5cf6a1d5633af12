-- Each membership, with its user's branch if known, in every calendar month that it touches.
-- uses: calendar_months, core_memberships
SELECT month, branch_id, held.*
FROM core_memberships AS held
LEFT JOIN gym_users USING (user_id)
JOIN calendar_months ON start_date <= last_day(month) AND month <= ifnull(end_date, month)
