-- uses: membership_months
SELECT month, branch_id, plan, count(DISTINCT w.user_id) AS active_users,
       if(branch_id IS NULL OR plan IS NULL, NULL, count(DISTINCT held.user_id)) AS active_memberships
FROM membership_months AS held
LEFT JOIN gym_workouts AS w
    ON w.user_id = held.user_id
    AND workout_date BETWEEN greatest(start_date, month) AND least(end_date, last_day(month))
GROUP BY month, branch_id, plan
HAVING active_users > 0
