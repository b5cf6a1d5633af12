SELECT user_id, date_trunc('month', min(start_date))::DATE AS cohort, branch_id, plan
FROM gym_subscriptions JOIN gym_users USING (user_id)
GROUP BY ALL
