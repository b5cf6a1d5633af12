-- Every day up to the snapshot that a user has paid for under a plan.
SELECT DISTINCT user_id, plan,
       unnest(generate_series(start_date, least(end_date, DATE '2025-02-28'), INTERVAL 1 DAY))::DATE AS day
FROM gym_subscriptions
WHERE user_id IS NOT NULL
