SELECT date_trunc('month', start_date)::DATE AS month, from_plan, plan AS to_plan,
       if(from_plan = 'Basic' OR plan = 'Pro', 'upgrade', 'downgrade') AS direction,
       count(*) AS transitions, count(DISTINCT user_id) AS users,
       ifnull(sum(price - from_price), 0)::DECIMAL(30, 2) AS price_change
FROM (
    SELECT *, lag(plan) OVER in_order AS from_plan, lag(price) OVER in_order AS from_price
    FROM gym_subscriptions
    WHERE user_id IS NOT NULL AND plan IN ('Basic', 'Standard', 'Pro')
    WINDOW in_order AS (PARTITION BY user_id ORDER BY start_date, subscription_id)
)
WHERE from_plan <> plan
GROUP BY ALL
