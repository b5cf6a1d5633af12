SELECT user_id, plan, min(start_date) AS start_date,
       if(max(end_date) <= DATE '2025-02-28', max(end_date), NULL) AS end_date, sum(price)::DECIMAL(20, 2) AS ltv
FROM gym_subscriptions
GROUP BY ALL
