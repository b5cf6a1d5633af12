WITH paid AS (
    SELECT user_id, branch_id, date_trunc('month', start_date)::DATE AS month, sum(price) AS amount
    FROM gym_subscriptions JOIN gym_users USING (user_id)
    GROUP BY ALL
    HAVING amount > 0
),
compared AS (
    SELECT month, branch_id, ifnull(amount, 0) AS now, ifnull(earlier, 0) AS was,
           month = min(month) OVER (PARTITION BY user_id) AS is_first
    FROM paid
    FULL JOIN (SELECT user_id, branch_id, last_day(month) + 1 AS month, amount AS earlier FROM paid)
        USING (user_id, branch_id, month)
)
SELECT month, branch_id, sum(was)::DECIMAL(30, 2) AS previous_revenue,
       sum(if(is_first, now, 0))::DECIMAL(30, 2) AS new_revenue,
       sum(if(was = 0 AND NOT is_first, now, 0))::DECIMAL(30, 2) AS returning_revenue,
       sum(if(was > 0, greatest(now - was, 0), 0))::DECIMAL(30, 2) AS expansion,
       sum(if(now > 0, greatest(was - now, 0), 0))::DECIMAL(30, 2) AS contraction,
       sum(if(now = 0, was, 0))::DECIMAL(30, 2) AS lost_revenue, sum(now)::DECIMAL(30, 2) AS revenue
FROM compared
WHERE month <= DATE '2025-02-28'
GROUP BY ALL
