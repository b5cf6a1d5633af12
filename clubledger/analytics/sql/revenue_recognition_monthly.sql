WITH shares AS (
    SELECT *, least(paid_to, last_day(month)) - greatest(start_date, month) + 1 AS days,
           sign(price) * (((200 * abs(price))::BIGINT * days + all_days) // (2 * all_days)) * 0.01 AS share
    FROM (
        SELECT *, greatest(start_date, end_date) AS paid_to, paid_to - start_date + 1 AS all_days,
               unnest(generate_series(date_trunc('month', start_date), paid_to, INTERVAL 1 MONTH))::DATE AS month
        FROM gym_subscriptions LEFT JOIN gym_users USING (user_id)
        WHERE price IS NOT NULL
    )
)
SELECT month, branch_id, plan, sum(if(start_date >= month, price, 0))::DECIMAL(30, 2) AS billed,
       sum(share + if(paid_to <= last_day(month), price - all_shares, 0))::DECIMAL(30, 2) AS earned
FROM (SELECT *, sum(share) OVER (PARTITION BY subscription_id) AS all_shares FROM shares)
GROUP BY ALL
