WITH paid AS (
    SELECT user_id, branch_id, date_trunc('month', start_date)::DATE AS month, (100 * sum(price))::BIGINT AS cents
    FROM gym_subscriptions JOIN gym_users USING (user_id)
    GROUP BY ALL
    HAVING cents > 0
),
totals AS (
    SELECT month, branch_id, count(*) AS base_users, count(cents) AS retained_users, sum(earlier)::BIGINT AS base,
           sum(ifnull(cents, 0))::BIGINT AS net, sum(least(ifnull(cents, 0), earlier))::BIGINT AS gross
    FROM (SELECT user_id, branch_id, (month + INTERVAL 1 YEAR)::DATE AS month, cents AS earlier FROM paid)
    LEFT JOIN paid USING (user_id, branch_id, month)
    GROUP BY ALL
)
SELECT month, branch_id, base_users, retained_users,
       (base * 0.01)::DECIMAL(30, 2) AS base_revenue, (net * 0.01)::DECIMAL(30, 2) AS retained_revenue,
       ((20000 * net + base) // (2 * base) * 0.01)::DECIMAL(18, 2) AS net_retention,
       ((20000 * gross + base) // (2 * base) * 0.01)::DECIMAL(18, 2) AS gross_retention
FROM totals
WHERE month <= DATE '2025-02-28'
