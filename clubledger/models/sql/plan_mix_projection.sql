WITH RECURSIVE states AS (
    SELECT user_id, branch_id, day,
           ifnull(arg_max(plan, (start_date, subscription_id)) FILTER (day <= ifnull(end_date, day)), 'none') AS state
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', start_date), DATE '2025-02-28', INTERVAL 1 MONTH)) AS day
        FROM gym_subscriptions JOIN gym_users USING (user_id)
        WHERE plan IN ('Basic', 'Standard', 'Pro')
    )
    WHERE start_date <= day
    GROUP BY ALL
),
shares AS (
    SELECT branch_id, state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY branch_id, state) AS share
    FROM (SELECT *, lead(state) OVER (PARTITION BY user_id ORDER BY day) AS next_state FROM states)
    WHERE next_state IS NOT NULL
    GROUP BY branch_id, state, next_state
),
mix (branch_id, months_ahead, state, expected_users) AS (
    SELECT branch_id, 0, state, count(*)::DOUBLE
    FROM states
    WHERE day = date_trunc('month', DATE '2025-02-28')
    GROUP BY ALL
    UNION ALL
    SELECT branch_id, months_ahead + 1, ifnull(next_state, state), sum(expected_users * ifnull(share, 1))
    FROM mix LEFT JOIN shares USING (branch_id, state)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT branch_id, months_ahead, wanted AS state, sum(if(state = wanted, expected_users, 0)) AS expected_users
FROM (SELECT *, unnest(['none', 'Basic', 'Standard', 'Pro']) AS wanted FROM mix WHERE months_ahead > 0)
GROUP BY branch_id, months_ahead, wanted
