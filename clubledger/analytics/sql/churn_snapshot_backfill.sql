WITH snapshots AS (
    SELECT least(last_day(DATE '2025-02-28' - to_months(back::INT)), DATE '2025-02-28') AS snapshot_date
    FROM range(12) AS months(back)
),
spans AS (
    SELECT snapshot_date, user_id, plan, min(start_date) AS began,
           if(max(end_date) <= snapshot_date, max(end_date), NULL) AS ended
    FROM snapshots JOIN gym_subscriptions ON start_date <= snapshot_date AND user_id IS NOT NULL
    GROUP BY snapshot_date, user_id, plan
)
SELECT snapshot_date, month, plan,
       count(*) FILTER (began < month) AS opening, count(*) FILTER (ended <= last_day(month)) AS lost,
       ((20000 * lost + opening) // nullif(2 * opening, 0) * 0.01)::DECIMAL(18, 2) AS churn
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', least(began, ended)), ifnull(ended, snapshot_date),
                                     INTERVAL 1 MONTH))::DATE AS month
    FROM spans
)
GROUP BY snapshot_date, month, plan
HAVING opening > 0
