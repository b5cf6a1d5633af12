-- uses: paid_days
WITH lapses AS (
    SELECT user_id, day + 1 AS lapsed_on, lead(day) OVER (PARTITION BY user_id ORDER BY day) - day - 1 AS away
    FROM (SELECT DISTINCT user_id, day FROM paid_days)
    QUALIFY away IS DISTINCT FROM 0 AND day < DATE '2025-02-28'
)
SELECT date_trunc('month', lapsed_on)::DATE AS month, branch_id, count(*) AS lapses, count(away) AS returned,
       count(*) FILTER (away <= 30) AS back_within_30, count(*) FILTER (away <= 90) AS back_within_90,
       ((200 * sum(away)::BIGINT + returned) // nullif(2 * returned, 0) * 0.01)::DECIMAL(18, 2) AS avg_days_away
FROM lapses JOIN gym_users USING (user_id)
GROUP BY month, branch_id
