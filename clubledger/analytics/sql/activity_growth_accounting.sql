-- uses: core_activity_by_month
WITH compared AS (
    SELECT user_id, month, ifnull(now, false) AS active, ifnull(was, false) AS was_active,
           month = min(month) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT user_id, activity_month AS month, true AS now FROM core_activity_by_month)
    FULL JOIN (SELECT user_id, last_day(activity_month) + 1 AS month, true AS was FROM core_activity_by_month)
        USING (user_id, month)
)
SELECT month, branch_id, count(*) FILTER (active) AS active_users, count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (active AND was_active) AS retained,
       count(*) FILTER (NOT was_active AND NOT is_first) AS resurrected, count(*) FILTER (NOT active) AS lapsed
FROM compared JOIN gym_users USING (user_id)
WHERE month <= DATE '2025-02-28'
GROUP BY ALL
