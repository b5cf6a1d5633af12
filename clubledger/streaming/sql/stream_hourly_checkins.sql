-- uses: distinct_checkins
SELECT date_trunc('hour', checked_in_at) AS hour_start, branch_id, count(*) FILTER (timely) AS on_time,
       count(*) FILTER (NOT timely) AS late, count(DISTINCT user_id) FILTER (timely) AS users
FROM (SELECT *, received_at <= checked_in_at + INTERVAL 24 HOUR AS timely FROM distinct_checkins)
LEFT JOIN gym_users USING (user_id)
GROUP BY ALL
