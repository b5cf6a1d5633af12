-- uses: distinct_checkins
SELECT user_id, date_trunc('month', checked_in_at)::DATE AS activity_month, count(*) AS workouts_done,
       min(checked_in_at) AS first_checkin, max(checked_in_at) AS last_checkin
FROM distinct_checkins
GROUP BY ALL
