-- uses: member_months, core_activity_by_month
SELECT month, plan,
       CASE WHEN workouts_done >= 8 THEN 'high' WHEN workouts_done >= 4 THEN 'medium'
            WHEN workouts_done >= 1 THEN 'low' ELSE 'none' END AS band,
       count(*) AS opening, count(*) FILTER (ends) AS lost,
       ((20000 * lost + opening) // (2 * opening) * 0.01)::DECIMAL(18, 2) AS churn
FROM member_months AS held
LEFT JOIN core_activity_by_month AS a ON a.user_id = held.user_id AND activity_month = month - INTERVAL 1 MONTH
WHERE carried_in
GROUP BY month, plan, band
