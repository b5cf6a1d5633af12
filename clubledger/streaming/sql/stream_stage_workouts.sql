-- uses: checked_workouts
SELECT 'staged' AS outcome, workout_date, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM checked_workouts
WHERE list_count(findings) = 0
GROUP BY workout_date
UNION ALL
SELECT 'rejected', NULL, count(*), NULL FROM checked_workouts WHERE list_count(findings) > 0 HAVING count(*) > 0
