WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', workout_date)::DATE AS monday
    FROM gym_workouts
    WHERE user_id IS NOT NULL AND workout_date <= DATE '2025-02-28'
),
runs AS (
    SELECT user_id, count(*)::INT AS size, min(monday) AS began, bool_or(monday + 7 > DATE '2025-02-28') AS is_current
    FROM (SELECT *, monday - 7 * (row_number() OVER (PARTITION BY user_id ORDER BY monday))::INT AS anchor FROM weeks)
    GROUP BY user_id, anchor
)
SELECT user_id, sum(size)::INT AS active_weeks, count(*)::INT AS streaks, max(size) AS longest_weeks,
       first(began ORDER BY size DESC, began) AS longest_start, max(if(is_current, size, 0)) AS current_weeks
FROM runs
GROUP BY ALL
