-- uses: distinct_checkins
WITH marked AS (
    SELECT *, ifnull(checked_in_at >= lag(checked_in_at) OVER in_order + INTERVAL 2 HOUR, true) AS opens_visit
    FROM distinct_checkins
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY checked_in_at)
)
SELECT user_id, min(checked_in_at) AS visit_start, max(checked_in_at) AS visit_end, count(*) AS checkins,
       count(DISTINCT workout_type)::INT AS class_types
FROM (SELECT *, sum(opens_visit::INT) OVER (PARTITION BY user_id ORDER BY checked_in_at) AS visit FROM marked)
GROUP BY user_id, visit
