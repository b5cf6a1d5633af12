SELECT workout_id, user_id, workout_date,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN count(start_date) = 0 THEN 'never_subscribed'
            WHEN bool_and(start_date > workout_date) THEN 'before_first'
            WHEN bool_and(paid_to < workout_date) THEN 'after_last'
            ELSE 'in_gap' END AS reason,
       max(paid_to) FILTER (paid_to < workout_date) AS paid_until
FROM gym_workouts
LEFT JOIN (
    SELECT user_id, start_date, ifnull(end_date, 'infinity') AS paid_to
    FROM gym_subscriptions
    WHERE paid_to >= start_date
) USING (user_id)
GROUP BY workout_id, user_id, workout_date
HAVING count(*) FILTER (workout_date BETWEEN start_date AND paid_to) = 0
