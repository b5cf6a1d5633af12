WITH counts AS (
    SELECT 'gym_users' AS table_name,
           MAP {
               'user_id not_null': count(*) - count(user_id),
               'user_id unique': count(user_id) - count(DISTINCT user_id),
               'name length': count(*) FILTER (length(name) > 100),
               'email length': count(*) FILTER (length(email) > 100),
               'signup_date not_null': count(*) - count(signup_date),
               'branch_id not_null': count(*) - count(branch_id),
               'gender not_null': count(*) - count(gender),
               'gender length': count(*) FILTER (length(gender) > 10),
               'age_group not_null': count(*) - count(age_group),
               'age_group length': count(*) FILTER (length(age_group) > 10)
           } AS found
    FROM gym_users
    UNION ALL
    SELECT 'gym_subscriptions',
           MAP {
               'subscription_id not_null': count(*) - count(subscription_id),
               'subscription_id unique': count(subscription_id) - count(DISTINCT subscription_id),
               'user_id reference': (SELECT count(user_id) FROM gym_subscriptions ANTI JOIN gym_users USING (user_id)),
               'plan allowed_value': count(*) FILTER (plan NOT IN ('Basic', 'Standard', 'Pro')),
               'start_date not_null': count(*) - count(start_date)
           }
    FROM gym_subscriptions
    UNION ALL
    SELECT 'gym_workouts',
           MAP {
               'workout_id not_null': count(*) - count(workout_id),
               'workout_id unique': count(workout_id) - count(DISTINCT workout_id),
               'user_id reference': (SELECT count(user_id) FROM gym_workouts ANTI JOIN gym_users USING (user_id)),
               'workout_date not_null': count(*) - count(workout_date),
               'workout_time not_null': count(*) - count(workout_time),
               'workout_type length': count(*) FILTER (length(workout_type) > 50)
           }
    FROM gym_workouts
)
SELECT table_name, split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS rule, violations
FROM (SELECT table_name, unnest(map_keys(found)) AS label, unnest(map_values(found)) AS violations FROM counts)
