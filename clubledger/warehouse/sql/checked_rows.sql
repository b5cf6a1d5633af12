-- The findings on all three exports.
-- uses: checked_users, checked_subscriptions, checked_workouts
SELECT 'raw_users' AS table_name, raw_values, column_names, findings FROM checked_users
UNION ALL SELECT 'raw_subscriptions', raw_values, column_names, findings FROM checked_subscriptions
UNION ALL SELECT 'raw_workouts', raw_values, column_names, findings FROM checked_workouts
