-- The manifest of a full build, once the staged rows stand in for the three typed tables.
-- uses: core_manifest, reporting_manifest
SELECT table_name, 'core' AS layer, row_count, control_total FROM core_manifest
UNION ALL SELECT table_name, 'reporting', row_count, control_total FROM reporting_manifest
UNION ALL SELECT 'stg_users', 'staging', count(*), NULL FROM gym_users
UNION ALL SELECT 'stg_subscriptions', 'staging', count(*), ifnull(sum(price), 0) FROM gym_subscriptions
UNION ALL SELECT 'stg_workouts', 'staging', count(*), NULL FROM gym_workouts
UNION ALL SELECT 'raw_users', 'raw', count(*), NULL FROM raw_users
UNION ALL SELECT 'raw_subscriptions', 'raw', count(*), NULL FROM raw_subscriptions
UNION ALL SELECT 'raw_workouts', 'raw', count(*), NULL FROM raw_workouts
