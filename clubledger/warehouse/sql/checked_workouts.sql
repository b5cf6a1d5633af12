-- Every raw workout with its typed values and, per column, the rule it breaks.
-- uses: stg_users
WITH typed AS (
    SELECT [workout_id, user_id, workout_date, workout_time, workout_type] AS raw_values, workout_type,
           if(user_id SIMILAR TO ' *[+-]?[0-9]+ *', TRY_CAST(user_id AS BIGINT), NULL) AS user_id,
           if(workout_date SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND workout_date NOT LIKE '%0000-%',
              TRY_CAST(workout_date AS DATE), NULL) AS workout_date,
           if(workout_time SIMILAR TO ' *([01]?\d|2[0-3])(:[0-5]\d){1,2} *',
              TRY_CAST(trim(workout_time, ' ') AS TIME)::VARCHAR, NULL) AS workout_time
    FROM raw_workouts
)
SELECT *,
       ['user_id', 'workout_date', 'workout_time', 'workout_type'] AS column_names,
       [
           CASE WHEN raw_values[2] IS NULL THEN NULL
                WHEN user_id IS NULL THEN 'type'
                WHEN user_id NOT IN (SELECT user_id FROM stg_users) THEN 'reference' END,
           CASE WHEN raw_values[3] IS NULL THEN 'not_null' WHEN workout_date IS NULL THEN 'type' END,
           CASE WHEN raw_values[4] IS NULL THEN 'not_null' WHEN workout_time IS NULL THEN 'type' END,
           if(length(workout_type) > 50, 'length', NULL)
       ] AS findings
FROM typed
