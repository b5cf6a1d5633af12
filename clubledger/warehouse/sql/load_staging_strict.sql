-- uses: checked_rows
WITH tallies AS (
    SELECT replace(table_name, 'raw_', 'stg_') AS table_name, count(findings) AS raw_rows,
           count(*) FILTER (list_count(findings) > 0) AS bad_rows
    FROM unnest(['raw_users', 'raw_subscriptions', 'raw_workouts']) AS exports(table_name)
    LEFT JOIN checked_rows USING (table_name)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN bad_rows > 0 THEN 'refused'
            WHEN bool_or(table_name = 'stg_users' AND bad_rows > 0) OVER () THEN 'blocked'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', raw_rows, 0) AS loaded_rows
FROM tallies
