-- Every raw bill with its typed values and, per column, the rule it breaks.
-- uses: stg_users
WITH typed AS (
    SELECT [subscription_id, user_id, plan, start_date, end_date, price] AS raw_values, plan,
           if(user_id SIMILAR TO ' *[+-]?[0-9]+ *', TRY_CAST(user_id AS BIGINT), NULL) AS user_id,
           if(start_date SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND start_date NOT LIKE '%0000-%',
              TRY_CAST(start_date AS DATE), NULL) AS start_date,
           if(end_date SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND end_date NOT LIKE '%0000-%',
              TRY_CAST(end_date AS DATE), NULL) AS end_date,
           if(price SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *', TRY_CAST(price AS DECIMAL(20, 2)), NULL) AS amount
    FROM raw_subscriptions
)
SELECT *, TRY_CAST(amount AS DECIMAL(10, 2)) AS price,
       ['user_id', 'plan', 'start_date', 'end_date', 'price'] AS column_names,
       [
           CASE WHEN raw_values[2] IS NULL THEN NULL
                WHEN user_id IS NULL THEN 'type'
                WHEN user_id NOT IN (SELECT user_id FROM stg_users) THEN 'reference' END,
           if(plan NOT IN ('Basic', 'Standard', 'Pro'), 'allowed_value', NULL),
           CASE WHEN raw_values[4] IS NULL THEN 'not_null' WHEN start_date IS NULL THEN 'type' END,
           if(raw_values[5] <> '' AND end_date IS NULL, 'type', NULL),
           if(raw_values[6] IS NOT NULL AND (amount IS NULL OR abs(amount) >= 100000000), 'type', NULL)
       ] AS findings
FROM typed
