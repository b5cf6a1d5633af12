-- Every raw user row with its typed values and, per column, the rule it breaks.
WITH typed AS (
    SELECT [user_id, name, email, signup_date, branch_id, gender, age_group] AS raw_values,
           name, email, gender, age_group,
           if(user_id SIMILAR TO ' *[+-]?[0-9]+ *', TRY_CAST(user_id AS BIGINT), NULL) AS user_id,
           if(branch_id SIMILAR TO ' *[+-]?[0-9]+ *', TRY_CAST(branch_id AS BIGINT), NULL) AS branch_id,
           if(signup_date SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND signup_date NOT LIKE '%0000-%',
              TRY_CAST(signup_date AS DATE), NULL) AS signup_date
    FROM raw_users
)
SELECT *,
       ['user_id', 'name', 'email', 'signup_date', 'branch_id', 'gender', 'age_group'] AS column_names,
       [
           CASE WHEN raw_values[1] IS NULL THEN 'not_null'
                WHEN user_id IS NULL THEN 'type'
                WHEN count(DISTINCT raw_values) OVER same_id > 1 OR row_number() OVER same_id > 1 THEN 'unique' END,
           if(length(name) > 100, 'length', NULL),
           if(length(email) > 100, 'length', NULL),
           CASE WHEN raw_values[4] IS NULL THEN 'not_null' WHEN signup_date IS NULL THEN 'type' END,
           CASE WHEN raw_values[5] IS NULL THEN 'not_null' WHEN branch_id IS NULL THEN 'type' END,
           CASE WHEN gender IS NULL THEN 'not_null' WHEN length(gender) > 10 THEN 'length' END,
           CASE WHEN age_group IS NULL THEN 'not_null' WHEN length(age_group) > 10 THEN 'length' END
       ] AS findings
FROM typed
WINDOW same_id AS (PARTITION BY user_id)
