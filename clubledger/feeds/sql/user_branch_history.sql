WITH assignments AS (
    SELECT user_id, branch_id, NULL::TIMESTAMP AS valid_from FROM gym_users
    UNION ALL
    SELECT user_id, arg_max(branch_id, change_id), changed_at FROM user_changes WHERE branch_id IS NOT NULL GROUP BY ALL
),
moves AS (
    FROM assignments
    QUALIFY branch_id IS DISTINCT FROM lag(branch_id) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version, branch_id, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
