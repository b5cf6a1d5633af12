WITH RECURSIVE details AS (
    SELECT user_id,
           kind || translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS detail
    FROM (SELECT user_id, unnest(['email:', 'branch ' || branch_id || ':']) AS kind, unnest([email, name]) AS text
          FROM gym_users)
    WHERE trim(text, ' ') <> ''
),
reachable (user_id, other_id) AS (
    SELECT user_id, user_id FROM gym_users
    UNION
    SELECT reachable.user_id, far.user_id
    FROM reachable JOIN details AS near ON near.user_id = other_id JOIN details AS far USING (detail)
)
SELECT reachable.user_id, min(other_id) AS person_id, count(*) AS accounts, min(signup_date) AS first_signup
FROM reachable JOIN gym_users ON gym_users.user_id = other_id
GROUP BY ALL
