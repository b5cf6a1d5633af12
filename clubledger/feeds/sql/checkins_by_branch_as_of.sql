-- uses: distinct_checkins, user_branch_history
SELECT date_trunc('month', checked_in_at)::DATE AS month, stay.branch_id, count(*) AS checkins,
       count(DISTINCT c.user_id) AS users, count(*) FILTER (stay.branch_id <> home.branch_id) AS moved_checkins
FROM distinct_checkins AS c
LEFT JOIN gym_users AS home USING (user_id)
LEFT JOIN user_branch_history AS stay
    ON stay.user_id = c.user_id
    AND checked_in_at >= ifnull(valid_from, '-infinity') AND checked_in_at < ifnull(valid_to, 'infinity')
GROUP BY ALL
