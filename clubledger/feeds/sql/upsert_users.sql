WITH winners AS (
    SELECT DISTINCT ON (user_id) user_id, name, email, signup_date, branch_id, gender, age_group
    FROM user_changes
    WHERE signup_date IS NOT NULL AND branch_id IS NOT NULL AND length(gender) <= 10 AND length(age_group) <= 10
      AND ifnull(length(name), 0) <= 100 AND ifnull(length(email), 0) <= 100
    ORDER BY changed_at DESC, change_id DESC
),
altered AS (FROM winners EXCEPT FROM gym_users)
SELECT *, if(user_id IN (SELECT user_id FROM gym_users), 'updated', 'inserted') AS action FROM altered
UNION ALL
SELECT *, 'unchanged' FROM gym_users ANTI JOIN altered USING (user_id)
