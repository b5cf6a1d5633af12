WITH winners AS (
    SELECT DISTINCT ON (subscription_id) *
    FROM subscription_changes
    WHERE op = 'delete'
       OR (op IN ('insert', 'update') AND start_date IS NOT NULL AND ifnull(plan IN ('Basic', 'Standard', 'Pro'), true)
           AND (user_id IS NULL OR user_id IN (SELECT user_id FROM gym_users)))
    ORDER BY changed_at DESC, change_id DESC
)
SELECT subscription_id, user_id, plan, start_date, end_date, price FROM winners WHERE op <> 'delete'
UNION ALL
SELECT * FROM gym_subscriptions ANTI JOIN winners USING (subscription_id)
