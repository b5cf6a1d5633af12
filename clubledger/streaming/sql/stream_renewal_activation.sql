-- uses: distinct_checkins
SELECT change_id, subscription_id, bill.user_id, count(message_id) AS checkins, min(checked_in_at) AS first_checkin
FROM (SELECT DISTINCT * FROM subscription_changes WHERE op = 'insert' AND user_id IS NOT NULL) AS bill
LEFT JOIN distinct_checkins AS c
    ON c.user_id = bill.user_id AND checked_in_at >= changed_at AND checked_in_at < changed_at + INTERVAL 7 DAY
GROUP BY ALL
