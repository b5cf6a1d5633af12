SELECT received_at::DATE AS received_on, count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries,
       count(DISTINCT message_id) FILTER (checked_in_at IS NULL) AS without_time,
       count(DISTINCT message_id) FILTER (checked_in_at > received_at) AS clock_ahead,
       count(DISTINCT message_id) FILTER (received_at - checked_in_at > INTERVAL 24 HOUR) AS late,
       min(checked_in_at) AS oldest_checkin
FROM checkin_feed
GROUP BY received_on
