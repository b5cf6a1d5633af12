-- Each door message with a check-in time, once.
SELECT DISTINCT * FROM checkin_feed WHERE checked_in_at IS NOT NULL
