-- The staged bills without their keys, whose order is free.
-- uses: checked_subscriptions
SELECT user_id, plan, start_date, end_date, price FROM checked_subscriptions WHERE list_count(findings) = 0
