-- uses: member_months, core_memberships
WITH paid AS (
    SELECT bill.user_id, bill.plan, bill.start_date, coalesce(bill.end_date, own.end_date) AS end_date
    FROM gym_subscriptions AS bill
    JOIN core_memberships AS own ON own.user_id = bill.user_id AND own.plan IS NOT DISTINCT FROM bill.plan
    WHERE ifnull(price, 0) >= 0
)
SELECT month, branch_id, plan, count(*) FILTER (carried_in) AS opening, count(*) FILTER (ends) AS lost,
       count(*) FILTER (ends AND known_change) AS switched,
       count(*) FILTER (ends AND NOT known_change) AS unknown_plan,
       ((20000 * lost + opening) // nullif(2 * opening, 0) * 0.01)::DECIMAL(18, 2) AS churn,
       ((20000 * (lost - switched) + opening) // nullif(2 * opening, 0) * 0.01)::DECIMAL(18, 2) AS exit_churn
FROM (
    SELECT *, (
        SELECT bool_or(len(list_intersect([other.plan, held.plan], ['Basic', 'Standard', 'Pro'])) = 2)
        FROM paid AS other
        WHERE other.user_id = held.user_id AND other.plan IS DISTINCT FROM held.plan
          AND greatest(other.start_date, held.end_date + 1) <= least(other.end_date, held.end_date + 30)
    ) AS known_change
    FROM member_months AS held
)
GROUP BY month, branch_id, plan
HAVING opening > 0
