-- uses: paid_days
WITH spells AS (
    SELECT user_id, plan, min(day) AS spell_start, max(day) AS spell_end
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id, plan ORDER BY day))::INT AS anchor FROM paid_days)
    GROUP BY user_id, plan, anchor
)
SELECT s.user_id, s.plan,
       (row_number() OVER (PARTITION BY s.user_id, s.plan ORDER BY spell_start))::INT AS spell_number,
       spell_start, spell_end, count(*) AS bills, ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM spells AS s
JOIN gym_subscriptions AS b
    ON b.user_id = s.user_id AND b.plan IS NOT DISTINCT FROM s.plan AND start_date BETWEEN spell_start AND spell_end
WHERE ifnull(end_date >= start_date, true)
GROUP BY s.user_id, s.plan, spell_start, spell_end
