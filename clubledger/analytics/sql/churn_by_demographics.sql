-- uses: member_months
SELECT month, gender, age_group, count(*) FILTER (carried_in) AS opening, count(*) FILTER (ends) AS lost,
       ((20000 * lost + opening) // nullif(2 * opening, 0) * 0.01)::DECIMAL(18, 2) AS churn
FROM member_months
GROUP BY month, CUBE (gender, age_group)
HAVING opening > 0
